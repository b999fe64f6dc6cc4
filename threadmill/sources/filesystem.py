"""Hadoop FileSystem operations that work on any storage Spark can read and write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on cluster storage. Use ``path / "name"`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the underlying Hadoop ``FileSystem`` and ``Path``."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def is_local(self) -> bool:
        """Return whether the path is on the local file system, not HDFS or an object store."""
        return self.hadoop()[0].getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the directory entries that start with ``prefix``."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        # Concatenate the paths in the JVM: one Py4J call per entry is slow for large directories.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        children = (child.rpartition("/")[2] for child in listing.split("\n") if child)
        return sorted(name for name in children if name.startswith(prefix))

    def rename_to(self, target: Location) -> None:
        """Rename this directory to ``target``, which must not already exist."""
        (fs, path), (_, target_path) = self.hadoop(), target.hadoop()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time, which the streaming file source uses to order files."""
        fs, path = self.hadoop()
        fs.setTimes(path, epoch_ms, -1)

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file with UTF-8 encoded ``text``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file with ``content``."""
        fs, path = self.hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
