"""Run NumPy kernels in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.llm.arrays import CHUNK_BYTES, chunks
from threadmill.sources.scratch import new_scratch_path

Kernel = Callable[[pa.Array], pa.Array]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_module_sources(child, f"{path}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{path}/{child.name}", child.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors via a zip archive in shared storage."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_module_sources(files("threadmill"), "threadmill"):
            archive.writestr(path, source)
    archive_path = new_scratch_path(spark, "code") / "threadmill-tasks.zip"
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri())
    _shipped_contexts.add(spark.sparkContext)


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Kernel,
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to ``input_col`` and add the struct fields in ``output_ddl`` as columns.

    Only ``input_col`` is serialized to Python. The kernel receives it in size-bounded chunks, so
    memory use scales with the larger of ``chunk_bytes`` and the longest value. The kernel is
    broadcast: each worker loads it once and reuses it, including any caches, across tasks. Existing
    columns with the same name as an output field are overwritten.
    """
    ship_library(df.sparkSession)
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(kernel)
    schema = StructType.fromDDL(output_ddl)

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_kernel.value, chunks(batch, chunk_bytes))
            pa.default_memory_pool().release_unused()

    result_col = compute(input_col)
    return df.withColumns({name: result_col[name] for name in schema.names})
