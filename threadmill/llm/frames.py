"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.sources.scratch import ScratchTable

MAX_BROADCAST_IDS = 4_000_000


def unique_column_name(df: DataFrame, name: str = "key") -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df``, backtick-quoted to allow special characters in their names."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def document_key(doc_id: str, text: str) -> Column:
    """Build a join key from the id and text hash that also works for null and non-unique ids."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def materialize_ids(
    ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Materialize a column of ids for a semi or anti join that filters documents.

    Up to ``max_broadcast`` ids are broadcast. Larger sets use a shuffle hash join, which shuffles
    the texts but avoids sorting them.
    """
    table = ScratchTable(ids, ids=F.count("*"))
    can_broadcast = table.metrics["ids"] <= max_broadcast
    return table.rows.hint("broadcast" if can_broadcast else "shuffle_hash")
