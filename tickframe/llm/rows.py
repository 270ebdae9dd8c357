"""Rows of documents in a fixed order, those without an id included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.runtime import cut_lineage


def numbered(docs: DataFrame, id_col: str, name: str) -> DataFrame:
    """``docs`` with the whole number ``name``: the document's id, or one of its own, above all ids, if it has none."""
    known = F.col(id_col).isNotNull()
    nameless = docs.where(~known).withColumn(name, F.lit(1 << 62) + F.monotonically_increasing_id())
    # Those numbers depend on how rows are dealt to tasks, so they are given once.
    return docs.where(known).withColumn(name, F.col(id_col).cast("long")).unionAll(cut_lineage(nameless))
