"""Loading the tick store and its catalog tables.

A table folder holds one Parquet dataset per table, ``<root>/<name>.parquet``. Every loader takes the
root as an argument; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUTURES_TICKS = "futures_ticks"
OPTION_TICKS = "option_ticks"
DUMP_LINES = "dump_lines"
LANDING_FILES = "landing_files"
STORE_MANIFEST = "store_manifest"
CONTRACT_SPECS = "contract_specs"

TICK_COLUMNS = [
    "file_id",
    "seq",
    "source_date",
    "local_time",
    "exchange_time",
    "symbol",
    "bp0",
    "bz0",
    "ap0",
    "az0",
    "last",
    "lastsize",
    "volume",
    "turnover",
]
OPTION_COLUMNS = TICK_COLUMNS + ["kind", "strike", "expiry"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Collapse exact repeated rows: rows equal in ``(file_id, seq)`` are copies of one dump line.

    An interrupted store run writes blocks twice; the copies are identical, so keeping any one of them
    is exact. The aggregate combines copies map-side before its shuffle.
    """
    return ticks.dropDuplicates(["file_id", "seq"])
