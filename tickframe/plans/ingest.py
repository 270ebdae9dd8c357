"""Dump ingest queries over a table folder holding ``dump_lines``, ``landing_files`` and
``store_manifest`` (and the tick stores for the merges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.sources import dumps
from tickframe.sources.tables import DUMP_LINES, FUTURES_TICKS, LANDING_FILES, OPTION_TICKS, STORE_MANIFEST, read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, DUMP_LINES),
        read_table(spark, root, LANDING_FILES),
        read_table(spark, root, STORE_MANIFEST),
    )


def ingest_shfe_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Typed tick rows of the pending, eligible SHFE dumps."""
    return dumps.ingest_shfe(*_inputs(spark, root))


def ingest_krx_dumps(spark: SparkSession, root: str, classes=dumps.DEFAULT_KRX_CLASSES) -> DataFrame:
    """Typed tick rows of the pending KRX dumps: index futures, calls and puts by default."""
    return dumps.ingest_krx(*_inputs(spark, root), classes=classes)


def ingest_ktb_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Typed tick rows of the pending KRX dumps, bond futures only."""
    return dumps.ingest_krx(*_inputs(spark, root), classes=dumps.BOND_FUTURES_CLASSES)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of pending dumps that fail to parse."""
    return dumps.ingest_rejects(*_inputs(spark, root))


def ingest_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected data lines per pending dump file."""
    return dumps.ingest_reject_counts(*_inputs(spark, root))


def tick_store_merge(spark: SparkSession, root: str) -> DataFrame:
    """The futures tick store after replacing every freshly parsed SHFE file as a whole."""
    fresh = dumps.ingest_shfe(*_inputs(spark, root)).drop("local_ts", "exchange_ts")
    return dumps.merge_files(read_table(spark, root, FUTURES_TICKS), fresh)


def option_store_merge(spark: SparkSession, root: str) -> DataFrame:
    """The option tick store after replacing every freshly parsed KRX file (all kinds) as a whole."""
    fresh = dumps.ingest_krx(*_inputs(spark, root), classes=dumps.KRX_KINDS).drop("local_ts", "exchange_ts")
    return dumps.merge_files(read_table(spark, root, OPTION_TICKS), fresh)


def receive_time_repair(spark: SparkSession, root: str) -> DataFrame:
    """Receive clocks of freshly parsed dump rows, made non-decreasing within each file."""
    parsed = dumps.parsed_pending(*_inputs(spark, root))
    both = parsed["SHFE"].select(*_REPAIR_COLS).unionByName(parsed["KRX"].select(*_REPAIR_COLS))
    return dumps.receive_time_repair(both)


_REPAIR_COLS = ["file_id", "seq", "source_date", "symbol", "local_time", "accepted"]
