"""The landing-file catalog and the store manifest: which dumps are real, which outputs exist.

A landing file is a real dump when its name starts with a calendar date ``YYYYMMDD`` (first digit 2)
on or after its market's first date; SHFE dumps also need their metadata file. The store manifest
records each output write per store and file; only a ``complete`` entry counts as done, so an
interrupted write is redone on the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First trading dates of each market's dump archive.
FIRST_DATES = {"SHFE": dt.date(2016, 5, 1), "KRX": dt.date(2017, 1, 1)}

# The stores each market's dumps feed: the tick store, then its downstream outputs.
STORES = {"md": ("SHFE", "KRX"), "panel": ("SHFE",), "tick_report": ("SHFE",), "enriched": ("KRX",)}


def name_date(col: str = "file_name") -> Column:
    """The date in the first eight characters of a file name, or NULL when they are not a valid
    ``YYYYMMDD`` starting with 2."""
    head = F.substring(F.col(col), 1, 8)
    return F.when(head.rlike("^2[0-9]{7}$"), F.try_to_date(head, "yyyyMMdd"))


def eligible_landing_files(landing: DataFrame, first_dates: dict[str, dt.date] | None = None) -> DataFrame:
    """Landing files that are real dumps on or after their market's first date; SHFE dumps need
    ``has_metadata`` true. ``first_dates`` replaces the first date of the markets it names. Returns
    ``file_id, market, file_name, source_date``."""
    dates = FIRST_DATES | (first_dates or {})
    first = F.when(F.col("market") == "SHFE", F.lit(dates["SHFE"])).when(F.col("market") == "KRX", F.lit(dates["KRX"]))
    metadata_ok = (F.col("market") != "SHFE") | F.coalesce(F.col("has_metadata"), F.lit(False))
    return (
        landing.withColumn("source_date", name_date())
        .filter(F.col("source_date").isNotNull() & first.isNotNull() & (F.col("source_date") >= first) & metadata_ok)
        .select("file_id", "market", "file_name", "source_date")
    )


def completed(manifest: DataFrame, store: str) -> DataFrame:
    """Distinct file ids with a complete entry in ``store``."""
    return manifest.filter((F.col("store") == store) & F.col("complete")).select("file_id").distinct()


def pending_files(
    landing: DataFrame, manifest: DataFrame, store: str = "md", first_dates: dict[str, dt.date] | None = None
) -> DataFrame:
    """Eligible dump files whose output in ``store`` does not exist yet or is incomplete.

    ``md`` takes both markets; ``panel`` and ``tick_report`` SHFE only; ``enriched`` KRX only. Stores
    other than ``md`` also need a complete ``md`` entry (their input must be stored first).
    """
    if store not in STORES:
        raise ValueError(f"unknown store {store!r}")
    files = eligible_landing_files(landing, first_dates).filter(F.col("market").isin(*STORES[store]))
    if store != "md":
        files = files.join(completed(manifest, "md"), "file_id", "left_semi")
    return files.join(completed(manifest, store), "file_id", "left_anti").select("file_id", "market", "source_date")


def stored_days(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Per store, the dates with at least one complete output, and how many distinct files."""
    dated = landing.select("file_id", name_date().alias("source_date")).filter(F.col("source_date").isNotNull())
    done = manifest.filter(F.col("complete")).select("store", "file_id").distinct()
    return done.join(dated, "file_id").groupBy("store", "source_date").agg(F.countDistinct("file_id").alias("files"))


def store_status(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """For every eligible file and each store it feeds: ``complete``, ``partial`` or ``missing``,
    with the latest write time of its manifest entries."""
    spark = landing.sparkSession
    feeds = spark.createDataFrame([(s, m) for s, ms in STORES.items() for m in ms], "store string, market string")
    files = eligible_landing_files(landing).join(F.broadcast(feeds), "market")
    entries = manifest.groupBy("store", "file_id").agg(
        F.max(F.col("complete").cast("int")).alias("_done"), F.max("written_at").alias("last_written")
    )
    status = (
        F.when(F.col("_done") == 1, F.lit("complete")).when(F.col("_done").isNotNull(), F.lit("partial")).otherwise(F.lit("missing"))
    )
    return files.join(entries, ["store", "file_id"], "left").select(
        "file_id", "market", "source_date", "store", status.alias("status"), "last_written"
    )
