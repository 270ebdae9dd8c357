"""Catalog queries over a table folder holding ``landing_files`` and ``store_manifest``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import catalog
from tickframe.sources.tables import LANDING_FILES, STORE_MANIFEST, read_table


def eligible_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that are real dumps on or after their market's first date."""
    return catalog.eligible_landing_files(read_table(spark, root, LANDING_FILES))


def pending_files(spark: SparkSession, root: str, store: str = "md") -> DataFrame:
    """Eligible dump files whose ``store`` output is missing or incomplete."""
    return catalog.pending_files(read_table(spark, root, LANDING_FILES), read_table(spark, root, STORE_MANIFEST), store)


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates with complete output per store."""
    return catalog.stored_days(read_table(spark, root, STORE_MANIFEST), read_table(spark, root, LANDING_FILES))


def store_status(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible file and store: complete, partial or missing."""
    return catalog.store_status(read_table(spark, root, LANDING_FILES), read_table(spark, root, STORE_MANIFEST))
