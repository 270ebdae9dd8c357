"""The incremental daily job: ingest pending dumps, then build every missing downstream store.

Order: the tick stores first (``md``), then per file the session panel (``panel``, SHFE), the jump
report (``tick_report``, SHFE) and the option enrichment (``enriched``, KRX). Each store of a file is
recorded complete in the manifest only after its data is written, so a stopped run resumes with the
unfinished files only, and a second run in a row writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import runtime
from tickframe.operators import catalog
from tickframe.operators import jumps as jump_ops
from tickframe.operators import options as opt_ops
from tickframe.operators.timeline import FuturesPanel
from tickframe.sources import dumps, stores
from tickframe.sources.stores import StoreLayout
from tickframe.sources.tables import (
    CONTRACT_SPECS,
    DUMP_LINES,
    FUTURES_TICKS,
    LANDING_FILES,
    OPTION_TICKS,
    STORE_MANIFEST,
    distinct_ticks,
    read_table,
    table_path,
)

FUTURES_SCHEMA = (
    "file_id bigint, seq bigint, source_date date, local_time bigint, exchange_time bigint, symbol string, "
    "bp0 double, bz0 bigint, ap0 double, az0 bigint, last double, lastsize bigint, volume bigint, turnover double"
)
OPTIONS_SCHEMA = FUTURES_SCHEMA + ", kind string, strike double, expiry date"


def _restrict(ticks: DataFrame, files: DataFrame) -> DataFrame:
    return ticks.join(files.select("file_id"), "file_id", "left_semi")


def ingest_pending(
    spark: SparkSession,
    layout: StoreLayout,
    lines: DataFrame,
    landing: DataFrame,
    krx_classes=dumps.KRX_KINDS,
    first_dates: dict | None = None,
) -> DataFrame:
    """Parse pending dumps into the tick stores, quarantine rejects, mark ``md`` complete.

    SHFE rows go to the futures store; KRX rows of ``krx_classes`` to the option store, and bond
    futures (``KTB``) also to their own store. ``first_dates`` replaces markets' first dates. Each write replaces the files it covers as a whole, and
    ``md`` is recorded complete only after all three writes, so a rerun adds nothing.
    """
    manifest = stores.read_manifest(spark, layout)
    pending = dumps.pending_dump_files(landing, manifest, first_dates=first_dates)
    # Parsed once into the shared folder; the four writes below read that copy.
    parsed = {m: runtime.cut_lineage(df) for m, df in dumps.parsed_pending(lines, landing, manifest, first_dates).items()}
    cols = [c for c in dumps.TICK_OUTPUT if c not in ("local_ts", "exchange_ts")]
    futures = parsed["SHFE"].filter("accepted").select(*cols)
    krx = parsed["KRX"].filter("accepted").select(*cols, "kind", "strike", "expiry")
    options = krx.filter(F.col("kind").isin(*list(krx_classes)))
    bonds = krx.filter(F.col("kind").isin(*dumps.BOND_FUTURES_CLASSES))
    rejects = parsed["SHFE"].unionByName(parsed["KRX"], allowMissingColumns=True).filter(~F.col("accepted"))
    stores.write_by_file(rejects.select("file_id", "source_date", "line_no", "seq", "line"), layout.path(layout.REJECTS), pending)
    stores.write_by_file(futures, layout.path(layout.FUTURES), pending)
    stores.write_by_file(options, layout.path(layout.OPTIONS), pending)
    stores.write_by_file(bonds, layout.path(layout.BONDS), pending)
    written = _restrict(stores.read_store(spark, layout.path(layout.FUTURES), FUTURES_SCHEMA), pending).select("file_id").unionByName(
        _restrict(stores.read_store(spark, layout.path(layout.OPTIONS), OPTIONS_SCHEMA), pending).select("file_id")
    )
    report = _materialize(spark, stores.rows_per_file(pending, written, "md"), layout)
    stores.mark_complete(spark, layout, "md", pending)
    return report


def ingest_dump_folder(spark: SparkSession, layout: StoreLayout, folder: str, landing: DataFrame, first_dates: dict | None = None) -> DataFrame:
    """Load the pending text dumps under ``folder`` into the tick stores; returns the stored rows of both markets.

    See ``dumps.read_dump_folder`` for the folder's form. A pending file without any text there stays
    pending. Files dated before their market's first date are left out; ``first_dates`` may move it.
    """
    lines = runtime.cut_lineage(dumps.read_dump_folder(spark, folder))
    landed = runtime.cut_lineage(landing.join(lines.select("file_id").distinct(), "file_id", "left_semi"))
    loaded = runtime.cut_lineage(dumps.pending_dump_files(landed, stores.read_manifest(spark, layout), first_dates=first_dates))
    ingest_pending(spark, layout, lines, landed, first_dates=first_dates)
    futures = stores.read_store(spark, layout.path(layout.FUTURES), FUTURES_SCHEMA)
    options = stores.read_store(spark, layout.path(layout.OPTIONS), OPTIONS_SCHEMA)
    stored = options.unionByName(futures, allowMissingColumns=True)
    return stored.join(loaded.select("file_id", "market"), "file_id").select(
        "file_id", "seq", "market", "source_date", "local_time", "exchange_time", "symbol", "kind", "strike", "expiry",
        "bp0", "bz0", "ap0", "az0", "last", "lastsize", "volume", "turnover",
    )


def _materialize(spark: SparkSession, df: DataFrame, layout: StoreLayout) -> DataFrame:
    path = layout.staging()
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_panels(spark: SparkSession, layout: StoreLayout, landing: DataFrame, specs: DataFrame) -> DataFrame:
    manifest = stores.read_manifest(spark, layout)
    files = catalog.pending_files(landing, manifest, "panel")
    ticks = _restrict(stores.read_ticks(spark, layout, layout.FUTURES, FUTURES_SCHEMA), files)
    panel = FuturesPanel(ticks, specs).panel()
    stores.write_by_file(panel, layout.path(layout.PANEL), files, ["session", "symbol", "t"])
    written = _restrict(stores.read_store(spark, layout.path(layout.PANEL), "file_id bigint, session int"), files)
    report = _materialize(spark, stores.rows_per_file(files, written, "panel"), layout)
    stores.mark_complete(spark, layout, "panel", files)
    return report


def build_tick_reports(spark: SparkSession, layout: StoreLayout, landing: DataFrame, specs: DataFrame) -> DataFrame:
    manifest = stores.read_manifest(spark, layout)
    files = catalog.pending_files(landing, manifest, "tick_report")
    ticks = _restrict(stores.read_ticks(spark, layout, layout.FUTURES, FUTURES_SCHEMA), files)
    jumps = jump_ops.jump_ticks(ticks)
    stores.write_by_file(jumps, layout.path(layout.JUMP_TICKS), files)
    written = stores.read_store(
        spark, layout.path(layout.JUMP_TICKS), "file_id bigint, source_date date, seq bigint, symbol string, local_time bigint, up double, down double"
    )
    moves = jump_ops.jump_moves(ticks, specs, jumps=_restrict(written, files))
    dates = ticks.select("file_id", "source_date").distinct()
    stores.write_by_file(moves.join(dates, "file_id"), layout.path(layout.JUMP_MOVES), files)
    report = _materialize(spark, stores.rows_per_file(files, _restrict(written, files), "tick_report"), layout)
    stores.mark_complete(spark, layout, "tick_report", files)
    return report


def build_enriched(spark: SparkSession, layout: StoreLayout, landing: DataFrame) -> DataFrame:
    """The option enrichment of pending KRX files: nine tables per file from one computation.

    The distinct ticks are checkpointed once here; the priced front rows (implied vols included), the
    smile and the enriched front once by ``OptionAnalytics``. Every table is derived from those copies,
    so the store is read once and the solver and the spline run once per row.
    """
    manifest = stores.read_manifest(spark, layout)
    files = catalog.pending_files(landing, manifest, "enriched")
    ticks = runtime.cut_lineage(distinct_ticks(_restrict(stores.read_ticks(spark, layout, layout.OPTIONS, OPTIONS_SCHEMA), files)))
    analytics = opt_ops.OptionAnalytics(ticks, repeats=False)
    dates = ticks.select("file_id", "source_date").distinct()
    front = analytics.enriched.select(*opt_ops.ENRICHED_COLUMNS)
    stores.write_by_file(front, layout.enriched("front"), files)
    front_written = _restrict(
        stores.read_store(spark, layout.enriched("front"), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in front.schema.fields)),
        files,
    )
    tables = {
        "md": ticks,
        "und": analytics.forward.join(dates, "file_id"),
        "raw": analytics.price_snapshots.drop("bucket").join(dates, "file_id"),
        "vols": analytics.vol_snapshots.drop("bucket").join(dates, "file_id"),
        "k": analytics.strikes.join(dates, "file_id"),
        "moneys": analytics.moneyness.drop("bucket").join(dates, "file_id"),
        "splined_vols": analytics.smile().drop("bucket").join(dates, "file_id"),
        "implieds": analytics.implieds_wide().join(dates, "file_id"),
    }
    for name, table in tables.items():
        stores.write_by_file(table, layout.enriched(name), files)
    report = _materialize(spark, stores.rows_per_file(files, front_written, "enriched"), layout)
    stores.mark_complete(spark, layout, "enriched", files)
    return report


def daily_refresh_job(
    spark: SparkSession,
    layout: StoreLayout,
    lines: DataFrame,
    landing: DataFrame,
    specs: DataFrame,
    krx_classes=dumps.KRX_KINDS,
) -> DataFrame:
    """Run the whole incremental refresh; returns ``file_id, store, rows`` for every store written."""
    reports = [
        ingest_pending(spark, layout, lines, landing, krx_classes),
        build_panels(spark, layout, landing, specs),
        build_tick_reports(spark, layout, landing, specs),
        build_enriched(spark, layout, landing),
    ]
    return reduce(DataFrame.unionByName, reports)


def seed_layout(spark: SparkSession, root: str, layout: StoreLayout) -> None:
    """Start a deployment from a table folder: its manifest is taken over, its tick stores are read in place."""
    layout.existing |= {layout.FUTURES: table_path(root, FUTURES_TICKS), layout.OPTIONS: table_path(root, OPTION_TICKS)}
    stores.seed_manifest(layout, read_table(spark, root, STORE_MANIFEST))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One incremental refresh of a fresh deployment seeded from the table folder ``root``; the
    deployment lives in a new folder under the shared checkpoint folder."""
    layout = StoreLayout(runtime.run_dir(spark, "daily_refresh"))
    seed_layout(spark, root, layout)
    return daily_refresh_job(
        spark,
        layout,
        read_table(spark, root, DUMP_LINES),
        read_table(spark, root, LANDING_FILES),
        read_table(spark, root, CONTRACT_SPECS),
    )


def write_training_set(spark: SparkSession, ticks: DataFrame, specs: DataFrame, out: str, max_sessions: int = 3) -> None:
    """Stack every file's sessions into one history and write ``past``, ``future`` and ``now``.

    The three tables come from one computation: the training rows are checkpointed once in the shared
    folder, then each table is a projection of that copy, partitioned by ``source_date``.
    """
    from tickframe.operators import training

    panel = FuturesPanel(ticks, specs).panel(leaders_only=True, max_session=max_sessions, keep=("first_px",))
    rows = runtime.cut_lineage(training.training_rows(panel, max_sessions))
    for name, table in (
        ("past", training.training_past(rows)),
        ("future", training.training_future(rows)),
        ("now", training.training_now(rows)),
    ):
        table.write.mode("overwrite").partitionBy("source_date").parquet(f"{out.rstrip('/')}/{name}")


_ENRICHED_TYPES = ["bigint", "bigint", "date", "string", "string", "double", "date", "double", "bigint", "double", "bigint", "double", "bigint"] + ["double"] * 11
ENRICHED_SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(opt_ops.ENRICHED_COLUMNS, _ENRICHED_TYPES))


def write_price_band(spark: SparkSession, layout: StoreLayout, lo: float, hi: float) -> DataFrame:
    """Write the enriched front rows whose ask lies strictly inside ``(lo, hi)`` to the dataset
    ``prc_<lo>_<hi>``, partitioned by ``source_date``.

    Returns ``file_id, rows, unreadable`` for every stored dump file: the rows written, and how many of its
    Parquet files could not be read. Those are skipped. A missing store gives an empty result.
    """
    source, path = layout.enriched("front"), layout.path(f"prc_{lo}_{hi}")
    current = stores.latest_versions(spark, source)
    try:
        stored = spark.read.schema(f"{ENRICHED_SCHEMA}, version string").option("ignoreCorruptFiles", True).parquet(source)
        # Only the names are read here, not the contents.
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source)
    except AnalysisException as error:
        if not stores.is_missing(error):
            raise
        return spark.createDataFrame([], "file_id bigint, rows bigint, unreadable bigint")
    name = F.col("_metadata.file_path").alias("name")
    front = stored.select("*", name).join(current, ["file_id", "version"], "left_semi")
    opt_ops.ask_price_band(front, lo, hi).select(*opt_ops.ENRICHED_COLUMNS).write.mode("overwrite").partitionBy("source_date").parquet(path)
    read = front.select("name", "ap0").groupBy("name").agg(F.count("ap0").alias("asks"))
    files = listed.select(F.col("file_id").cast("bigint").alias("file_id"), "version", name).join(current, ["file_id", "version"], "left_semi").join(read, "name", "left")
    files = files.groupBy("file_id").agg(F.count_if(F.col("asks").isNull()).alias("unreadable"))
    written = spark.read.schema("file_id bigint").parquet(path).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(written, "file_id", "left").select("file_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "unreadable")
