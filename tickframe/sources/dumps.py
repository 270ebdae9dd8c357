"""Parsing raw tick dumps (space-separated text, one line per row) into typed tick rows.

Each dump line is kept as ``(file_id, line_no, line)``. Trailing spaces are dropped first (KRX dumps
end every line with one); empty lines and header lines (a restarted dump repeats its header) are
skipped. The remaining *data lines* get ``seq``, their 0-based rank by ``line_no`` in the file, which
is the file's receive order and the key the tick stores use.

A data line is accepted when it has exactly the market's fields and each field has its type:
integers for sizes and the receive clock, decimals or ``nan`` (NULL) for prices, a non-empty symbol;
KRX lines also need a known instrument kind and a valid ``YYYYMMDD`` expiry. An exchange stamp that
is not an integer inside the years 1970 to 2099 becomes NULL but keeps the line. Every other data
line is a reject, so a bad line never drops the day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import time as clocks
from tickframe.operators import catalog, sequential

# Dump columns in file order, per market.
SHFE_FIELDS = ("local_time", "exchange_time", "symbol", "bp0", "bz0", "ap0", "az0", "last", "lastsize", "volume", "turnover")
KRX_FIELDS = (
    "local_time",
    "exchange_time",
    "symbol",
    "kind",
    "strike",
    "expiry",
    "bp0",
    "bz0",
    "ap0",
    "az0",
    "last",
    "lastsize",
    "volume",
    "turnover",
)
FIELDS = {"SHFE": SHFE_FIELDS, "KRX": KRX_FIELDS}

INTEGER_FIELDS = ("local_time", "bz0", "az0", "lastsize", "volume")
DECIMAL_FIELDS = ("bp0", "ap0", "last", "turnover", "strike")
KRX_KINDS = ("F", "C", "P", "KTB")
DEFAULT_KRX_CLASSES = ("F", "C", "P")
BOND_FUTURES_CLASSES = ("KTB",)

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MISSING = "nan"

# Data lines are numbered in buckets of line numbers so no file is sorted in one task.
LINE_BUCKET = 1 << 18

TICK_OUTPUT = [
    "file_id",
    "seq",
    "source_date",
    "local_time",
    "exchange_time",
    "local_ts",
    "exchange_ts",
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
KRX_OUTPUT = TICK_OUTPUT + ["kind", "strike", "expiry"]


def _is_integer(x: Column) -> Column:
    return x.rlike(_INTEGER) & x.try_cast("bigint").isNotNull()


def _is_decimal(x: Column) -> Column:
    return (x == MISSING) | (x.rlike(_DECIMAL) & x.try_cast("double").isNotNull())


def _decimal(x: Column) -> Column:
    return F.when(x != MISSING, x.try_cast("double"))


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw dump text files into ``file_path, line_no, line`` rows (``line_no`` from 1).

    ``path`` is a file, or a folder whose files are read at any depth.

    Text partitions are contiguous byte ranges of one file, read in order, so a row's position in
    its file is ordered by ``(_metadata.file_block_start, monotonically_increasing_id())``, both taken
    at the scan. Line numbers come from ``sequential.positions`` over that order, so a large file
    split across many tasks is numbered without sorting it in one task.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = sequential.positions(raw, ["file_path"], ["_block", "_pos"], "_n", F.col("_block"))
    return numbered.select("file_path", (F.col("_n") + 1).alias("line_no"), "line")


def read_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, line_no, line`` of the dump files under ``folder``.

    Each file lies alone in a folder whose name ends with its id, such as ``17/20240401_SHFE_a.txt``, so
    files of equal name stay apart. Other files are left out.
    """
    file_id = F.regexp_extract("file_path", r"([0-9]+)/[^/]+$", 1).try_cast("bigint")
    return read_dump_text(spark, folder).select(file_id.alias("file_id"), "line_no", "line").filter("file_id is not null")


def data_lines(lines: DataFrame, files: DataFrame, line_bucket: int = LINE_BUCKET) -> DataFrame:
    """The data lines of ``files`` (``file_id, market, source_date``) with their ``seq``.

    Returns ``file_id, market, source_date, line_no, line, text, seq`` where ``text`` is the line
    without trailing spaces.
    """
    header = F.when(F.col("market") == "SHFE", F.lit(" ".join(SHFE_FIELDS))).otherwise(F.lit(" ".join(KRX_FIELDS)))
    text = F.regexp_replace(F.col("line"), " +$", "")
    rows = (
        lines.join(files.select("file_id", "market", "source_date"), "file_id")
        .withColumn("text", text)
        .filter((F.col("text") != "") & (F.col("text") != header))
    )
    return sequential.positions(rows, ["file_id"], ["line_no"], "seq", F.floor(F.col("line_no") / F.lit(line_bucket)))


def parse_lines(data: DataFrame, market: str) -> DataFrame:
    """Type the data lines of one market. Adds ``accepted`` and the typed tick columns."""
    fields = FIELDS[market]
    parts = F.split(F.col("text"), " ", -1)
    raw = {name: F.get(parts, i) for i, name in enumerate(fields)}
    checks = [F.size(parts) == len(fields), F.length(raw["symbol"]) > 0]
    checks += [_is_integer(raw[c]) for c in INTEGER_FIELDS]
    checks += [_is_decimal(raw[c]) for c in DECIMAL_FIELDS if c in raw]
    typed = {c: raw[c].try_cast("bigint") for c in INTEGER_FIELDS}
    typed.update({c: _decimal(raw[c]) for c in DECIMAL_FIELDS if c in raw})
    exch = raw["exchange_time"]
    exch_val = exch.try_cast("bigint")
    in_range = (exch_val >= clocks.EXCHANGE_MS_MIN) & (exch_val < clocks.EXCHANGE_MS_END)
    typed["exchange_time"] = F.when(_is_integer(exch) & in_range, exch_val)
    typed["symbol"] = raw["symbol"]
    if market == "KRX":
        expiry = F.when(raw["expiry"].rlike("^[0-9]{8}$"), F.try_to_date(raw["expiry"], "yyyyMMdd"))
        checks += [raw["kind"].isin(*KRX_KINDS), expiry.isNotNull()]
        typed["kind"] = raw["kind"]
        typed["expiry"] = expiry
    accepted = checks[0]
    for c in checks[1:]:
        accepted = accepted & c
    out = data.withColumn("accepted", F.coalesce(accepted, F.lit(False))).withColumns(typed)
    return out.withColumns(
        {
            "local_ts": clocks.ns_to_instant("local_time"),
            "exchange_ts": clocks.ms_to_instant("exchange_time"),
        }
    )


def pending_dump_files(landing: DataFrame, manifest: DataFrame, market: str | None = None, first_dates: dict | None = None) -> DataFrame:
    """Eligible dump files whose tick store (``md``) entry is missing or incomplete."""
    files = catalog.pending_files(landing, manifest, "md", first_dates)
    return files if market is None else files.filter(F.col("market") == market)


def ingest_shfe(lines: DataFrame, landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Accepted tick rows of the pending SHFE dumps."""
    parsed = parse_lines(data_lines(lines, pending_dump_files(landing, manifest, "SHFE")), "SHFE")
    return parsed.filter("accepted").select(*TICK_OUTPUT)


def ingest_krx(
    lines: DataFrame, landing: DataFrame, manifest: DataFrame, classes: Iterable[str] = DEFAULT_KRX_CLASSES
) -> DataFrame:
    """Accepted tick rows of the pending KRX dumps whose kind is in ``classes`` (index futures, calls
    and puts by default; ``BOND_FUTURES_CLASSES`` for the bond-futures run). Other accepted kinds are
    left out, not rejected."""
    parsed = parse_lines(data_lines(lines, pending_dump_files(landing, manifest, "KRX")), "KRX")
    return parsed.filter(F.col("accepted") & F.col("kind").isin(*list(classes))).select(*KRX_OUTPUT)


def parsed_pending(lines: DataFrame, landing: DataFrame, manifest: DataFrame, first_dates: dict | None = None) -> dict[str, DataFrame]:
    """Parsed data lines of the pending dumps of both markets, keyed by market."""
    return {
        m: parse_lines(data_lines(lines, pending_dump_files(landing, manifest, m, first_dates)), m) for m in ("SHFE", "KRX")
    }


def ingest_rejects(lines: DataFrame, landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every data line of the pending dumps that fails to parse, with its original text."""
    parsed = parsed_pending(lines, landing, manifest)
    cols = ["file_id", "line_no", "seq", "line"]
    return parsed["SHFE"].filter(~F.col("accepted")).select(*cols).unionByName(
        parsed["KRX"].filter(~F.col("accepted")).select(*cols)
    )


def ingest_reject_counts(lines: DataFrame, landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per pending eligible dump file (files without data lines included): accepted and rejected
    data lines, before any instrument-class filter."""
    parsed = parsed_pending(lines, landing, manifest)
    both = parsed["SHFE"].select("file_id", "accepted").unionByName(parsed["KRX"].select("file_id", "accepted"))
    counts = both.groupBy("file_id").agg(
        F.count_if(F.col("accepted")).alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    return (
        pending_dump_files(landing, manifest)
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "market",
            "source_date",
            F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        )
    )


def merge_files(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """The store after replacing every file that ``fresh`` covers as a whole.

    Rows of a covered file (including a prefix left by an interrupted run) are dropped; other files
    are unchanged; exact repeated rows are kept once. Merging the same rows again changes nothing.
    """
    covered = fresh.select("file_id").distinct()
    kept = store.select(*fresh.columns).join(covered, "file_id", "left_anti")
    return fresh.unionByName(kept).dropDuplicates(["file_id", "seq"])


def receive_time_repair(parsed: DataFrame, line_bucket: int = LINE_BUCKET) -> DataFrame:
    """Repair raw receive clocks at ingest: make each file's receive time non-decreasing in file order.

    Our own definition (the original helper is not available): a capture host's clock can step back
    (NTP corrections, feed-handler restarts). A row whose receive time is below the greatest receive
    time of the file's earlier rows takes that greatest value, so receive time never runs backwards
    within a file. ``repaired`` flags the changed rows; ``raw_local_time`` keeps the original.
    """
    rows = parsed.filter("accepted").select("file_id", "seq", "source_date", "symbol", F.col("local_time").alias("raw_local_time"))
    rows = sequential.prior_max(
        rows, ["file_id"], ["seq"], "raw_local_time", "_before", F.floor(F.col("seq") / F.lit(line_bucket))
    )
    fixed = F.greatest(F.col("raw_local_time"), F.coalesce(F.col("_before"), F.col("raw_local_time")))
    return rows.select(
        "file_id",
        "seq",
        "source_date",
        "symbol",
        "raw_local_time",
        fixed.alias("local_time"),
        (fixed != F.col("raw_local_time")).alias("repaired"),
    ).withColumn("local_ts", clocks.ns_to_instant("local_time"))
