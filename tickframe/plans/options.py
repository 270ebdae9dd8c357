"""Option analytics queries over a table folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``option_ticks`` (and, for the enrichment job's file choice, ``landing_files`` and
``store_manifest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import catalog
from tickframe.operators import options as opt_ops
from tickframe.operators import quality
from tickframe.sources.tables import LANDING_FILES, OPTION_TICKS, STORE_MANIFEST, distinct_ticks, read_table


def _analytics(spark: SparkSession, root: str, method: str = "cubic") -> opt_ops.OptionAnalytics:
    return opt_ops.OptionAnalytics(read_table(spark, root, OPTION_TICKS), smile_method=method)


def option_front_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Option ticks of each file's nearest expiry after its trading date."""
    return _analytics(spark, root).front.select(*opt_ops.FRONT_COLUMNS)


def option_forward(spark: SparkSession, root: str) -> DataFrame:
    """The nearest future's latest two-sided quote at every option tick."""
    return _analytics(spark, root).forward


def tick_implied_vols(spark: SparkSession, root: str) -> DataFrame:
    """Black-76 implied volatility of every front option tick's mid."""
    return _analytics(spark, root).front_priced.select("file_id", "seq", "mid", "forward", "raw_vol")


def option_price_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each front option's latest quote per one-minute bucket."""
    return _analytics(spark, root).price_snapshots.select(
        "file_id", "bucket_start", "symbol", "seq", "kind", "strike", "bp0", "ap0", "mid"
    )


def option_vol_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and strike, the latest out-of-the-money implied vol: the smile's knots."""
    return _analytics(spark, root).vol_snapshots.select(
        "file_id", "bucket_start", "strike", "kind", "seq", "raw_vol", "forward", "moneyness"
    )


def option_strikes(spark: SparkSession, root: str) -> DataFrame:
    """Listed strikes of each file's front expiry."""
    return _analytics(spark, root).strikes


def option_moneyness(spark: SparkSession, root: str) -> DataFrame:
    """Log-moneyness of every listed strike in every bucket with a forward."""
    return _analytics(spark, root).moneyness.select("file_id", "bucket_start", "strike", "forward", "moneyness")


def option_smile(spark: SparkSession, root: str) -> DataFrame:
    """Natural cubic smile per bucket, evaluated at every listed strike."""
    return _analytics(spark, root).smile("cubic").select("file_id", "bucket_start", "strike", "moneyness", "vol")


def option_smile_linear(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line smile per bucket, evaluated at every listed strike."""
    return _analytics(spark, root).smile("linear").select("file_id", "bucket_start", "strike", "moneyness", "vol")


def theo_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Theoretical bid and ask of every front tick from the previous minute's smile."""
    return _analytics(spark, root).enriched.select("file_id", "seq", "smile_vol", "theo_bid", "theo_ask")


def option_greeks(spark: SparkSession, root: str) -> DataFrame:
    """Delta and vega of every front tick."""
    return _analytics(spark, root).enriched.select("file_id", "seq", "delta", "vega")


def implied_futures(spark: SparkSession, root: str) -> DataFrame:
    """The futures bid, ask and trade each front tick implies through its delta."""
    return _analytics(spark, root).enriched.select(
        "file_id", "seq", "imp_fut_bp", "imp_fut_bz", "imp_fut_ap", "imp_fut_az", "imp_fut_tp", "imp_fut_tz"
    )


def implieds_wide(spark: SparkSession, root: str) -> DataFrame:
    """At every front tick, the latest implied futures bid and ask of every front option."""
    return _analytics(spark, root).implieds_wide()


def enrich_options_front(spark: SparkSession, root: str) -> DataFrame:
    """The enriched ``front`` table of the files still pending for the ``enriched`` store."""
    pending = catalog.pending_files(
        read_table(spark, root, LANDING_FILES), read_table(spark, root, STORE_MANIFEST), "enriched"
    ).select("file_id")
    opts = read_table(spark, root, OPTION_TICKS).join(pending, "file_id", "left_semi")
    return opt_ops.OptionAnalytics(opts).enriched.select(*opt_ops.ENRICHED_COLUMNS)


PRICE_BAND = (0.5, 2.0)


def price_band_dataset(spark: SparkSession, root: str, lo: float = PRICE_BAND[0], hi: float = PRICE_BAND[1]) -> DataFrame:
    """Enriched front ticks of all files whose ask lies strictly inside ``(lo, hi)``."""
    analytics = _analytics(spark, root)  # smiles come from all rows, prices only for the band
    return analytics.enrich(opt_ops.ask_price_band(analytics.front_priced, lo, hi)).select(*opt_ops.ENRICHED_COLUMNS)


def put_call_forward(spark: SparkSession, root: str) -> DataFrame:
    """Put-call parity forward per strike and minute against the quoted forward."""
    return _analytics(spark, root).put_call_forward()


def implied_futures_basis(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, option-implied futures mids against the quoted futures mid."""
    return _analytics(spark, root).implied_futures_basis()


def option_volume_by_strike(spark: SparkSession, root: str) -> DataFrame:
    """Traded option lots and value per file, expiry, strike and kind."""
    return opt_ops.option_volume_by_strike(distinct_ticks(read_table(spark, root, OPTION_TICKS)))


def option_store_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per stored KRX file, counts of the data faults the option jobs must handle."""
    return quality.option_store_quality(read_table(spark, root, OPTION_TICKS))




def option_smile_fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per file and minute, the smile's number of knots and how far each is from the curve through the others."""
    return _analytics(spark, root).smile_fit_quality
