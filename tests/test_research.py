"""Walk-forward test, lead and lag, feed gaps and smile quality against plain calculations over the same rows."""

import bisect
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import options as option_ops
from tickframe.operators import training
from tickframe.plans import futures, options
from tickframe.sources.tables import read_table

PAST = list(training.PAST_COLUMNS)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    past, future = futures.training_past(spark, sf001), futures.training_future(spark, sf001).drop("source_date")
    return past.join(future, ["file_id", "session", "t", "product"]).toPandas()


def test_walk_forward_equals_a_fit_from_scratch_for_each_date(spark, sf001, rows):
    got = {(r["product"], r.source_date): r for r in futures.future_move_walk_forward(spark, sf001).collect()}
    known, seen = rows.dropna(subset=[*PAST, "p5s"]), 0
    for product, part in known.groupby("product"):
        for day in sorted(part["source_date"].unique()):
            train, test = part[part["source_date"] < day], part[part["source_date"] == day]
            design = lambda p: np.column_stack([np.ones(len(p)), p[PAST].to_numpy()])
            if len(train) < 50 or np.linalg.matrix_rank(design(train) / np.abs(design(train)).max(0).clip(1e-300)) < 7:
                assert (product, day) not in got
                continue
            beta = np.linalg.lstsq(design(train), train["p5s"].to_numpy(), rcond=1e-14)[0]
            mse = ((test["p5s"] - design(test) @ beta) ** 2).mean()
            base = ((test["p5s"] - train["p5s"].mean()) ** 2).mean()
            row, seen = got[product, day], seen + 1
            assert (row.n_train, row.n_test) == (len(train), len(test))
            assert row.mse == pytest.approx(mse, rel=1e-6, abs=1e-18) and row.base_mse == pytest.approx(base, rel=1e-6, abs=1e-18)
            assert row.r2 is None if base == 0 else row.r2 == pytest.approx(1 - mse / base, abs=1e-5)
    assert seen == len(got) > 0


def test_lead_lag_equals_pairwise_correlations(spark, sf001, rows):
    got = {(r.lead_product, r.follow_product): (r.n, r.corr) for r in futures.lead_lag_correlation(spark, sf001).collect()}
    keys, want = ["file_id", "session", "t"], {}
    pairs = rows[[*keys, "product", "m5s"]].dropna().merge(rows[[*keys, "product", "p5s"]].dropna(), on=keys)
    for names, part in pairs.groupby(["product_x", "product_y"]):
        x, y = -part["m5s"].to_numpy(), part["p5s"].to_numpy()
        want[names] = (len(part), np.corrcoef(x, y)[0, 1] if len(part) > 1 and np.ptp(x) > 0 and np.ptp(y) > 0 else None)
    assert got.keys() == want.keys()
    for names, (n, corr) in want.items():
        assert got[names][0] == n
        assert got[names][1] is None if corr is None else got[names][1] == pytest.approx(corr, abs=1e-9)


def test_gaps_match_a_plain_loop(spark, sf001):
    threshold = 60 * 10**9
    ticks = read_table(spark, sf001, "futures_ticks").select("file_id", "symbol", "local_time", "seq").distinct().toPandas()
    panel = futures._panel(spark, sf001)
    placed = panel.series.join(panel.timeline, ["file_id", "t"]).select("file_id", "seq", "session").toPandas()
    spans = placed.merge(ticks, on=["file_id", "seq"]).groupby(["file_id", "session"])["local_time"].agg(["min", "max"])
    feed = {f: sorted(set(part["local_time"])) for f, part in ticks.groupby("file_id")}
    want = set()
    for (f, symbol), part in ticks.sort_values(["local_time", "seq"]).groupby(["file_id", "symbol"]):
        times = part["local_time"].tolist()
        for a, b in zip(times, times[1:]):
            inside = [s for s, span in spans.loc[f].iterrows() if span["min"] <= a and b <= span["max"]] if f in spans.index else []
            if b - a >= threshold and inside:
                seen = feed[f][bisect.bisect_left(feed[f], a) : bisect.bisect_right(feed[f], b)]
                want.add((f, symbol, min(inside), a, b, b - a, max(np.diff(seen).tolist())))
    got = futures.tick_gap_report(spark, sf001).drop("source_date").collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_smile_quality_equals_curves_fitted_without_each_knot(spark, sf0001):
    example = spark.createDataFrame([(1, 5, -0.1, 0.20), (1, 5, 0.0, 0.17), (1, 5, 0.2, 0.23), (1, 6, 0.1, 0.2)], "file_id long, bucket long, moneyness double, raw_vol double")
    found = {r.bucket: r for r in option_ops.leave_one_out_residuals(example).collect()}
    assert found[5].rms_residual == pytest.approx(0.04) and found[5].max_residual == pytest.approx(0.04)
    assert found[6].knots == 1 and found[6].rms_residual is None

    analytics = options._analytics(spark, sf0001)
    knots = analytics.vol_snapshots.select("file_id", "bucket", "strike", F.col("moneyness").alias("m"), F.col("raw_vol").alias("v")).toPandas()
    # Each knot in turn is asked of the curve through the others, as a minute of its own.
    asked, truth = [], defaultdict(list)
    for (f, bucket), part in knots.sort_values("m").groupby(["file_id", "bucket"]):
        part = part.reset_index(drop=True)
        for k in range(1, len(part) - 1):
            name = len(truth[None])
            truth[None].append((f, bucket, part["v"][k]))
            asked += [(0, name, float(s), float(m), float(v), i != k) for i, (s, m, v) in enumerate(zip(part["strike"], part["m"], part["v"]))]
    curve = option_ops.natural_cubic_smile(spark.createDataFrame(asked, "file_id long, bucket long, strike double, m double, v double, is_knot boolean"))
    off = defaultdict(list)
    for r in curve.collect():
        f, bucket, vol = truth[None][r.bucket]
        off[f, bucket].append(vol - r.vol)
    minutes = analytics.front.select("file_id", option_ops.minute_bucket().alias("bucket")).distinct().count()
    got = analytics.smile_fit_quality.withColumn("bucket", (F.unix_timestamp("bucket_start") / 60).cast("long")).collect()
    assert len(got) == minutes
    for r in got:
        assert r.too_few == (r.knots < 3) and (r.rms_residual is None) == r.too_few
        if not r.too_few:
            errors = np.array(off[r.file_id, r.bucket])
            assert len(errors) == r.knots - 2 and r.max_residual == pytest.approx(np.abs(errors).max(), abs=1e-9)
            assert r.rms_residual == pytest.approx(np.sqrt((errors**2).mean()), abs=1e-9)
