"""Approximate summaries within their stated error, iterative trimming against
a brute-force loop, and the risk model's held-out quality."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from staylens.functions.text import normalise_code
from staylens.operators import outliers
from staylens.plans import risk, stays


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + tol) * n and at_or_below >= (q - tol) * n


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_lead_time_quantiles(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    b = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet")
    values = defaultdict(list)
    for r in b.select("hotel_id", "lead_time").collect():
        if r.lead_time is not None:
            values[r.hotel_id].append(r.lead_time)
    for row in stays.approx_lead_time_quantiles(spark, tables_dir).collect():
        vals = values[row.hotel_id]
        assert row.n == len(vals)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            assert _rank_ok(vals, v, q), (row.hotel_id, q)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_adr_percentiles(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    b = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet").where("is_canceled = 0")
    values = defaultdict(list)
    for r in b.select("hotel", "arrival_date_year", "arrival_date_month", "adr").collect():
        values[(r.hotel, r.arrival_date_year, r.arrival_date_month)].append(r.adr)
    for row in stays.approx_adr_percentiles_by_month(spark, tables_dir).collect():
        vals = values[(row.hotel, row.arrival_date_year, row.arrival_date_month)]
        assert row.n == len(vals)
        assert _rank_ok(vals, row.p50_adr, 0.5) and _rank_ok(vals, row.p90_adr, 0.9)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_distinct_guests_within_error(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    b = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet")
    exact = {
        r.country: r.g
        for r in b.groupBy(normalise_code("country").alias("country")).agg(F.count_distinct("guest_id").alias("g")).collect()
    }
    for row in stays.approx_distinct_guests_by_country(spark, tables_dir).collect():
        assert abs(row.distinct_guests - exact[row.country]) <= 0.05 * exact[row.country]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_heavy_agents(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    b = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet")
    n = b.count()
    counts = Counter(r.agent for r in b.select("agent").collect())
    got = {r.agent: r for r in stays.approx_heavy_agents(spark, tables_dir).collect()}
    for agent, c in counts.items():
        if agent is not None and c >= 0.01 * n:
            assert agent in got
    for agent, r in got.items():
        assert counts[agent] >= 0.005 * n
        assert abs(r.rows_estimate - counts[agent]) <= 0.001 * n
        assert math.isclose(r.share_estimate, r.rows_estimate / n)


def _trim_brute_force(values, k=3.0):
    kept, iterations = list(values), 0
    while len(kept) >= 3:
        m, s = np.mean(kept), np.std(kept, ddof=1)
        nxt = [x for x in kept if not abs(x - m) > k * s]
        if len(nxt) == len(kept):
            break
        kept, iterations = nxt, iterations + 1
    sd = float(np.std(kept, ddof=1)) if len(kept) >= 2 else None
    return len(kept), len(values) - len(kept), iterations, float(np.mean(kept)), sd


def test_outlier_trim_matches_loop(spark):
    rng = np.random.default_rng(5)
    rows = []
    for h in range(4):
        base = list(rng.normal(100 + 10 * h, 15, 300)) + [900.0, -400.0, 2500.0, 5000.0 + h]
        rows += [(h, float(x)) for x in base]
    rows += [(9, 50.0), (9, 50.0)]  # a hotel with too few values to trim
    df = spark.createDataFrame(rows, "hotel_id long, adr double")
    got = {r.hotel_id: r for r in outliers.trim_outliers(df).collect()}
    for h in {r[0] for r in rows}:
        kept, removed, iterations, mean, sd = _trim_brute_force([x for hh, x in rows if hh == h])
        r = got[h]
        assert (r.kept, r.removed, r.iterations) == (kept, removed, iterations)
        assert math.isclose(r.mean_adr, mean, rel_tol=1e-9)
        assert (r.sd_adr is None and sd is None) or math.isclose(r.sd_adr, sd, rel_tol=1e-9)


def test_outlier_trim_on_bookings(spark, tables_dir):
    b = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet").where("is_canceled = 0")
    values = defaultdict(list)
    for r in b.select("hotel_id", "adr").collect():
        values[r.hotel_id].append(r.adr)
    for r in stays.adr_outlier_trim(spark, tables_dir).collect():
        kept, removed, iterations, mean, sd = _trim_brute_force(values[r.hotel_id])
        assert (r.kept, r.removed, r.iterations) == (kept, removed, iterations)
        assert math.isclose(r.mean_adr, mean, rel_tol=1e-9)


def test_risk_model_quality(spark, tables_dir):
    import tempfile

    from pyspark.ml import PipelineModel

    from staylens.operators import risk as risk_ops

    root = tempfile.mkdtemp(prefix="risk-")
    b = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet")
    scores = risk.run_cancellation_risk_model(spark, b, f"{root}/model", f"{root}/scores")
    reloaded = risk_ops.score_bookings(PipelineModel.load(f"{root}/model"), b)
    again = {r.booking_id: r.cancel_probability for r in reloaded.collect()}
    assert all(abs(again[r.booking_id] - r.cancel_probability) < 1e-12 for r in scores.collect())
    outcome = b.where("arrival_date_year = 2024").select("booking_id", "is_canceled").distinct()
    ids = b.where("arrival_date_year = 2024").select("booking_id").distinct().count()
    assert scores.count() == ids == scores.select("booking_id").distinct().count()
    joined = outcome.join(scores, "booking_id").withColumn("label", F.col("is_canceled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(joined)
    stats = joined.agg(F.avg("cancel_probability"), F.avg("is_canceled"), F.min("cancel_probability"),
                       F.max("cancel_probability")).first()
    assert auc >= 0.75
    assert abs(stats[0] - stats[1]) <= 0.03
    assert 0.0 <= stats[2] and stats[3] <= 1.0


def test_constant_rates_are_no_outliers(spark):
    rows = [(1, 0.1)] * 3 + [(2, 51.11)] * 3 + [(3, 7.0)]
    got = {r.hotel_id: r for r in outliers.trim_outliers(spark.createDataFrame(rows, "hotel_id long, adr double")).collect()}
    assert [(got[h].kept, got[h].removed, got[h].iterations) for h in (1, 2, 3)] == [(3, 0, 0), (3, 0, 0), (1, 0, 0)]
    assert (got[2].mean_adr, got[2].sd_adr, got[3].sd_adr) == (51.11, 0.0, None)
