"""Approximations stay within their error bounds; models meet their quality bars."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from haulstream import jobs
from haulstream.operators.models import CLUSTER_FEATURES


def test_distinct_drivers_within_five_percent(spark, sf001):
    trucks = jobs.truck_feed_ingest(spark, sf001)
    exact = {r[0]: r[1] for r in trucks.groupBy(F.date_from_unix_date(
        F.floor(F.col("event_time") / 86400000).cast("int"))).agg(F.countDistinct("driver_id")).collect()}
    for r in jobs.approx_distinct_drivers_daily(spark, sf001).collect():
        assert abs(r["drivers_estimate"] - exact[r["day"]]) <= round(0.05 * exact[r["day"]])


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - target) <= 0.01 * n for rk in ranks)


def test_lag_quantiles_rank_error(spark, sf001):
    lags = jobs._lags(spark, sf001)
    by_source = {}
    for r in lags.select("source", "lag_ms").collect():
        by_source.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_arrival_lag_quantiles(spark, sf001).collect():
        vals = by_source[r["source"]]
        assert r["records"] == len(vals)
        for q, col in ((0.5, "p50_lag_ms"), (0.9, "p90_lag_ms"), (0.99, "p99_lag_ms")):
            assert _rank_ok(vals, r[col], q)


def test_speed_quantiles_rank_error(spark, sf001):
    by_route = {}
    for r in jobs.truck_feed_ingest(spark, sf001).select("route_id", "speed").collect():
        by_route.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_speed_quantiles_by_route(spark, sf001).collect():
        assert _rank_ok(by_route[r["route_id"]], r["p50_speed"], 0.5)
        assert _rank_ok(by_route[r["route_id"]], r["p95_speed"], 0.95)


def test_heavy_trucks_bounds(spark, sf001):
    trucks = jobs.truck_feed_ingest(spark, sf001)
    total = trucks.count()
    shares = {r[0]: r[1] / total for r in trucks.groupBy("truck_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_heavy_trucks(spark, sf001).collect()}
    for truck, share in shares.items():
        if share >= 0.01:
            assert truck in got
        if share < 0.009:
            assert truck not in got
    for truck, est in got.items():
        assert abs(est - shares[truck]) <= 0.001


def _auc(labels, scores) -> float:
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_violation_model_auc(spark, sf001):
    scored = jobs.violation_risk_model(spark, sf001).toPandas()
    assert (scored.record_offset % 5 == 0).all()
    assert scored.score.between(0, 1).all()
    assert _auc(scored.label.values, scored.score.values) >= 0.72


def test_forecast_beats_carry_forward(spark, sf001):
    f = jobs.congestion_forecast(spark, sf001).toPandas()
    cells = f[f.baseline.notna()]
    assert len(cells) > 0
    assert (cells.forecast - cells.actual).abs().mean() <= 0.95 * (cells.baseline - cells.actual).abs().mean()


def test_clusters_are_a_fixed_point(spark, sf001):
    c = jobs.driver_risk_clusters(spark, sf001).toPandas()
    assert set(c.cluster) == {0, 1, 2, 3}
    z = c[CLUSTER_FEATURES].astype(float)
    sd = z.std(ddof=0).replace(0, np.nan)
    z = ((z - z.mean()) / sd).fillna(0.0).values
    means = np.stack([z[c.cluster.values == k].mean(axis=0) for k in range(4)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), c.cluster.values]
    assert (own <= d.min(axis=1) + 1e-9).all()
