"""The sketch-based jobs stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from creasework import jobs


def test_approx_batters_faced_within_error(spark, small):
    staging = jobs.tidied_staging(spark, small)
    exact = {r.bowler: r.n for r in staging["staged_deliveries"].groupBy("bowler")
             .agg(F.count_distinct("batter").alias("n")).collect()}
    approx = {r.player_name: r.batters for r in jobs.approx_batters_faced(spark, small).collect()}
    assert set(approx) == set(exact)
    for name, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(approx[name] - n) <= allowed, (name, n, approx[name])


def test_approx_quantiles_within_rank_error(spark, small):
    totals = {}
    for r in jobs.fact_match(spark, small).where("total_runs IS NOT NULL").collect():
        totals.setdefault(r.match_type, []).append(r.total_runs)
    for r in jobs.approx_match_total_quantiles(spark, small).collect():
        values = sorted(totals[r.match_type])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1), (r.match_type, q)
