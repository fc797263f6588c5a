"""Small hand-computed cases for windows, bands, scenarios, ingestion and lineage."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from pyspark.sql import functions as F

from macrolens.functions.columns import rnd
from macrolens.operators import aggregates, windows
from macrolens.plans import scenarios
from macrolens.sources import lineage


def months(n, start=dt.date(2000, 1, 1)):
    out = []
    for i in range(n):
        y, m = divmod(start.month - 1 + i, 12)
        out.append(dt.date(start.year + y, m + 1, 1))
    return out


def test_streak_counts_consecutive_inverted_months(spark):
    vals = [1.0, -1.0, -1.0, None, -1.0]
    df = spark.createDataFrame([(1, d, v) for d, v in zip(months(5), vals)],
                               "entity_id long, month date, t10y2y double")
    got = windows.with_streak(df, F.col("t10y2y") < 0, ["entity_id"], "month").orderBy("month")
    assert [r.streak for r in got.collect()] == [0, 1, 2, 0, 1]


def test_percentile_of_latest_counts_ties_half(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 3.0]
    df = spark.createDataFrame([(1, d, v) for d, v in zip(months(5), vals)],
                               "entity_id long, month date, value double")
    row = aggregates.percentile_of_latest(df, ["entity_id"], "month").first()
    assert (row.latest, row.n, row.percentile) == (3.0, 5, 70)


def test_rounding_scales_the_double(spark):
    df = spark.createDataFrame([(4.475,), (2.675,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got == [4.47, 2.68, -0.13, None]


@pytest.mark.parametrize("changed, regime", [
    ({}, "Expansion"),
    ({"cpi_yoy": 4.0, "fedfunds": 3.5}, "Expansion"),            # inflation must exceed 4
    ({"cpi_yoy": 4.01, "fedfunds": 3.01}, "Tightening"),
    ({"cpi_yoy": 4.01, "fedfunds": 3.0}, "Balanced"),            # nor is it an expansion any more
    ({"fedfunds": 5.01, "t10y2y": -0.01}, "Tightening"),
    ({"fedfunds": 5.0, "t10y2y": -0.01}, "Expansion"),
    ({"unrate": 4.5}, "Balanced"),                               # neither below nor above 4.5
    ({"unrate": 4.51}, "Recovery"),
    ({"gdp_yoy": 0.49, "unrate": 5.51, "t10y2y": -0.51}, "Recession"),
    ({"gdp_yoy": 0.49, "unrate": 5.5, "t10y2y": -0.51}, "Recovery"),  # two votes only
    ({"gdp_yoy": 0.5, "unrate": 5.51, "t10y2y": -0.51, "rsxfs_yoy": -0.01}, "Recession"),
])
def test_regime_rules_at_their_edges(spark, changed, regime):
    plain = {"fedfunds": 2.5, "cpi_yoy": 2.25, "gdp_yoy": 2.75, "unrate": 4.25, "t10y2y": 0.25, "houst_yoy": 0.0, "rsxfs_yoy": 2.5}
    df = spark.createDataFrame([(1, *(plain | changed).values())], "scenario_id long, " + ", ".join(f"{c} double" for c in plain))
    assert scenarios.regime_rule(df).first().regime == regime


def test_policy_rate_at_target_is_neutral_plus_target(spark):
    df = spark.createDataFrame([(1, 4.5, 2.0, 2.5), (2, 4.5, 3.0, 1.5)], "scenario_id long, fedfunds double, cpi_yoy double, gdp_yoy double")
    got = {r.scenario_id: (r._taylor, r._gap) for r in scenarios._policy(df).collect()}
    assert got == {1: (4.0, 0.5), 2: (5.0, -0.5)}


def test_hot_keys_are_split_without_an_upper_limit(spark):
    big = spark.range(3000).select(F.lit(1).cast("long").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(1, "x")], "k long, t string")
    left, right, keys = scenarios.salted(big, small, "k", rows_per_task=2)
    assert right.count() == 1500
    assert left.join(right, keys).count() == 3000


def test_missing_retail_input_defaults_to_three(spark):
    df = spark.createDataFrame([(1, 2.0, 2.0, 3.0, 4.0, 0.5, None, None)],
                               "scenario_id long, fedfunds double, cpi_yoy double, gdp_yoy double, "
                               "unrate double, t10y2y double, houst_yoy double, rsxfs_yoy double")
    assert scenarios.regime_rule(df).first().regime == "Expansion"


def _payloads(spark):
    # Made-up landed responses covering each validation rule.
    good = ('{"observations": [{"date": "2020-01-01", "value": " 1.5 ", "realtime_start": '
            '"2020-02-01", "realtime_end": "x"}, {"date": "2020-02-30", "value": "2"}, '
            '{"date": "2020-03-01", "value": "."}, {"date": "2020-04-01", "value": "NaN"}, '
            '{"date": "2020-05-01", "value": "1,234.5"}, {"date": "2020-6-01", "value": "3"}, '
            '{"date": "2020-07-01", "value": "abc"}, {"date": "2020-08-01", "value": ""}]}')
    ts = dt.datetime(2025, 1, 1, 0, 0)
    rows = [(1, ts, 200, good), (1, ts, 200, good), (2, ts, 200, '{"observations": [{"date": '),
            (3, ts, 500, None), (4, ts, 200, "Internal error"), (5, ts, 200, '{"observations": []}')]
    pay = spark.createDataFrame(rows, "request_id long, landed_at timestamp, http_status int, "
                                      "body string")
    req = spark.createDataFrame([(i, 1, 7, s, ts, None) for i, s in
                                 [(1, " unrate "), (2, "GDP"), (3, "GDP"), (4, "HOUST"), (5, "PAYEMS"),
                                  (6, "CPIAUCSL")]],
                                "request_id long, run_id long, entity_id long, series_id string, "
                                "requested_at timestamp, observation_start date")
    return pay, req


def test_ancestors_end_on_cycles_and_count_fewest_steps(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("a", "e"), ("b", "e"),
             ("e", "f"), ("a", "b")]
    df = spark.createDataFrame([(s, t, "feeds") for s, t in edges],
                               "source_id string, target_id string, relationship string")
    got = {(r.node_id, r.ancestor_id): r.depth for r in lineage.ancestors(df).collect()}
    parents = {}
    for s, t in edges:
        parents.setdefault(t, set()).add(s)
    want = {}
    for node in parents:
        frontier, depth, seen = set(parents[node]), 1, {}
        while frontier:
            for a in frontier:
                seen.setdefault(a, depth)
            frontier = {p for a in frontier for p in parents.get(a, ())} - set(seen)
            depth += 1
        for a, k in seen.items():
            want[(node, a)] = k
    assert got == want
    assert got[("a", "a")] == 3 and got[("d", "d")] == 1


@pytest.mark.parametrize("seed", range(3))
def test_ancestors_of_random_graphs_equal_a_walk_from_each_node(spark, seed):
    random = np.random.default_rng(seed)
    edges = [(f"n{a}", f"n{b}") for a, b in random.integers(0, 30, (35, 2))] + [(f"c{k}", f"c{k + 1}") for k in range(21)]
    above, want = {}, set()
    for source, target in edges:
        above.setdefault(target, set()).add(source)
    for node in above:
        now, depth, seen = above[node], 1, {}
        while now:
            seen |= dict.fromkeys(now, depth)
            now, depth = {s for n in now for s in above.get(n, ())} - seen.keys(), depth + 1
        want |= {(node, a, d) for a, d in seen.items()}
    got = lineage.ancestors(spark.createDataFrame(edges + edges[:3], "source_id string, target_id string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_ranged_row_windows_match_one_window_per_key(spark):
    # Made-up series: one key with many rows and repeated dates, two small keys.
    rows = [(1, "HOT", dt.date(2000, 1, 1) + dt.timedelta(days=i // 3), float(i % 7))
            for i in range(900)]
    rows += [(2, "A", dt.date(2001, 1, i + 1), float(i)) for i in range(5)]
    rows += [(3, "B", dt.date(2002, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "entity_id long, series_id string, d date, v double")
    got = windows.ranged_row_windows(df, ["entity_id", "series_id"], ["d", "v"], "v",
                                     (1, 3, 12), 12, partitions=7).toPandas()
    w = "PARTITION BY entity_id, series_id ORDER BY d, v"
    df.createOrReplaceTempView("ranged_rows")
    want = spark.sql(f"""SELECT *, lag(v, 1) OVER ({w}) AS lag_1, lag(v, 3) OVER ({w}) AS lag_3,
        lag(v, 12) OVER ({w}) AS lag_12,
        avg(v) OVER ({w} ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS mean_12
        FROM ranged_rows""").toPandas()
    from tests.support import assert_frames_match
    assert_frames_match(got, want)


def test_asof_join_takes_the_latest_right_value_at_or_before(spark):
    from macrolens.operators import joins
    left = spark.createDataFrame([(1, dt.date(2020, 1, 31)), (1, dt.date(2020, 2, 1)),
                                  (1, dt.date(2019, 12, 1)), (2, dt.date(2020, 3, 1))],
                                 "entity_id long, d date")
    right = spark.createDataFrame([(1, dt.date(2020, 1, 1), 1.0, None),
                                   (1, dt.date(2020, 2, 1), 2.0, 5.0)],
                                  "entity_id long, d date, a double, b double")
    got = {(r.entity_id, r.d): (r.a, r.b) for r in
           joins.asof_join(left, right, ["entity_id"], "d", ["a", "b"]).collect()}
    assert got == {(1, dt.date(2020, 1, 31)): (1.0, None), (1, dt.date(2020, 2, 1)): (2.0, 5.0),
                   (1, dt.date(2019, 12, 1)): (None, None), (2, dt.date(2020, 3, 1)): (None, None)}


@pytest.mark.parametrize("rows_per_range", [1 << 20, 50, 7])
def test_asof_join_in_ranges_equals_one_window_per_key(spark, rows_per_range):
    from macrolens.operators import joins
    random = np.random.default_rng(rows_per_range)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=int(random.integers(400)))
    key = lambda: [1, 1, 1, 2, None][random.integers(5)]
    left = spark.createDataFrame([(key(), day() if k else None, k % 50) for k in range(600)], "entity_id long, d date, n long")
    maybe = lambda: float(random.integers(100)) if random.random() < 0.2 else None
    days = {(key(), day()) for _ in range(500)}
    right = spark.createDataFrame([(*k, maybe(), maybe()) for k in days], "entity_id long, d date, a double, b double")
    got = joins.ranged_asof_join(left, right, ["entity_id"], "d", ["a", "b"], rows_per_range=rows_per_range)
    want = joins.asof_join(left, right, ["entity_id"], "d", ["a", "b"])
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_of_right_rows_at_one_time_the_last_one_counts(spark):
    from macrolens.operators import joins
    left = spark.createDataFrame([(1, 5.0)] * 2, "k long, t double")
    right = spark.createDataFrame([(1, 5.0, 1, 9.0), (1, 5.0, 2, 3.0), (1, 5.0, 2, 4.0), (1, 5.0, 3, None)], "k long, t double, load int, v double")
    assert [r.v for r in joins.ranged_asof_join(left, right, ["k"], "t", ["v"], ["load"]).collect()] == [4.0, 4.0]


def test_alert_stream_revises_on_late_rows_and_matches_batch(spark):
    from macrolens.streaming import alerts
    base = tempfile.mkdtemp(prefix="alert-test-", dir=spark.conf.get("spark.checkpoint.dir"))
    schema = "entity_id long, series_id string, observation_date date, value double"
    # Made-up unemployment path: flat, then a jump that crosses the signal threshold.
    path = [4.0] * 14 + [4.3, 4.8, 5.2, 5.5, 5.6] + [5.6] * 5
    days = months(len(path))
    first = [(1, "UNRATE", d, v) for d, v in zip(days, path)]
    # Two late readings pull month 16 down to 4.33, so the crossing moves from month 16 to 17.
    late = [(1, "UNRATE", days[16], 3.9), (1, "UNRATE", days[16], 3.9)]
    later = [(2, "UNRATE", d, v) for d, v in zip(days, path)]
    src = os.path.join(base, "in")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "0"))
    full = spark.createDataFrame([], schema).schema
    alerts.run_sahm_alerts(spark, src + "/*", full, os.path.join(base, "t"), os.path.join(base, "c"))
    before = {(r.entity_id, r.month) for r in alerts.read_alerts(spark, os.path.join(base, "t")).collect()}
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(src, "1"))
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(os.path.join(src, "2"))
    alerts.run_sahm_alerts(spark, src + "/*", full, os.path.join(base, "t"), os.path.join(base, "c"))
    got = {(r.entity_id, r.month, r.sahm) for r in
           alerts.read_alerts(spark, os.path.join(base, "t")).collect()}
    everything = spark.createDataFrame(first + late + later, schema)
    want = {(r.entity_id, r.month, r.sahm) for r in alerts.crossings(everything).collect()}
    assert got == want
    assert before == {(1, days[16])}
    assert {k[:2] for k in got if k[0] == 1} == {(1, days[17])}


def test_alerts_pick_entities_after_their_rows_are_months(spark, monkeypatch):
    """All stored vintages of an entity would otherwise meet in one task of the join."""
    from macrolens.streaming import alerts
    base = tempfile.mkdtemp(prefix="alert-months-", dir=spark.conf.get("spark.checkpoint.dir"))
    rows = [(e, "UNRATE", d, 4.0 + (k > 14)) for e in (1, 2) for k, d in enumerate(months(20)) for _ in range(5)]
    schema, seen, plain = "entity_id long, series_id string, observation_date date, value double", [], alerts.month_crossings
    monkeypatch.setattr(alerts, "month_crossings", lambda m: seen.append(m.count()) or plain(m))
    alerts.update_alerts(spark, spark.createDataFrame(rows, schema), 0, base)
    assert seen == [40]
    assert [(r.entity_id, r.month) for r in alerts.read_alerts(spark, base).orderBy("entity_id").collect()] == [(1, months(20)[16]), (2, months(20)[16])]
    assert spark.read.parquet(f"{base}/log").count() == 2


def test_salted_join_equals_the_plain_join_with_a_hot_key(spark):
    # Made-up rows: entity 1 holds most scenarios.
    big = spark.createDataFrame([(i, 1 if i % 5 else 2) for i in range(500)],
                                "scenario_id long, entity_id long")
    small = spark.createDataFrame([(e, m) for e in (1, 2, 3) for m in range(4)],
                                  "entity_id long, month int")
    b, s, keys = scenarios.salted(big, small, "entity_id", rows_per_task=50)
    got = sorted(tuple(r) for r in b.join(s, keys).select("scenario_id", "entity_id", "month")
                 .collect())
    want = sorted(tuple(r) for r in big.join(small, "entity_id")
                  .select("scenario_id", "entity_id", "month").collect())
    assert got == want
    assert s.where("entity_id = 1").count() == 4 * 8
