"""Costly steps are done once, and rows are reduced before an entity's rows meet."""

import datetime as dt

import numpy as np
import pytest

from macrolens import catalog
from macrolens.operators import panel
from macrolens.plans import recession, scenarios


def month(i):
    return dt.date(1980 + i // 12, i % 12 + 1, 1)


@pytest.fixture
def feature_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(e, month(i), *map(float, rng.normal(size=len(recession.FEATURES))), float(i % 40 < 6)) for e in (1, 2) for i in range(300)]
    return spark.createDataFrame(rows, f"entity_id long, month date, {', '.join(f + ' double' for f in recession.FEATURES)}, USREC double")


def counted(monkeypatch, module, name, result):
    calls = []
    monkeypatch.setattr(module, name, lambda *args, **named: calls.append(args) or result)
    return calls


def test_months_are_reduced_before_the_rows_of_an_entity_meet(spark):
    day = dt.date(2020, 1, 31)
    rows = [(1, "UNRATE", dt.date(2020, 1, 1), 2.0), (1, "UNRATE", dt.date(2020, 1, 1), 4.0), (1, "UNRATE", day, 9.0),
            (1, "FEDFUNDS", day, 1.0), (1, "OTHER", dt.date(2020, 3, 5), 5.0), (2, "OTHER", day, 7.0)]
    obs = spark.createDataFrame(rows, "entity_id long, series_id string, observation_date date, value double")
    wide = panel.monthly_panel(obs, ["UNRATE", "FEDFUNDS"], fill_limit=0, span_series=None)
    assert sorted(map(tuple, wide.collect())) == [
        (1, dt.date(2020, 1, 1), 6.0, 1.0), (1, dt.date(2020, 2, 1), None, None), (1, dt.date(2020, 3, 1), None, None), (2, dt.date(2020, 1, 1), None, None)]
    after_last_shuffle = panel.monthly_panel(obs)._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "Aggregate" not in after_last_shuffle


def test_scenario_recession_builds_the_features_once(spark, monkeypatch, feature_rows):
    calls = counted(monkeypatch, recession, "feature_panel", feature_rows)
    asked = spark.createDataFrame([(7, 1, 0.5, 4.0, 2.0, 2.0, 2.0), (8, 3, 0.5, 4.0, 2.0, 2.0, 2.0)],
                                  "scenario_id long, entity_id long, t10y2y double, unrate double, fedfunds double, cpi_yoy double, gdp_yoy double")
    found = {r.scenario_id: r for r in scenarios._scenario_recession(spark, "", asked).collect()}
    assert 0 < found[7].probability < 1 and found[8].band == "unknown"
    assert len(calls) == 1


def test_history_stats_take_the_last_values_in_one_shuffle(spark):
    series = [s for _, s in catalog.SCENARIO_FIELDS]
    values = [None if i % 3 == 0 else float(i * i) for i in range(240)]
    few = [float(i) if i < 35 else None for i in range(240)]
    rows = [(1, month(i), values[i], *[few[i]] * (len(series) - 1)) for i in range(240)]
    table = spark.createDataFrame(rows, f"entity_id long, month date, {', '.join(s + ' double' for s in series)}")
    stats = scenarios.history_stats(spark, "", stationary=table)
    last = [v for v in values if v is not None][-120:]
    row = stats.first()
    assert row[f"m_{series[0]}"] == pytest.approx(np.mean(last)) and row[f"s_{series[0]}"] == pytest.approx(np.std(last, ddof=1))
    assert row[f"m_{series[1]}"] is None and row[f"s_{series[1]}"] is None
    assert scenarios.history_stats(spark, "", stationary=table)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
