"""Reports and stored models: agreement with SQL, and cases worked by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from macrolens.plans import  recession, reports, scenarios, signals
from tests.support import check_against_sql, data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["revision_report", "observation_quality_report"])
def test_report_agrees_with_sql(spark, name, folder):
    root = data_root(folder)
    check_against_sql(getattr(reports, name)(spark, root), getattr(reports, f"{name.upper()}_SQL"), root, ["entity_id", "series_id"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_market_rates_on_release_days_agree_with_sql(spark, folder):
    root = data_root(folder)
    check_against_sql(reports.releases_with_market_rates(spark, root), reports.RELEASES_WITH_MARKET_RATES_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, keys", [
    (signals.realtime_sahm_signal, signals.REALTIME_SAHM_SIGNAL_SQL, ["entity_id", "as_of"])])
def test_monitor_agrees_with_sql(spark, job, sql, keys, folder):
    root = data_root(folder)
    check_against_sql(job(spark, root), sql, root, keys)


def test_yearly_models_learn_from_ended_windows_only(spark, root):
    """The row of one year against a fit on the months known then, ranked pair by pair."""
    got = {r.year: r for r in recession.recession_forecast_validation(spark, root).collect()}
    year = max(y for y, r in got.items() if r.auc is not None)
    rows = recession.recession_labels(recession.feature_panel(spark, root), "forward").na.drop(subset=[*recession.FEATURES, "label"])
    known = rows.where(F.col("month") < dt.date(year - 1, 1, 1))
    scored = rows.where(F.year("month") == year).withColumn("p", recession.probability(recession.fit_logistic(known))).select("label", "p").collect()
    pairs = [(a.p > b.p) + 0.5 * (a.p == b.p) for a in scored for b in scored if a.label > b.label]
    assert (got[year].n_train, got[year].n) == (known.count(), len(scored))
    assert got[year].auc == pytest.approx(sum(pairs) / len(pairs), abs=1e-6)
    assert got[year].brier == pytest.approx(sum((r.p - r.label) ** 2 for r in scored) / len(scored), abs=1e-6)


def test_net_risk_goes_by_whole_percent(spark):
    values = [0.49496, 0.4949, 0.245, 0.2449, 0.095, 0.0949, None]
    got = spark.createDataFrame([(v,) for v in values], "p double").select(scenarios.net_risk(F.col("p"))).collect()
    assert [r[0] for r in got] == ["High", "Elevated", "Elevated", "Moderate", "Moderate", "Low", "Low"]


def test_unusable_stored_models_are_passed_over(spark):
    good = [("unrate", 5.0, 2.0, 1.0)]
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, 7, "recession", day(1), 0.5, good), (2, 7, "recession", day(2), 0.5, good), (3, 7, "recession", day(2), 0.1, good),
            (4, 7, "recession", day(3), None, good), (5, 7, "recession", day(3), 0.1, []), (6, 7, "trial", day(4), 0.1, good),
            (7, 7, "recession", day(5), 0.1, [("unrate", 5.0, 0.0, 1.0)]), (8, 7, "recession", day(5), 0.1, [("other", 5.0, 1.0, 1.0)]),
            (9, 7, "recession", day(5), 0.1, good * 2), (10, 7, "recession", day(5), 0.1, [("unrate", math.nan, 1.0, 1.0)]), (11, 8, "recession", day(5), 0.1, None)]
    stored = spark.createDataFrame(rows, "model_id long, entity_id long, model_name string, trained_at timestamp, intercept double, "
                                         "terms array<struct<feature:string,mean:double,scale:double,coefficient:double>>")
    assert [(r.entity_id, r.model_id) for r in recession.usable_models(stored).collect()] == [(7, 3)]


def test_readings_carry_the_words_of_their_category(spark, root):
    rows = reports.conditions_indicator_readings(spark, root).collect()
    assert rows and all(r.category_label in reports.CATEGORY_LABELS[r.category] for r in rows)
    place = {r: reports.CATEGORY_LABELS[r.category].index(r.category_label) for r in rows}
    assert all(r.status == ("red", "red", "yellow", "green", "green")[k] for r, k in place.items())
