"""Queries with a SQL statement of their result agree with it on the small tables
and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from macrolens.plans import panels


def test_approx_history_percentile_is_within_one_point(spark, root):
    from tests.support import duck
    got = panels.approx_history_percentile(spark, root).toPandas().set_index(
        ["entity_id", "series_id"])
    exact = duck(root).execute("""
        WITH r AS (SELECT * FROM observations WHERE value IS NOT NULL AND NOT isnan(value)
                   AND observation_date >= DATE '1990-01-01'),
        l AS (SELECT entity_id, series_id, max(observation_date) AS d FROM r GROUP BY ALL),
        v AS (SELECT r.entity_id, r.series_id, avg(value) AS latest FROM r JOIN l
              ON r.entity_id = l.entity_id AND r.series_id = l.series_id AND r.observation_date = l.d
              GROUP BY ALL)
        SELECT r.entity_id, r.series_id, count(*) AS n_exact,
               100.0 * (count(*) FILTER (WHERE value < latest)
                        + 0.5 * count(*) FILTER (WHERE value = latest)) / count(*) AS pct
        FROM r JOIN v USING (entity_id, series_id) GROUP BY ALL""").df().set_index(
        ["entity_id", "series_id"])
    joined = got.join(exact, how="inner")
    assert len(joined) == len(got) == len(exact)
    assert (joined["n"] == joined["n_exact"]).all()
    assert (abs(joined["percentile_est"] - joined["pct"]) <= 1.0).all()
