"""Batch what-if scoring of a scenario table.

Every submitted scenario (any number per entity) is scored at once: a
simplified policy rule, rule-based regime and interpretation signals (pure
projections), plus scores against its entity's history: conditions z-scores,
the recession model on the entity's latest complete month, and the nearest
historical analogue months.  Panel statistics, model parameters and the
regime timeline are computed once per run and joined on ``entity_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens import catalog
from macrolens.functions.columns import rnd
from macrolens.plans import conditions, recession, regimes
from macrolens.plans import sqltext as q
from macrolens.session import materialize, new_run_dir, read_table

E, M = "entity_id", "month"
REQUIRED = catalog.REQUIRED_SCENARIO_FIELDS
FIELDS = [f for f, _ in catalog.SCENARIO_FIELDS]
FIELD_SERIES = dict(catalog.SCENARIO_FIELDS)
SIGN = conditions.SIGN
WEIGHT = conditions.WEIGHT
CATEGORY = conditions.CATEGORY


def valid_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Scenario rows once per ``scenario_id``, without those missing a required input."""
    sc = read_table(spark, root, "scenarios").dropDuplicates(["scenario_id"])
    ok = None
    for f in REQUIRED:
        c = F.col(f).isNotNull()
        ok = c if ok is None else ok & c
    return sc.where(ok)


def _policy(sc: DataFrame) -> DataFrame:
    rate = 2.0 + F.col("cpi_yoy") + 0.5 * (F.col("cpi_yoy") - 2.0) + 0.5 * (F.col("gdp_yoy") - 2.5)
    return sc.withColumn("_taylor", rate).withColumn("_gap", F.col("fedfunds") - F.col("_taylor"))


def scenario_taylor(spark: SparkSession, root: str) -> DataFrame:
    """Simplified policy-rule rate, gaps and a tight/loose/neutral signal."""
    sc = _policy(valid_scenarios(spark, root))
    signal = F.when(F.col("_gap") > 1, "tight").when(F.col("_gap") < -1, "loose").otherwise("neutral")
    return sc.select("scenario_id", E, rnd("_taylor", 2).alias("taylor_rate"),
                     rnd("fedfunds", 2).alias("actual_rate"),
                     rnd("_gap", 2).alias("policy_gap"),
                     rnd(F.col("cpi_yoy") - 2.0, 2).alias("pi_gap"),
                     rnd(F.col("gdp_yoy") - 2.5, 2).alias("output_gap"),
                     signal.alias("signal"))


def regime_rule(sc: DataFrame) -> DataFrame:
    """Add ``regime`` and ``rule_index`` from the first matching rule."""
    cpi, rate, gdp = F.col("cpi_yoy"), F.col("fedfunds"), F.col("gdp_yoy")
    spread, unrate = F.col("t10y2y"), F.col("unrate")
    retail = F.coalesce(F.col("rsxfs_yoy"), F.lit(3.0))
    votes = ((gdp < 0.5).cast("int") + (spread < -0.5).cast("int") + (unrate > 5.5).cast("int")
             + (retail < 0).cast("int"))
    rules = [
        ("Tightening", ((cpi > 4) & (rate > 3)) | ((rate > 5) & (spread < 0))),
        ("Recession", votes >= 3),
        ("Expansion", (gdp > 2.5) & (unrate < 4.5) & (retail > 2) & (cpi <= 4)),
        ("Recovery", (gdp > 0) & (unrate > 4.5) & (rate <= 5.5)),
    ]
    name, idx = F.lit("Balanced"), F.lit(5)
    for i, (label, cond) in reversed(list(enumerate(rules, start=1))):
        name = F.when(cond, F.lit(label)).otherwise(name)
        idx = F.when(cond, F.lit(i)).otherwise(idx)
    return sc.withColumn("regime", name).withColumn("rule_index", idx.cast("int"))


def scenario_regime(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based regime label for every valid scenario."""
    return regime_rule(valid_scenarios(spark, root)).select("scenario_id", "regime", "rule_index")


def scenario_signals(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative interpretation signals per scenario."""
    sc = _policy(valid_scenarios(spark, root))
    gdp, cpi, un, sp, gap = (F.col("gdp_yoy"), F.col("cpi_yoy"), F.col("unrate"), F.col("t10y2y"),
                             F.col("_gap"))
    hs, rt = F.col("houst_yoy"), F.col("rsxfs_yoy")

    def sig(name: str, direction: Column, strong: Column) -> Column:
        return F.when(direction.isNotNull(), F.struct(F.lit(name).alias("signal"),
                                                      direction.alias("direction"),
                                                      F.coalesce(strong, F.lit(False)).alias("strong")))

    def two(pos: Column) -> Column:
        return F.when(pos, "positive").otherwise("negative")

    parts = [
        sig("gdp", two(gdp >= 2.5), gdp < 0),
        sig("cpi", two(cpi <= 2.5), cpi > 4),
        sig("unrate", two(un <= 4.5), un >= 7),
        sig("spread", two(sp >= 0), sp > 0.5),
        sig("policy_gap", two(gap <= 0.5), (gap < -1) | (gap > 1.5)),
        sig("housing", F.when(hs > 5, "positive").when(hs < -5, "negative"), hs < -20),
        sig("retail", F.when(rt >= 3, "positive").when(rt < 0, "negative"), F.lit(False)),
    ]
    out = sc.select("scenario_id", F.explode(F.array(*parts)).alias("_s")).where(
        F.col("_s").isNotNull())
    return out.select("scenario_id", "_s.signal", "_s.direction", "_s.strong")


def baseline_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """One default scenario per entity from its latest stationary readings."""
    st = conditions.stationary_panel(spark, root)
    aggs = [rnd(F.max_by(F.col(s), F.when(F.col(s).isNotNull(), F.col(M))), 2).alias(f)
            for f, s in catalog.SCENARIO_FIELDS]
    return st.groupBy(E).agg(*aggs)


def history_stats(spark: SparkSession, root: str, last: int = 120, min_count: int = 36,
                  stationary: DataFrame | None = None) -> DataFrame:
    """Per entity and series: mean and sample deviation of its last ``last`` stationary values.

    One wide row per entity: ``m_<id>``, ``s_<id>`` (NULL when under
    ``min_count`` values).
    """
    st = stationary if stationary is not None else conditions.stationary_panel(spark, root)
    series = [s for _, s in catalog.SCENARIO_FIELDS]
    newest = Window.partitionBy(E).orderBy(F.col(M).desc()).rowsBetween(Window.unboundedPreceding, 0)
    tail = st.select(E, *series, *[F.count(s).over(newest).alias(f"_n_{s}") for s in series]).select(
        E, *[F.when(F.col(f"_n_{s}") <= last, F.col(s)).alias(s) for s in series])
    stats = [(kind, of, s) for kind, of in (("m", F.avg), ("s", F.stddev_samp)) for s in series]
    return tail.groupBy(E).agg(*[F.when(F.count(s) >= min_count, of(s)).alias(f"{kind}_{s}") for kind, of, s in stats])


def _scored_conditions(sc: DataFrame, stats: DataFrame) -> DataFrame:
    j = sc.join(stats, E, "left")
    zc = {}
    for f, s in catalog.SCENARIO_FIELDS:
        usable = F.col(f).isNotNull() & F.col(f"m_{s}").isNotNull() & (F.col(f"s_{s}") >= 1e-10)
        z = F.least(F.greatest((F.col(f) - F.col(f"m_{s}")) / F.col(f"s_{s}"), F.lit(-3.5)),
                    F.lit(3.5)) * F.lit(SIGN[s])
        zc[s] = F.when(usable, z)
    j = j.select("*", *[zc[s].alias(f"_z_{s}") for s in zc])
    cats = []
    for cat in catalog.CATEGORIES:
        mem = [s for s in zc if CATEGORY[s] == cat]
        if not mem:
            continue
        num = sum((F.coalesce(F.col(f"_z_{s}") * WEIGHT[s], F.lit(0.0)) for s in mem), F.lit(0.0))
        den = sum((F.when(F.col(f"_z_{s}").isNotNull(), F.lit(WEIGHT[s])).otherwise(0.0)
                   for s in mem), F.lit(0.0))
        cats.append(F.when(den > 0, num / den).alias(catalog.category_column(cat)))
    j = j.select("*", *cats)
    names = [catalog.category_column(c) for c in catalog.CATEGORIES]
    tot = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in names), F.lit(0.0))
    cnt = sum((F.col(n).isNotNull().cast("int") for n in names), F.lit(0))
    comp = rnd(F.when(cnt > 0, tot / cnt).otherwise(F.lit(0.0)), 3)
    return j.withColumn("composite", comp).withColumn("band", conditions.composite_band(comp))


def scenario_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Each scenario scored against its entity's recent history by category."""
    out = _scored_conditions(valid_scenarios(spark, root), history_stats(spark, root))
    names = [catalog.category_column(c) for c in catalog.CATEGORIES]
    return out.select("scenario_id", E, "composite", "band", *names)


REASONS = [("inverted_curve", "t10y2y", "<", 0.0), ("steep_curve", "t10y2y", ">", 1.0),
           ("high_unemployment", "unrate", ">", 5.5), ("low_unemployment", "unrate", "<", 4.0),
           ("high_policy_rate", "fedfunds", ">", 5.0)]
OVERRIDE = ["t10y2y", "unrate", "fedfunds", "cpi_yoy", "gdp_yoy"]


def _scenario_recession(spark: SparkSession, root: str, sc: DataFrame) -> DataFrame:
    # Written once: the fit and each entity's latest month read the same rows.
    feat = recession.recession_labels(recession.feature_panel(spark, root)).drop("USREC")
    feat = materialize(recession.complete_rows(feat), spark, "scenario_features")
    labelled = feat.where(F.col("label").isNotNull())
    params = None
    if labelled.limit(1).count() > 0:
        params = recession.train_and_store(spark, root, rows=labelled)[1].collect()
    latest = feat.groupBy(E).agg(F.max_by(F.struct(*recession.FEATURES), M).alias("_f"))
    j = sc.join(latest, E, "left")
    cols = [F.col(f) if f in OVERRIDE else F.col(f"_f.{f}") for f in recession.FEATURES]
    j = j.select("*", *[c.alias(f"_x_{f}") for c, f in zip(cols, recession.FEATURES)])
    if params is None:
        prob = F.lit(None).cast("double")
    else:
        renamed = [dict(r.asDict(), feature=(f"_x_{r['feature']}" if r["feature"] != "(intercept)"
                                             else r["feature"])) for r in params]
        prob = F.when(F.col("_f").isNotNull(),
                      recession.probability(renamed, [f"_x_{f}" for f in recession.FEATURES]))
    j = j.withColumn("probability", prob)
    band = F.when(F.col("probability").isNull(), "unknown").otherwise(
        recession.probability_band(F.col("probability")))
    reasons = F.array_compact(F.array(*[
        F.when(F.col(c) < b if op == "<" else F.col(c) > b, F.lit(name))
        for name, c, op, b in REASONS]))
    return j.select("scenario_id", E, "probability", band.alias("band"), reasons.alias("reasons"))


def scenario_recession(spark: SparkSession, root: str) -> DataFrame:
    """Recession probability of each scenario on its entity's latest complete month."""
    return _scenario_recession(spark, root, valid_scenarios(spark, root)).select(
        "scenario_id", "probability", "band", "reasons")


def scenario_net_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each scenario's recession risk in four bands, with its positive and negative signals."""
    risk = _scenario_recession(spark, root, valid_scenarios(spark, root))
    counts = scenario_signals(spark, root).groupBy("scenario_id").agg(
        F.count_if(F.col("direction") == "positive").cast("int").alias("n_positive"),
        F.count_if(F.col("direction") == "negative").cast("int").alias("n_negative"))
    return risk.join(counts, "scenario_id").select(
        "scenario_id", E, "probability", net_risk(F.col("probability")).alias("net_risk"), "n_positive", "n_negative")


def net_risk(probability: Column) -> Column:
    """High, Elevated, Moderate or Low by whole percent; NULL counts as Low."""
    p = rnd(probability, 4)
    return F.when(p >= 0.495, "High").when(p >= 0.245, "Elevated").when(p >= 0.095, "Moderate").otherwise("Low")


def salted(big: DataFrame, small: DataFrame, key: str, rows_per_task: int = 20000) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split hot keys of ``big`` across tasks for a join with ``small`` on ``key``.

    Each key gets ``ceil(rows / rows_per_task)`` salt values from the row
    counts of ``big``; ``big`` rows take one at random by hash and ``small``
    rows are copied once per salt value, so a key holding a large share of
    ``big`` is spread over many tasks.  Returns both sides and the join keys.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    nsalt = F.greatest(F.ceil(F.col("_cnt") / rows_per_task), F.lit(1))
    counts = counts.select(key, nsalt.cast("int").alias("_ns"))
    b = big.join(counts, key).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_ns")).cast("int"))
    s = small.join(counts, key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_ns") - 1)))
    return b.drop("_ns"), s.drop("_ns"), [key, "_salt"]


def scenario_analogues(spark: SparkSession, root: str, n: int = 5, skip_last: int = 12) -> DataFrame:
    """The ``n`` historical months of each scenario's entity nearest to it, one per year."""
    sc = valid_scenarios(spark, root)
    st = conditions.stationary_panel(spark, root).persist()
    series = catalog.INDICATOR_SERIES
    z = conditions.with_zscores(st, series, signed=False, clipped=False)
    complete = z.na.drop(subset=[f"z_{s}" for s in series]).select(E, M, *[f"z_{s}" for s in series])
    w_desc = Window.partitionBy(E).orderBy(F.col(M).desc())
    complete = complete.withColumn("_k", F.row_number().over(w_desc)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(E)))
    # Written once: both the latest rows and the candidates read them.
    complete = materialize(complete, spark, "analogue_rows")
    stats = materialize(history_stats(spark, root, stationary=st), spark, "analogue_stats")
    st.unpersist()
    latest = complete.where(F.col("_k") == 1).select(E, *[F.col(f"z_{s}").alias(f"l_{s}")
                                                         for s in series])
    cands = complete.where((F.col("_cnt") <= skip_last) | (F.col("_k") > skip_last)).drop("_k", "_cnt")
    field_of = {s: f for f, s in catalog.SCENARIO_FIELDS}
    sz = sc.join(stats, E, "left").join(latest, E, "inner")
    zcols = []
    for s in series:
        if s in field_of:
            f = field_of[s]
            usable = F.col(f).isNotNull() & F.col(f"m_{s}").isNotNull() & (F.col(f"s_{s}") >= 1e-10)
            zcols.append(F.when(usable, (F.col(f) - F.col(f"m_{s}")) / F.col(f"s_{s}"))
                         .otherwise(F.col(f"l_{s}")).alias(f"q_{s}"))
        else:
            zcols.append(F.col(f"l_{s}").alias(f"q_{s}"))
    sz = sz.select("scenario_id", E, *zcols)
    big, small, keys = salted(sz, cands, E)
    pairs = big.join(small, keys)
    dist = F.sqrt(sum(((F.col(f"z_{s}") - F.col(f"q_{s}")) ** 2 for s in series), F.lit(0.0)))
    pairs = pairs.select("scenario_id", E, M, dist.alias("distance"))
    # The nearest month of each year first, combined before the shuffle, so pairs never move.
    best = (pairs.groupBy("scenario_id", E, F.year(M).alias("_y"))
            .agg(F.min(F.struct("distance", M)).alias("_b")).select("scenario_id", E, "_b.*"))
    rank = F.row_number().over(Window.partitionBy("scenario_id").orderBy("distance", M))
    top = best.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
    fit = regimes.fit_regimes(spark, root)
    if fit is None:
        return top.select("scenario_id", "rank", M, "distance",
                          F.lit(None).cast("string").alias("regime"))
    timeline = fit.assigned.select(E, M, "regime")
    return top.join(timeline, [E, M], "left").select("scenario_id", "rank", M, "distance", "regime")


def simulate_scenarios(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every valid scenario scored at once, written as a table and read back."""
    sc = valid_scenarios(spark, root)
    base = regime_rule(_policy(sc))
    signal = F.when(F.col("_gap") > 1, "tight").when(F.col("_gap") < -1, "loose").otherwise("neutral")
    base = base.select("scenario_id", E, rnd("_taylor", 2).alias("taylor_rate"),
                       rnd("_gap", 2).alias("policy_gap"), signal.alias("taylor_signal"),
                       "regime")
    rec = _scenario_recession(spark, root, sc).select(
        "scenario_id", "probability", F.col("band").alias("recession_band"))
    cond = _scored_conditions(sc, history_stats(spark, root)).select(
        "scenario_id", "composite", F.col("band").alias("conditions_band"))
    scored = base.join(rec, "scenario_id", "left").join(cond, "scenario_id", "left").select(
        "scenario_id", E, "taylor_rate", "policy_gap", "taylor_signal", "probability",
        "recession_band", "composite", "conditions_band", "regime")
    path = out or new_run_dir(spark, "scored_scenarios")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- result SQL

_VALID = ("sc AS (SELECT DISTINCT ON (scenario_id) * FROM scenarios WHERE "
          + " AND ".join(f"{f} IS NOT NULL" for f in REQUIRED) + ")")

SCENARIO_TAYLOR_SQL = "WITH " + _VALID + """,
t AS (SELECT *, 2 + cpi_yoy + 0.5 * (cpi_yoy - 2) + 0.5 * (gdp_yoy - 2.5) AS tr FROM sc)
SELECT scenario_id, entity_id, round(tr, 2) AS taylor_rate, round(fedfunds, 2) AS actual_rate,
  round(fedfunds - tr, 2) AS policy_gap, round(cpi_yoy - 2, 2) AS pi_gap,
  round(gdp_yoy - 2.5, 2) AS output_gap,
  CASE WHEN fedfunds - tr > 1 THEN 'tight' WHEN fedfunds - tr < -1 THEN 'loose' ELSE 'neutral' END
    AS signal
FROM t"""

SCENARIO_REGIME_SQL = "WITH " + _VALID + """,
r AS (SELECT *, coalesce(rsxfs_yoy, 3.0) AS retail FROM sc)
SELECT scenario_id,
  CASE WHEN (cpi_yoy > 4 AND fedfunds > 3) OR (fedfunds > 5 AND t10y2y < 0) THEN 'Tightening'
       WHEN CAST(gdp_yoy < 0.5 AS INT) + CAST(t10y2y < -0.5 AS INT) + CAST(unrate > 5.5 AS INT)
            + CAST(retail < 0 AS INT) >= 3 THEN 'Recession'
       WHEN gdp_yoy > 2.5 AND unrate < 4.5 AND retail > 2 AND cpi_yoy <= 4 THEN 'Expansion'
       WHEN gdp_yoy > 0 AND unrate > 4.5 AND fedfunds <= 5.5 THEN 'Recovery'
       ELSE 'Balanced' END AS regime,
  CAST(CASE WHEN (cpi_yoy > 4 AND fedfunds > 3) OR (fedfunds > 5 AND t10y2y < 0) THEN 1
       WHEN CAST(gdp_yoy < 0.5 AS INT) + CAST(t10y2y < -0.5 AS INT) + CAST(unrate > 5.5 AS INT)
            + CAST(retail < 0 AS INT) >= 3 THEN 2
       WHEN gdp_yoy > 2.5 AND unrate < 4.5 AND retail > 2 AND cpi_yoy <= 4 THEN 3
       WHEN gdp_yoy > 0 AND unrate > 4.5 AND fedfunds <= 5.5 THEN 4 ELSE 5 END AS INTEGER)
    AS rule_index
FROM r"""

SCENARIO_SIGNALS_SQL = "WITH " + _VALID + """,
g AS (SELECT *, fedfunds - (2 + cpi_yoy + 0.5 * (cpi_yoy - 2) + 0.5 * (gdp_yoy - 2.5)) AS gap FROM sc)
SELECT scenario_id, 'gdp' AS signal, CASE WHEN gdp_yoy >= 2.5 THEN 'positive' ELSE 'negative' END
  AS direction, gdp_yoy < 0 AS strong FROM g
UNION ALL SELECT scenario_id, 'cpi', CASE WHEN cpi_yoy <= 2.5 THEN 'positive' ELSE 'negative' END,
  cpi_yoy > 4 FROM g
UNION ALL SELECT scenario_id, 'unrate', CASE WHEN unrate <= 4.5 THEN 'positive' ELSE 'negative' END,
  unrate >= 7 FROM g
UNION ALL SELECT scenario_id, 'spread', CASE WHEN t10y2y >= 0 THEN 'positive' ELSE 'negative' END,
  t10y2y > 0.5 FROM g
UNION ALL SELECT scenario_id, 'policy_gap', CASE WHEN gap <= 0.5 THEN 'positive' ELSE 'negative' END,
  gap < -1 OR gap > 1.5 FROM g
UNION ALL SELECT scenario_id, 'housing', CASE WHEN houst_yoy > 5 THEN 'positive' ELSE 'negative' END,
  houst_yoy < -20 FROM g WHERE houst_yoy > 5 OR houst_yoy < -5
UNION ALL SELECT scenario_id, 'retail', CASE WHEN rsxfs_yoy >= 3 THEN 'positive' ELSE 'negative' END,
  false FROM g WHERE rsxfs_yoy >= 3 OR rsxfs_yoy < 0"""


def _stationary_ctes() -> str:
    stat = ", ".join(
        (q.pct(f'"{s}"', q.lag(f'"{s}"', 12)) if s in catalog.YOY_SERIES else f'"{s}"') + f' AS "{s}"'
        for s in catalog.INDICATOR_SERIES)
    return "WITH " + q.panel_ctes("p", catalog.PANEL_SERIES) + f",\nst AS (SELECT entity_id, month, {stat} FROM p)"


BASELINE_SCENARIOS_SQL = _stationary_ctes() + "\nSELECT entity_id, " + ", ".join(
    f'round(arg_max("{s}", month) FILTER (WHERE "{s}" IS NOT NULL), 2) AS {f}'
    for f, s in catalog.SCENARIO_FIELDS) + " FROM st GROUP BY entity_id"


def _scenario_conditions_sql() -> str:
    series = [s for _, s in catalog.SCENARIO_FIELDS]
    lg = "\nUNION ALL\n".join(f"SELECT entity_id, month, '{s}' AS series_id, \"{s}\" AS value FROM st "
                              f"WHERE \"{s}\" IS NOT NULL" for s in series)
    zs = []
    for f, s in catalog.SCENARIO_FIELDS:
        raw = f"({f} - m_{s}) / s_{s}"
        zs.append(f"CASE WHEN {f} IS NOT NULL AND m_{s} IS NOT NULL AND s_{s} >= 1e-10 THEN "
                  f"(CASE WHEN {raw} > 3.5 THEN 3.5 WHEN {raw} < -3.5 THEN -3.5 ELSE {raw} END) "
                  f"* {SIGN[s]} END AS z_{s}")
    cats = []
    for cat in catalog.CATEGORIES:
        mem = [s for s in series if CATEGORY[s] == cat]
        num = " + ".join(f"coalesce(z_{s} * {WEIGHT[s]}, 0)" for s in mem)
        den = " + ".join(f"CASE WHEN z_{s} IS NOT NULL THEN {WEIGHT[s]} ELSE 0 END" for s in mem)
        cats.append(f"CASE WHEN ({den}) > 0 THEN ({num}) / ({den}) END AS {catalog.category_column(cat)}")
    names = [catalog.category_column(c) for c in catalog.CATEGORIES]
    cnt = " + ".join(f"CAST({n} IS NOT NULL AS INTEGER)" for n in names)
    tot = " + ".join(f"coalesce({n}, 0)" for n in names)
    bands = " ".join(f"WHEN comp < {b} THEN '{lab}'" for b, lab in catalog.COMPOSITE_BANDS)
    return (_stationary_ctes() + ",\n" + _VALID + f""",
lg AS ({lg}),
tl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, series_id
                                                   ORDER BY month DESC) AS rk FROM lg) WHERE rk <= 120),
ts AS (SELECT entity_id, series_id, avg(value) AS m, stddev_samp(value) AS s FROM tl
       GROUP BY ALL HAVING count(*) >= 36),
tw AS (SELECT entity_id, """ + ", ".join(
        f"max(m) FILTER (WHERE series_id = '{s}') AS m_{s}, max(s) FILTER (WHERE series_id = '{s}') AS s_{s}"
        for s in series) + f""" FROM ts GROUP BY entity_id),
z AS (SELECT sc.scenario_id, sc.entity_id, {', '.join(zs)} FROM sc LEFT JOIN tw USING (entity_id)),
c AS (SELECT *, {', '.join(cats)} FROM z),
o AS (SELECT *, round(CASE WHEN ({cnt}) > 0 THEN ({tot}) / ({cnt}) ELSE 0 END, 3) AS comp FROM c)
SELECT scenario_id, entity_id, comp AS composite,
  CASE {bands} ELSE '{catalog.COMPOSITE_TOP}' END AS band, {', '.join(names)} FROM o""")


SCENARIO_CONDITIONS_SQL = _scenario_conditions_sql()
