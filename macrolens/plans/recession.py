"""Recession classifier: monthly features, labels, a pooled L2 logistic
regression with balanced class weights, hold-out metrics and scoring.

Features come from the wide panel partitioned by entity.  The fit pools all
entities and runs in MLlib (distributed L-BFGS); only the thirteen fitted
numbers reach the driver, and scoring applies them as literals inside the
generated code, with no join.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolens import catalog
from macrolens.functions.columns import ratio_pct, rnd
from macrolens.operators import aggregates, panel, windows
from macrolens.plans import sqltext as q
from macrolens.session import materialize, read_table
from macrolens.sources import models

E, M = "entity_id", "month"
FEATURES = catalog.RECESSION_FEATURES
FEATURE_SERIES = ["T10Y2Y", "UNRATE", "FEDFUNDS", "HOUST", "CPIAUCSL", "GDP", "USREC"]
MODEL_NAME = "recession"
C = 0.5


def _w():
    return Window.partitionBy(E).orderBy(M)


def feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """Twelve recession features per entity-month plus the panel's USREC.

    The panel spans each entity's months over every stored series id, as a
    whole-table load does.
    """
    wide = panel.monthly_panel(read_table(spark, root, "observations"), FEATURE_SERIES,
                               span_series=None)
    w = _w()
    cpi = F.last("CPIAUCSL", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))

    def chg(c, n):
        return F.col(c) - F.lag(c, n).over(w)

    base = wide.select(
        E, M, F.col("T10Y2Y").alias("t10y2y"), chg("T10Y2Y", 3).alias("t10y2y_3m_chg"),
        F.col("UNRATE").alias("unrate"), chg("UNRATE", 3).alias("unrate_3m_chg"),
        chg("UNRATE", 6).alias("unrate_6m_chg"), F.col("FEDFUNDS").alias("fedfunds"),
        chg("FEDFUNDS", 6).alias("fedfunds_6m_chg"), chg("FEDFUNDS", 12).alias("fedfunds_12m_chg"),
        ratio_pct(F.col("HOUST"), F.lag("HOUST", 6).over(w)).alias("houst_6m_pct"),
        cpi.alias("_cpi"), ratio_pct(F.col("GDP"), F.lag("GDP", 12).over(w)).alias("gdp_yoy"),
        "USREC")
    base = base.withColumn("cpi_yoy", ratio_pct(F.col("_cpi"), F.lag("_cpi", 12).over(w)))
    base = windows.with_streak(base, F.col("t10y2y") < 0, [E], M, "t10y2y_inv_months")
    return base.select(E, M, *FEATURES, "USREC")


def recession_features(spark: SparkSession, root: str) -> DataFrame:
    """Twelve monthly recession-model features per entity (NULL where undefined)."""
    return feature_panel(spark, root).select(E, M, *FEATURES)


def complete_rows(features: DataFrame, min_rows: int = 0) -> DataFrame:
    """Rows with all twelve features, of entities with at least ``min_rows`` of them."""
    full = features.na.drop(subset=FEATURES)
    if min_rows <= 0:
        return full
    n = F.count(F.lit(1)).over(Window.partitionBy(E))
    return full.withColumn("_n", n).where(F.col("_n") >= min_rows).drop("_n")


def complete_feature_rows(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Fully populated feature rows of entities with at least ``min_rows`` of them."""
    return complete_rows(recession_features(spark, root), min_rows)


def collinearity_check(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every feature pair over each entity's complete rows."""
    full = complete_rows(recession_features(spark, root))
    pairs = list(combinations(FEATURES, 2))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.var_pop(f).alias(f"v_{f}") for f in FEATURES]
    aggs += [F.covar_pop(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]
    g = full.groupBy(E).agg(*aggs).where(F.col("n") >= 2)
    parts = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                      F.when((F.col(f"v_{a}") > 0) & (F.col(f"v_{b}") > 0),
                             F.col(f"c{i}") / F.sqrt(F.col(f"v_{a}") * F.col(f"v_{b}"))).alias("r"))
             for i, (a, b) in enumerate(pairs)]
    out = g.select(E, "n", F.explode(F.array(*parts)).alias("_p")).select(E, "n", "_p.*")
    r = rnd("r", 3)
    return out.select(E, "feature_a", "feature_b", r.alias("r"),
                      F.coalesce(F.abs(r) > 0.5, F.lit(False)).alias("listed"),
                      F.coalesce(F.abs(r) > 0.8, F.lit(False)).alias("flagged"),
                      F.col("n").cast("long").alias("n"))


VIF_SCHEMA = T.StructType([T.StructField(E, T.LongType()), T.StructField("feature", T.StringType()),
                           T.StructField("vif", T.DoubleType())])


def _vif_from_gram(g: np.ndarray, tol: float = 1e-10) -> list[float | None]:
    """Uncentred VIF of each column from the Gram matrix ``X'X``.

    The least-squares fit of column ``i`` on the others has the unique
    residual sum ``G_ii - b' pinv(A) b`` (``A`` the others' Gram block, ``b``
    their products with ``i``), even when ``A`` is rank-deficient.  NULL when
    the column is all zero or fitted exactly (R2 = 1).
    """
    k = g.shape[0]
    out: list[float | None] = []
    for i in range(k):
        others = [j for j in range(k) if j != i]
        a = g[np.ix_(others, others)]
        b = g[others, i]
        total = g[i, i]
        if total <= 0:
            out.append(None)
            continue
        ssr = total - float(b @ (np.linalg.pinv(a, rcond=1e-13, hermitian=True) @ b))
        r2 = 1.0 - ssr / total
        if ssr <= tol * total or r2 >= 1.0:
            out.append(None)
            continue
        out.append(round(1.0 / (1.0 - r2), 2))
    return out


def variance_inflation(spark: SparkSession, root: str, min_rows: int = 13,
                       center: bool = False) -> DataFrame:
    """VIF of each feature on the other eleven, per entity.

    Uncentred by default (no intercept, R2 against the raw sum of squares);
    ``center=True`` regresses with an intercept and centred R2.  The 78
    cross-products (and 12 sums) are aggregated in Spark; only each entity's
    12 x 12 Gram matrix crosses into Python for the small solves.
    """
    full = complete_rows(recession_features(spark, root))
    k = len(FEATURES)
    idx = [(i, j) for i in range(k) for j in range(i, k)]
    g = full.groupBy(E).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"g{i}_{j}") for i, j in idx],
        *[F.sum(F.col(f)).alias(f"s{i}") for i, f in enumerate(FEATURES)])
    g = g.where(F.col("n") >= min_rows)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            gm = np.zeros((k, k))
            for i, j in idx:
                gm[i, j] = gm[j, i] = float(r[f"g{i}_{j}"])
            if center:
                sums = np.array([float(r[f"s{i}"]) for i in range(k)])
                gm = gm - np.outer(sums, sums) / float(r["n"])
            for f, v in zip(FEATURES, _vif_from_gram(gm)):
                rows.append((int(r[E]), f, v))
        return pd.DataFrame(rows, columns=[E, "feature", "vif"])

    vif = g.groupBy(E).applyInPandas(fit, VIF_SCHEMA)
    order = F.create_map(*[x for i, f in enumerate(FEATURES) for x in (F.lit(f), F.lit(i))])
    rank = F.row_number().over(Window.partitionBy(E).orderBy(
        F.coalesce(F.col("vif"), F.lit(0.0)).desc(), order[F.col("feature")]))
    concern = (F.when(F.col("vif").isNull(), F.lit(None).cast("string"))
               .when(F.col("vif") > 10, "high").when(F.col("vif") > 5, "moderate").otherwise("none"))
    return vif.select(E, "feature", "vif", concern.alias("concern"), rank.cast("int").alias("rank"))


def standardize_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Population z-scores of pooled complete feature rows and their inverse.

    The fitted per-feature mean and scale table is written to the shared
    folder (or ``out``) and read back before it is applied.
    """
    full = complete_rows(recession_features(spark, root))
    scaler = aggregates.fit_scaler(full, FEATURES)
    path = out or models.model_path(spark, "feature_scaler", uuid.uuid4().hex, "scaler")
    scaler.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    long = full.unpivot([E, M], FEATURES, "feature", "value")
    joined = long.join(F.broadcast(stored), "feature")
    z = (F.col("value") - F.col("mean")) / F.col("scale")
    return joined.select(E, M, "feature", "value", z.alias("z"),
                         (z * F.col("scale") + F.col("mean")).alias("restored"))


def recession_labels(feat: DataFrame, mode: str = "trailing") -> DataFrame:
    """Add ``label``: the maximum USREC over t-10..t+1 (trailing) or t+1..t+12 (forward)."""
    lo, hi = (-10, 1) if mode == "trailing" else (1, 12)
    return feat.withColumn("label", windows.window_max("USREC", [E], M, lo, hi).cast("int"))


def labelled_rows(spark: SparkSession, root: str, cutoff: str = "2001-01-01") -> DataFrame:
    """Complete feature rows with a non-NULL trailing label and a train/test split."""
    feat = recession_labels(feature_panel(spark, root))
    full = feat.na.drop(subset=FEATURES + ["label"])
    split = F.when(F.col(M) < F.to_date(F.lit(cutoff)), "train").otherwise("test")
    return full.withColumn("split", split)


def time_split_labels(spark: SparkSession, root: str, cutoff: str = "2001-01-01") -> DataFrame:
    """Train or test mark of each labelled complete feature row."""
    return labelled_rows(spark, root, cutoff).select(E, M, "label", "split")


def fit_logistic(rows: DataFrame, features: Sequence[str] = tuple(FEATURES), c: float = C,
                 max_iter: int = 500, tol: float = 1e-11) -> DataFrame:
    """Balanced-weight L2 logistic regression on standardised features.

    Minimises ``0.5 |w|^2 + c * sum_i s_i logloss_i`` with
    ``s_i = n / (2 n_class(y_i))`` and an unpenalised intercept, which is
    MLlib's objective with ``regParam = 1 / (c * n)``.  Returns the parameter
    table: ``feature, mean, scale, coefficient, n_rows, n_positive``.
    """
    features = list(features)
    # The rows feed three passes (counts, scaler, L-BFGS); keep them once.
    rows = rows.persist()
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = int(counts["n"]), int(counts["pos"] or 0)
    scaler = aggregates.fit_scaler(rows, features)
    vals = aggregates.scaler_values(scaler)
    z = aggregates.standardize(rows, vals, features, suffix="__z")
    neg = n - pos
    weight = F.when(F.col("label") == 1, F.lit(n / (2.0 * max(pos, 1)))).otherwise(
        F.lit(n / (2.0 * max(neg, 1))))
    vec = VectorAssembler(inputCols=[f + "__z" for f in features], outputCol="_x")
    data = vec.transform(z.withColumn("_wt", weight).withColumn("_y", F.col("label").cast("double")))
    while True:
        lr = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_wt",
                                regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                                fitIntercept=True, maxIter=max_iter, tol=tol)
        model = lr.fit(data)
        if model.summary.totalIterations < max_iter:
            break
        max_iter *= 2  # not converged yet
    rows.unpersist()
    coef = [float(v) for v in model.coefficients.toArray()]
    spark = rows.sparkSession
    out = [(f, vals[f][0], vals[f][1], w, n, pos) for f, w in zip(features, coef)]
    out.append(("(intercept)", 0.0, 1.0, float(model.intercept), n, pos))
    schema = "feature string, mean double, scale double, coefficient double, n_rows long, n_positive long"
    return spark.createDataFrame(out, schema)


def probability(params: DataFrame | list, features: Sequence[str] = tuple(FEATURES)):
    """Column expression ``sigmoid(b + sum w (x - mean) / scale)`` from a parameter table."""
    rows = params.collect() if isinstance(params, DataFrame) else params
    by = {r["feature"]: r for r in rows}
    z = F.lit(float(by["(intercept)"]["coefficient"]))
    for f in features:
        r = by[f]
        z = z + F.lit(float(r["coefficient"])) * (F.col(f) - F.lit(float(r["mean"]))) / F.lit(
            float(r["scale"]))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def probability_band(c):
    return F.when(c > 0.65, "high").when(c > 0.35, "medium").otherwise("low")


def train_and_store(spark: SparkSession, root: str, version: str | None = None, rows: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Fit on all labelled rows (``rows`` if they are at hand), store parameters and metrics, return (version, stored table)."""
    rows = (labelled_rows(spark, root) if rows is None else rows).persist()
    params = fit_logistic(rows)
    version = version or uuid.uuid4().hex
    models.save_table(spark, params, MODEL_NAME, version, "parameters")
    fit = classifier_metrics(rows.withColumn("p", probability(params)), "in_sample")
    models.save_table(spark, metrics_table(spark, [fit]), MODEL_NAME, version, "metrics")
    rows.unpersist()
    return version, models.load_table(spark, MODEL_NAME, version, "parameters")


def train_recession_model(spark: SparkSession, root: str) -> DataFrame:
    """Pooled logistic classifier parameters, stored and read back."""
    return train_and_store(spark, root)[1]


def classifier_metrics(scored: DataFrame, sample: str) -> dict:
    """AUC, Brier score, precision, recall and F1 at 0.5 of ``(label, p)`` rows.

    AUC is the trapezoidal area under the ROC curve over every distinct score
    (``numBins=0``), which equals the rank statistic with ties counted half.
    """
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("brier"),
        F.count_if((F.col("p") >= 0.5) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("p") >= 0.5) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("p") < 0.5) & (F.col("label") == 1)).alias("fn")).first()
    n, pos = int(agg["n"]), int(agg["pos"] or 0)
    row = {"sample": sample, "n": n, "n_positive": pos, "auc": None, "brier": None,
           "precision": None, "recall": None, "f1": None}
    if pos == 0 or pos == n:
        return row
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="_y",
                                       metricName="areaUnderROC", numBins=0)
    auc = ev.evaluate(scored.withColumn("_y", F.col("label").cast("double")))
    tp, fp, fn = int(agg["tp"]), int(agg["fp"]), int(agg["fn"])
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    row.update(auc=float(auc), brier=float(agg["brier"]), precision=prec, recall=rec, f1=f1)
    return row


def metrics_table(spark: SparkSession, metrics: list[dict]) -> DataFrame:
    """A row for each result of :func:`classifier_metrics`."""
    names = ["sample", "n", "n_positive", "auc", "brier", "precision", "recall", "f1"]
    schema = ("sample string, n long, n_positive long, auc double, brier double, "
              "precision double, recall double, f1 double")
    return spark.createDataFrame([tuple(r[k] for k in names) for r in metrics], schema)


def recession_holdout_metrics(spark: SparkSession, root: str, cutoff: str = "2001-01-01") -> DataFrame:
    """Out-of-sample and in-sample quality of the model fitted before ``cutoff``."""
    return holdout_metrics(labelled_rows(spark, root, cutoff))


def holdout_metrics(labelled: DataFrame) -> DataFrame:
    """Quality of the model fitted to the train part of :func:`labelled_rows`, on both parts."""
    rows = labelled.persist()
    train = rows.where(F.col("split") == "train")
    params = fit_logistic(train).collect()
    scored = rows.withColumn("p", probability(params))
    out = [classifier_metrics(scored.where(F.col("split") == "test"), "holdout"),
           classifier_metrics(scored.where(F.col("split") == "train"), "in_sample")]
    rows.unpersist()
    return metrics_table(labelled.sparkSession, out)


def recession_forecast_validation(spark: SparkSession, root: str, first_year: int = 2001, at_once: int = 4) -> DataFrame:
    """How well the model forecasts the next twelve months when it is fitted anew each January.

    The model of a year sees only months whose whole label window had ended by then, so
    it learns nothing from the year it is judged on.  A year is left out if its training
    months lack a class.
    """
    feat = recession_labels(feature_panel(spark, root), "forward").na.drop(subset=[*FEATURES, "label"])
    rows = materialize(feat.select(E, M, F.year(M).alias("year"), *FEATURES, "label"), spark, "forecast-validation")
    counts = rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).collect()  # a row for each calendar year

    def judge(year: int) -> tuple | None:
        known = [c for c in counts if c["year"] <= year - 2]
        n_train = sum(c["n"] for c in known)
        if not 0 < sum(c["positive"] for c in known) < n_train:
            return None
        params = fit_logistic(rows.where(F.col("year") <= year - 2)).collect()
        found = classifier_metrics(rows.where(F.col("year") == year).withColumn("p", probability(params)), "holdout")
        return year, n_train, found["n"], found["n_positive"], found["auc"], found["brier"]

    with ThreadPoolExecutor(at_once) as pool:
        judged = list(pool.map(judge, sorted(c["year"] for c in counts if c["year"] >= first_year)))
    return spark.createDataFrame([r for r in judged if r], "year int, n_train long, n long, n_positive long, auc double, brier double")


def score_complete_rows(feat: DataFrame, params) -> DataFrame:
    """Probability and band for every complete row; ``is_latest`` per entity."""
    full = feat.na.drop(subset=FEATURES)
    p = probability(params)
    latest = F.max(M).over(Window.partitionBy(E))
    return full.select("*", p.alias("probability")).select(
        "*", probability_band(F.col("probability")).alias("band"),
        (F.col(M) == latest).alias("is_latest"))


def score_recession_probability(spark: SparkSession, root: str) -> DataFrame:
    """Recession probability of every complete entity-month from the stored model."""
    _, params = train_and_store(spark, root)
    scored = score_complete_rows(recession_features(spark, root), params)
    return scored.select(E, M, "probability", "band", "is_latest")


def feature_importances(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Model coefficients ranked by absolute size (top ``k``)."""
    params = train_recession_model(spark, root).where(F.col("feature") != "(intercept)")
    rank = F.row_number().over(Window.orderBy(F.abs("coefficient").desc(), F.col("feature")))
    return params.select(rank.cast("int").alias("rank"), "feature", "coefficient",
                         F.abs("coefficient").alias("abs_coefficient")).where(F.col("rank") <= k)


def recession_feature_scores(spark: SparkSession, root: str) -> DataFrame:
    """Latest complete month per entity with its probability, band and readings."""
    _, params = train_and_store(spark, root)
    scored = score_complete_rows(recession_features(spark, root), params).where("is_latest")
    return scored.select(E, M, rnd("probability", 4).alias("probability"), "band",
                         "t10y2y", "unrate", "fedfunds", "cpi_yoy", "gdp_yoy")


# Warning rules on the recession features: (rule, feature, comparison, bound).
BEARISH_RULES = [
    ("inverted_curve", "t10y2y", "<", 0.0),
    ("long_inversion", "t10y2y_inv_months", ">", 3.0),
    ("tightening", "fedfunds_6m_chg", ">", 0.5),
    ("housing_slump", "houst_6m_pct", "<", -5.0),
]


def bearish_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per entity-month, each warning rule that fires on the recession features."""
    feat = recession_features(spark, root)
    u3 = F.coalesce(F.col("unrate_3m_chg") > 0.2, F.lit(False))
    u6 = F.coalesce(F.col("unrate_6m_chg") > 0.3, F.lit(False))
    def fires(col, op, bound):
        c = F.col(col) < bound if op == "<" else F.col(col) > bound
        return F.coalesce(c, F.lit(False))

    parts = [F.when(fires(col, op, bound),
                    F.struct(F.lit(name).alias("rule"), F.col(col).cast("double").alias("value")))
             for name, col, op, bound in BEARISH_RULES]
    parts.append(F.when(u3 | u6, F.struct(
        F.lit("rising_unemployment").alias("rule"),
        F.when(u3, F.col("unrate_3m_chg")).otherwise(F.col("unrate_6m_chg")).alias("value"))))
    out = feat.select(E, M, F.explode(F.array(*parts)).alias("_r")).where(F.col("_r").isNotNull())
    return out.select(E, M, "_r.rule", "_r.value")


# ---------------------------------------------------------------- result SQL

_FEATURE_CTES = "WITH " + q.panel_ctes("p", FEATURE_SERIES, span=None) + """,
f1 AS (SELECT entity_id, month, "T10Y2Y" AS t10y2y, "T10Y2Y" - lag("T10Y2Y", 3) OVER w AS t10y2y_3m_chg,
  "UNRATE" AS unrate, "UNRATE" - lag("UNRATE", 3) OVER w AS unrate_3m_chg,
  "UNRATE" - lag("UNRATE", 6) OVER w AS unrate_6m_chg, "FEDFUNDS" AS fedfunds,
  "FEDFUNDS" - lag("FEDFUNDS", 6) OVER w AS fedfunds_6m_chg,
  "FEDFUNDS" - lag("FEDFUNDS", 12) OVER w AS fedfunds_12m_chg,
  """ + q.pct('"HOUST"', 'lag("HOUST", 6) OVER w') + """ AS houst_6m_pct,
  last_value("CPIAUCSL" IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpi,
  """ + q.pct('"GDP"', 'lag("GDP", 12) OVER w') + """ AS gdp_yoy,
  sum(CASE WHEN coalesce("T10Y2Y" < 0, false) THEN 0 ELSE 1 END) OVER w AS run,
  coalesce("T10Y2Y" < 0, false) AS inv, "USREC"
  FROM p WINDOW w AS (PARTITION BY entity_id ORDER BY month)),
feat AS (SELECT entity_id, month, t10y2y, t10y2y_3m_chg,
  CAST(sum(CAST(inv AS INTEGER)) OVER (PARTITION BY entity_id, run ORDER BY month) AS INTEGER)
    AS t10y2y_inv_months,
  unrate, unrate_3m_chg, unrate_6m_chg, fedfunds, fedfunds_6m_chg, fedfunds_12m_chg, houst_6m_pct,
  """ + q.pct("cpi", "lag(cpi, 12) OVER (PARTITION BY entity_id ORDER BY month)") + """ AS cpi_yoy,
  gdp_yoy, "USREC" FROM f1),
cplt AS (SELECT * FROM feat WHERE """ + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES) + ")"

RECESSION_FEATURES_SQL = _FEATURE_CTES + f"\nSELECT entity_id, month, {', '.join(FEATURES)} FROM feat"

COMPLETE_FEATURE_ROWS_SQL = _FEATURE_CTES + f"""
SELECT entity_id, month, {', '.join(FEATURES)} FROM (
  SELECT *, count(*) OVER (PARTITION BY entity_id) AS n FROM cplt) WHERE n >= 50"""

TIME_SPLIT_LABELS_SQL = _FEATURE_CTES + """,
lab AS (SELECT entity_id, month,
  CASE WHEN count("USREC") OVER w = 12 THEN CAST(trunc(max("USREC") OVER w) AS INTEGER) END AS label
  FROM feat WINDOW w AS (PARTITION BY entity_id ORDER BY month
                          ROWS BETWEEN 10 PRECEDING AND 1 FOLLOWING))
SELECT cplt.entity_id, cplt.month, lab.label,
       CASE WHEN cplt.month < DATE '2001-01-01' THEN 'train' ELSE 'test' END AS split
FROM cplt JOIN lab USING (entity_id, month) WHERE lab.label IS NOT NULL"""

COLLINEARITY_CHECK_SQL = _FEATURE_CTES + """,
st AS (SELECT entity_id, count(*) AS n, """ + ", ".join(
    f"var_pop({f}) AS v_{f}" for f in FEATURES) + ", " + ", ".join(
    f"covar_pop({a}, {b}) AS c_{a}__{b}" for a, b in combinations(FEATURES, 2)) + """
  FROM cplt GROUP BY entity_id HAVING count(*) >= 2),
pr AS (""" + "\nUNION ALL\n".join(
    f"SELECT entity_id, '{a}' AS feature_a, '{b}' AS feature_b, n, round(CASE WHEN v_{a} > 0 AND "
    f"v_{b} > 0 THEN c_{a}__{b} / sqrt(v_{a} * v_{b}) END, 3) AS r FROM st"
    for a, b in combinations(FEATURES, 2)) + """)
SELECT entity_id, feature_a, feature_b, r, coalesce(abs(r) > 0.5, false) AS listed,
       coalesce(abs(r) > 0.8, false) AS flagged, n FROM pr"""

BEARISH_FLAGS_SQL = _FEATURE_CTES + """
SELECT entity_id, month, 'inverted_curve' AS rule, t10y2y AS value FROM feat WHERE t10y2y < 0
UNION ALL SELECT entity_id, month, 'long_inversion', CAST(t10y2y_inv_months AS DOUBLE) FROM feat
  WHERE t10y2y_inv_months > 3
UNION ALL SELECT entity_id, month, 'rising_unemployment',
  CASE WHEN unrate_3m_chg > 0.2 THEN unrate_3m_chg ELSE unrate_6m_chg END FROM feat
  WHERE unrate_3m_chg > 0.2 OR unrate_6m_chg > 0.3
UNION ALL SELECT entity_id, month, 'tightening', fedfunds_6m_chg FROM feat WHERE fedfunds_6m_chg > 0.5
UNION ALL SELECT entity_id, month, 'housing_slump', houst_6m_pct FROM feat WHERE houst_6m_pct < -5"""


def usable_models(stored: DataFrame) -> DataFrame:
    """The latest complete recession model of each entity from a table of stored models."""
    number = lambda c: c.isNotNull() & ~F.isnan(c)
    names = F.transform("terms", lambda t: t["feature"])
    sound = lambda t: (t["feature"].isin(FEATURES) & number(t["mean"]) & number(t["scale"]) & number(t["coefficient"]) & (t["scale"] != 0))
    usable = (number(F.col("intercept")) & (F.size("terms") > 0) & F.forall("terms", lambda t: F.coalesce(sound(t), F.lit(False)))
              & (F.size(F.array_distinct(names)) == F.size("terms")))
    return (stored.where((F.col("model_name") == MODEL_NAME) & usable).groupBy(E)
            .agg(F.max_by(F.struct("model_id", "intercept", "terms"), F.struct("trained_at", "model_id")).alias("_m")).select(E, "_m.*"))


def score_with_stored_model(spark: SparkSession, root: str) -> DataFrame:
    """Monthly recession probability of every entity from the model stored for it."""
    return score_with_models(spark, root, read_table(spark, root, "stored_models"))


def score_with_models(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Monthly recession probability of every entity from its latest usable model in ``stored``; nothing is fitted.

    Entities without a usable model are reported with band ``unknown``.
    """
    models_of = usable_models(stored)
    value = F.create_map(*(c for f in FEATURES for c in (F.lit(f), F.col(f))))
    z = F.aggregate("terms", F.col("intercept"), lambda sum_, t: sum_ + t["coefficient"] * (F.element_at("_x", t["feature"]) - t["mean"]) / t["scale"])
    rows = feature_panel(spark, root).join(models_of, E, "left").withColumn("_x", value).withColumn("_p", 1 / (1 + F.exp(-z)))
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    rows = rows.where(F.col("_p").isNotNull() | (F.col("model_id").isNull() & complete))
    band = F.when(F.col("model_id").isNull(), "unknown").otherwise(probability_band(F.col("_p")))
    return rows.select(E, M, "model_id", rnd("_p", 4).alias("probability"), band.alias("band"), F.coalesce(F.col("USREC").cast("int"), F.lit(0)).alias("recession"))
