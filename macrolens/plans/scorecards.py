"""The whole refresh in one run: load what landed, rerun the monitors, publish a scorecard per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.plans import conditions, recession, signals
from macrolens.session import new_run_dir, read_table
from macrolens.sources import landed

E, M, D, V = "entity_id", "month", "observation_date", "value"


def latest_row(monthly: DataFrame, **columns: str) -> DataFrame:
    """Each entity's row of its latest month, with ``columns`` as new name = old name."""
    row = F.struct(*(F.col(old).alias(new) for new, old in columns.items()))
    return monthly.groupBy(E).agg(F.max_by(row, F.col(M)).alias("latest")).select(E, "latest.*")


def entity_scorecards(spark: SparkSession, tables: str, entities: DataFrame, models: DataFrame) -> DataFrame:
    """One row per row of ``entities``: its latest signal, policy gap, conditions and recession risk.

    The analyses run on the observations in the folder ``tables``.  Their latest months may
    differ; an analysis that has nothing for an entity leaves its columns NULL.
    """
    newest = read_table(spark, tables, "observations").where(F.col(V).isNotNull()).groupBy(E).agg(F.max(D).alias("as_of"))
    cards = entities.select(E).join(newest, E, "left")
    for part in (latest_row(signals.sahm_monitor(spark, tables), sahm="sahm", sahm_signal="signal"),
                 latest_row(signals.taylor_rule_monitor(spark, tables), policy_gap="gap", policy_band="band"),
                 latest_row(conditions.conditions_index_history(spark, tables), composite="composite", conditions_band="band"),
                 latest_row(recession.score_with_models(spark, tables, models), probability="probability", risk_band="band")):
        cards = cards.join(part, E, "left")
    return cards


def refresh_entity_scorecards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all landed files, then score every registered entity on the loaded table.

    Writes ``observations``, ``quarantine``, ``report`` and ``scorecards`` into ``out``, or a
    fresh folder, and returns the scorecards as written.
    """
    base = out or new_run_dir(spark, "refresh")
    landed.load_landed(spark, root, base)
    cards = entity_scorecards(spark, base, read_table(spark, root, "entities"), read_table(spark, root, "stored_models"))
    cards.write.mode("errorifexists").parquet(f"{base}/scorecards.parquet")
    return read_table(spark, base, "scorecards")
