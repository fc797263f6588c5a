"""Text fragments shared by the SQL statements of the analysis jobs' results.

The SQL is written for an embedded engine reading the same tables as views
(``observations``, ``scenarios``, ...); it states results, not Spark plans.
"""

from __future__ import annotations

from collections.abc import Sequence


def quoted(ids: Sequence[str]) -> str:
    return ", ".join(f"'{s}'" for s in ids)


def panel_ctes(name: str, series: Sequence[str], span: Sequence[str] | None | str = "same",
               fill: int | None = 3) -> str:
    """CTEs ``{name}_d, _m, _b, _sp, _w`` and ``{name}``: the wide monthly panel."""
    read = list(series) if span == "same" else span
    if read is None:
        where = "TRUE"
    else:
        where = f"series_id IN ({quoted(sorted(set(read) | set(series)))})"
    cols = ", ".join(f"max(v) FILTER (WHERE series_id = '{s}') AS \"{s}\"" for s in series)
    frame = ("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW" if fill is None
             else f"ROWS BETWEEN {fill} PRECEDING AND CURRENT ROW")
    if fill == 0:
        filled = ", ".join(f'"{s}"' for s in series)
    else:
        filled = ", ".join(
            f"last_value(\"{s}\" IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY month {frame}) AS \"{s}\""
            for s in series)
    return f"""{name}_d AS (
  SELECT entity_id, series_id, observation_date, avg(value) AS v FROM observations
  WHERE value IS NOT NULL AND NOT isnan(value) AND {where} GROUP BY ALL),
{name}_m AS (
  SELECT entity_id, series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
         avg(v) AS v FROM {name}_d GROUP BY ALL),
{name}_b AS (SELECT entity_id, min(month) AS lo, max(month) AS hi FROM {name}_m GROUP BY entity_id),
{name}_sp AS (
  SELECT entity_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM {name}_b),
{name}_w AS (
  SELECT sp.entity_id, sp.month, {cols}
  FROM {name}_sp sp LEFT JOIN {name}_m m USING (entity_id, month) GROUP BY ALL),
{name} AS (SELECT entity_id, month, {filled} FROM {name}_w)"""


def resample_ctes(name: str, series: Sequence[str] | None = None) -> str:
    """CTE ``{name}``: each entity-series on its own month spine, no fill."""
    where = "TRUE" if series is None else f"series_id IN ({quoted(series)})"
    return f"""{name}_d AS (
  SELECT entity_id, series_id, observation_date, avg(value) AS v FROM observations
  WHERE value IS NOT NULL AND NOT isnan(value) AND {where} GROUP BY ALL),
{name}_m AS (
  SELECT entity_id, series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
         avg(v) AS v FROM {name}_d GROUP BY ALL),
{name}_b AS (SELECT entity_id, series_id, min(month) AS lo, max(month) AS hi
             FROM {name}_m GROUP BY ALL),
{name}_sp AS (
  SELECT entity_id, series_id,
         CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM {name}_b),
{name} AS (
  SELECT sp.entity_id, sp.series_id, sp.month, m.v AS value
  FROM {name}_sp sp LEFT JOIN {name}_m m USING (entity_id, series_id, month))"""


def pct(x: str, base: str) -> str:
    """``(x / base - 1) * 100``, NULL on a NULL or zero base."""
    return f"(CASE WHEN {base} <> 0 THEN ({x}) / ({base}) - 1 END) * 100"


def lag(x: str, n: int, part: str = "entity_id", order: str = "month") -> str:
    return f"lag({x}, {n}) OVER (PARTITION BY {part} ORDER BY {order})"
