"""Per-species history distributions: kernel density curves, cohort statistics, standings.

Curves follow the usual Gaussian kernel estimate with Scott's bandwidth over
each cohort's finite values, evaluated on 200 evenly spaced points between the
cohort's minimum and maximum (no renormalisation):

    h    = stddev_samp(v) * n^(-1/5)
    x_i  = min + (max - min) * i / 199,   i = 0..199
    f(x) = sum_j exp(-((x - v_j) / h)^2 / 2) / (n * h * sqrt(2 * pi))

The kernels are summed by a fast Gauss transform: values are first gathered in
narrow cells, map-side, and only the cells meet the 200 grid points. So a cohort
of any size is spread over all tasks and shuffles a row per cell, not per value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordered import prefix_aggregate
from ..sources.settings import COHORTS
from ..sources.tables import TRACKER_COLUMNS
from .tracker import DOUBLE_COLUMNS, LONG_COLUMNS, distinct_lines, sql_typed_cell, tracker_read

GRID = 200
#: Width of a cell of values in bandwidths, and the terms of the series that stands for its values.
CELL = 0.125
TERMS = 20
NUMERIC_COLUMNS = set(DOUBLE_COLUMNS) | set(LONG_COLUMNS)


def finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def check_metric(tracker: DataFrame, metric: str) -> None:
    if metric not in tracker.columns or metric not in NUMERIC_COLUMNS:
        raise ValueError(f"unknown tracker metric: {metric}")


def selected_cohorts(species: str | None, cohorts=COHORTS) -> list[str]:
    """One cohort when it is named exactly, else all of them."""
    return [species] if species in cohorts else list(cohorts)


def metric_values(tracker: DataFrame, metrics: list[str], cohorts) -> DataFrame:
    """Long (metric, species, value) rows of finite values of the given cohorts."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return (tracker.where(F.col("species").isin(list(cohorts)))
            .select("species", F.explode(cells).alias("c"))
            .select(F.col("c.metric").alias("metric"), "species", F.col("c.value").alias("value"))
            .where(finite(F.col("value"))))


def cohort_stats(values: DataFrame) -> DataFrame:
    return values.groupBy("metric", "species").agg(
        F.count(F.lit(1)).alias("n"), F.mean("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def _centre() -> Column:
    return F.col("min") + (F.col("cell") + 0.5) * F.col("h") * CELL


def cell_sums(values: DataFrame, bands: DataFrame) -> DataFrame:
    """(metric, species, cell, m0, m1, ...): sums of u^j * exp(-u^2 / 2) over the values of each cell.

    ``u`` is a value's distance from the cell's centre in bandwidths.
    """
    cell = F.floor((F.col("value") - F.col("min")) / (F.col("h") * CELL))
    placed = values.join(bands, ["metric", "species"]).withColumn("cell", cell).select(
        "metric", "species", "cell", ((F.col("value") - _centre()) / F.col("h")).alias("u"))
    weight = F.exp(-F.col("u") * F.col("u") / 2)
    return placed.groupBy("metric", "species", "cell").agg(
        *[F.sum(F.pow("u", F.lit(float(j))) * weight).alias(f"m{j}") for j in range(TERMS)])


def kernel_sums(values: DataFrame, bands: DataFrame) -> DataFrame:
    """(metric, species, grid_index, x, n, h, k): the summed Gaussian kernels at each grid point.

    With u and t the distances of a value and a grid point from a cell's centre in bandwidths,
    exp(-(t - u)^2 / 2) is exp(-t^2 / 2) times the sum of t^j / j! * u^j * exp(-u^2 / 2) over j. A kernel above
    the smallest double has |t| < 39, and |u| is at most CELL / 2, so twenty terms leave a relative error below
    1e-9 in the deepest tail and none to speak of near the values.
    """
    x = F.col("min") + (F.col("max") - F.col("min")) * F.col("grid_index") / F.lit(GRID - 1)
    grid = F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias("grid_index")
    met = cell_sums(values, bands).join(bands, ["metric", "species"]).select("*", grid).withColumn("x", x)
    t = (F.col("x") - _centre()) / F.col("h")
    series = F.col(f"m{TERMS - 1}")
    for j in range(TERMS - 1, 0, -1):
        series = F.col(f"m{j - 1}") + t / j * series
    return met.groupBy("metric", "species", "grid_index").agg(
        F.sum(F.exp(-t * t / 2) * series).alias("k"), *[F.first(c).alias(c) for c in ("n", "h", "x")])


def kde(values: DataFrame, titles: dict[str, str]) -> DataFrame:
    """Density curves of (metric, species) cohorts of ``values``; cohorts without spread get none."""
    stats = cohort_stats(values).where((F.col("n") >= 2) & (F.col("min") < F.col("max"))).withColumn(
        "h", F.col("stddev") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    # One row per (metric, cohort): a table bounded by the metric and cohort lists.
    sums = kernel_sums(values, F.broadcast(stats.select("metric", "species", "n", "h", "min", "max")))
    title_map = F.create_map(*[F.lit(v) for kv in titles.items() for v in kv]) if titles else None
    title = F.coalesce(F.try_element_at(title_map, F.col("metric")), F.col("metric")) if title_map is not None \
        else F.col("metric")
    density = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(
        "metric", title.alias("title"), "species", F.col("grid_index").cast("int").alias("grid_index"), "x",
        density.alias("density"))


def species_kde(tracker: DataFrame, metric: str, titles: dict[str, str], species: str | None = None,
                cohorts=COHORTS) -> DataFrame:
    """Density curve of one tracker metric per selected species cohort."""
    check_metric(tracker, metric)
    return kde(metric_values(tracker, [metric], selected_cohorts(species, cohorts)), titles)


def species_kde_all_metrics(tracker: DataFrame, titles: dict[str, str], cohorts=COHORTS) -> DataFrame:
    metrics = list(titles)
    for m in metrics:
        check_metric(tracker, m)
    return kde(metric_values(tracker, metrics, cohorts), titles)


def species_metric_stats(tracker: DataFrame, metrics: list[str], cohorts=COHORTS) -> DataFrame:
    """Size and spread of every (species, metric) history, including empty ones."""
    for m in metrics:
        check_metric(tracker, m)
    stats = cohort_stats(metric_values(tracker, metrics, cohorts))
    spark = tracker.sparkSession
    combos = spark.createDataFrame(
        [(s, m) for s in cohorts for m in metrics],
        T.StructType([T.StructField("species", T.StringType()), T.StructField("metric", T.StringType())]))
    joined = combos.join(stats, ["species", "metric"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        "species", "metric", n.alias("n"), "mean",
        F.when(n >= 2, F.col("stddev")).alias("stddev"), "min", "max",
        ((n >= 2) & (F.col("min") < F.col("max"))).alias("has_curve"))


def experiment_standing(tracker: DataFrame, records: DataFrame, metric: str = "transcript_density_um2_per_gene",
                        cohorts=COHORTS) -> DataFrame:
    """Percentile of each fresh value within its species history.

    The history is reduced to (species, value, count) and merged with the fresh
    values in one ordered scan per cohort, range-partitioned so that a large
    cohort is split across tasks.
    """
    history = (tracker.where(F.col("species").isin(list(cohorts)) & finite(F.col(metric)))
               .groupBy("species", F.col(metric).cast("double").alias("value"))
               .agg(F.count(F.lit(1)).alias("weight")))
    fresh = (records.where(F.col("species").isin(list(cohorts)) & F.col(metric).isNotNull()
                           & ~F.isnan(F.col(metric)))
             .select("request_id", "species", F.col(metric).cast("double").alias("value")))
    stream = (history.select(F.lit(None).cast("long").alias("request_id"), "species", "value", "weight",
                             F.lit(1).alias("tag"))
              .unionByName(fresh.select("request_id", "species", "value", F.lit(0).cast("long").alias("weight"),
                                        F.lit(0).alias("tag"))))
    scanned = prefix_aggregate(stream, [F.col("value"), F.col("tag")], F.col("weight"), "below",
                               how="sum", groups=["species"])
    totals = history.groupBy("species").agg(F.sum("weight").alias("cohort_n"))
    equal = history.select("species", "value", F.col("weight").alias("equal"))
    out = (scanned.where(F.col("tag") == 0)
           .join(totals, "species", "left").join(equal, ["species", "value"], "left")
           .select("request_id", "species", "value",
                   F.coalesce(F.col("cohort_n"), F.lit(0)).cast("long").alias("cohort_n"),
                   F.coalesce(F.col("below"), F.lit(0)).cast("long").alias("below"),
                   F.coalesce(F.col("equal"), F.lit(0)).cast("long").alias("equal")))
    return out.withColumn("percentile", F.when(
        F.col("cohort_n") > 0,
        F.lit(100.0) * (F.col("below") + F.col("equal") / 2.0) / F.col("cohort_n")))


def instrument_month_summary(raw_tracker: DataFrame) -> DataFrame:
    """Per instrument and imaging month: lines held and their median density per gene."""
    lines = tracker_read(distinct_lines(raw_tracker))
    density = F.col("transcript_density_um2_per_gene")
    return (lines.groupBy("instrument", F.trunc("imaging_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.median(F.when(finite(density), density)).alias("median_density")))


def _kde_sql(values: str) -> str:
    """DuckDB KDE over a ``vals(metric, species, value)`` relation of finite values."""
    return f"""WITH {values},
s AS (SELECT metric, species, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
      FROM vals GROUP BY ALL HAVING count(*) >= 2 AND min(value) < max(value)),
g AS (SELECT metric, species, n, sd * pow(n, -0.2) AS h, r.i AS grid_index, lo + (hi - lo) * r.i / 199 AS x
      FROM s, range(200) r(i)),
titles AS (SELECT json_extract(content, '$.metric_titles') AS t FROM settings_files WHERE file_name = 'qc_config.json')
SELECT g.metric, coalesce(json_extract_string(titles.t, '$."' || g.metric || '"'), g.metric) AS title,
       g.species, g.grid_index::INT AS grid_index, g.x,
       sum(exp(-pow((g.x - v.value) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN vals v USING (metric, species), titles
GROUP BY g.metric, titles.t, g.species, g.grid_index, g.x, g.n, g.h"""


def _values_sql(metrics_sql: str, where: str = "TRUE") -> str:
    numeric = [c for c in NUMERIC_COLUMNS]
    cells = ", ".join(f"{{'metric': '{c}', 'value': ({sql_typed_cell(c)})::DOUBLE}}" for c in sorted(numeric))
    cohorts = ", ".join(f"'{c}'" for c in COHORTS)
    return f"""cells AS (SELECT {sql_typed_cell("species")} AS species, unnest([{cells}]) AS c
                         FROM qc_tracker WHERE {where}),
vals AS (SELECT c.metric AS metric, species, c.value AS value FROM cells
         WHERE species IN ({cohorts}) AND c.value IS NOT NULL AND isfinite(c.value)
           AND c.metric IN ({metrics_sql}))"""


_TITLED_METRICS = """SELECT unnest(json_keys(json_extract(content, '$.metric_titles')))
    FROM settings_files WHERE file_name = 'qc_config.json'"""

SPECIES_KDE_SQL = _kde_sql(_values_sql("'transcript_density_um2_per_gene'"))

SPECIES_KDE_ALL_METRICS_SQL = _kde_sql(_values_sql(_TITLED_METRICS))

SPECIES_KDE_CURRENT_VERSION_SQL = _kde_sql(_values_sql(
    "'transcript_density_um2_per_gene'",
    f"""{sql_typed_cell("engine_version")} = (SELECT json_extract_string(content, '$.engine_version')
        FROM settings_files WHERE file_name = 'qc_config.json')"""))

SPECIES_METRIC_STATS_SQL = f"""WITH {_values_sql(_TITLED_METRICS)},
combos AS (SELECT sp.species, m.metric FROM (VALUES {", ".join(f"('{c}')" for c in COHORTS)}) sp(species),
           ({_TITLED_METRICS}) m(metric)),
st AS (SELECT species, metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
              min(value) AS lo, max(value) AS hi FROM vals GROUP BY ALL)
SELECT c.species, c.metric, coalesce(st.n, 0)::BIGINT AS n, st.mean,
       CASE WHEN coalesce(st.n, 0) >= 2 THEN st.sd END AS stddev, st.lo AS min, st.hi AS max,
       (coalesce(st.n, 0) >= 2 AND st.lo < st.hi) AS has_curve
FROM combos c LEFT JOIN st USING (species, metric)"""

INSTRUMENT_MONTH_SUMMARY_SQL = f"""
WITH d AS (SELECT min(line_no) AS line_no, {", ".join(TRACKER_COLUMNS)} FROM qc_tracker GROUP BY ALL),
t AS (SELECT {sql_typed_cell("instrument")} AS instrument,
             date_trunc('month', {sql_typed_cell("imaging_date")})::DATE AS month,
             {sql_typed_cell("transcript_density_um2_per_gene")} AS density FROM d)
SELECT instrument, month, count(*)::BIGINT AS n_lines,
       median(density) FILTER (WHERE density IS NOT NULL AND isfinite(density)) AS median_density
FROM t GROUP BY ALL
"""


def tracker_version_drift(raw_tracker: DataFrame, metrics: list[str], current_version: str,
                          cohorts=COHORTS, accuracy: int = 10000) -> DataFrame:
    """Per species, metric and engine version: history size, mean, median and shift from the current version.

    Values computed by different engine versions may not be comparable; a
    large relative shift of an old version's cohort mean from the current
    version's says those lines should be recomputed before they enter a curve.
    Lines are de-duplicated first; lines without a version form their own group.
    The median is approximate (rank error at most n / ``accuracy``).
    """
    for m in metrics:
        check_metric(raw_tracker, m)
    lines = tracker_read(distinct_lines(raw_tracker))
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    values = (lines.where(F.col("species").isin(list(cohorts)))
              .select("species", "engine_version", F.explode(cells).alias("c"))
              .select("species", F.col("c.metric").alias("metric"), "engine_version", F.col("c.value").alias("value"))
              .where(finite(F.col("value"))))
    per_version = values.groupBy("species", "metric", "engine_version").agg(
        F.count(F.lit(1)).alias("n"), F.mean("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"))
    current = per_version.where(F.col("engine_version") == F.lit(current_version)).select(
        "species", "metric", F.col("mean").alias("current_mean"))
    joined = per_version.join(current, ["species", "metric"], "left")
    shift = F.when(F.col("current_mean") != 0,
                   (F.col("mean") - F.col("current_mean")) / F.abs(F.col("current_mean")))
    return joined.select(
        "species", "metric", "engine_version", "n", "mean", "median", "current_mean",
        shift.alias("relative_shift"),
        F.coalesce(F.col("engine_version") == F.lit(current_version), F.lit(False)).alias("is_current"))


def tracker_version_drift_sql(metrics: list[str], current_version: str) -> str:
    """DuckDB statement of the exact columns of ``tracker_version_drift`` (all but the median)."""
    metric_list = ", ".join(f"'{m}'" for m in metrics)
    cohorts = ", ".join(f"'{c}'" for c in COHORTS)
    cells = ", ".join(f"{{'metric': '{m}', 'value': ({sql_typed_cell(m)})::DOUBLE}}" for m in metrics)
    return f"""
WITH d AS (SELECT min(line_no) AS line_no, {", ".join(TRACKER_COLUMNS)} FROM qc_tracker GROUP BY ALL),
c AS (SELECT {sql_typed_cell("species")} AS species, {sql_typed_cell("engine_version")} AS engine_version,
             unnest([{cells}]) AS c FROM d),
v AS (SELECT species, c.metric AS metric, engine_version, c.value AS value FROM c
      WHERE species IN ({cohorts}) AND c.value IS NOT NULL AND isfinite(c.value) AND c.metric IN ({metric_list})),
p AS (SELECT species, metric, engine_version, count(*)::BIGINT AS n, avg(value) AS mean FROM v GROUP BY ALL),
cur AS (SELECT species, metric, mean AS current_mean FROM p WHERE engine_version = '{current_version}')
SELECT p.species, p.metric, p.engine_version, p.n, p.mean, cur.current_mean,
       CASE WHEN cur.current_mean <> 0 THEN (p.mean - cur.current_mean) / abs(cur.current_mean) END AS relative_shift,
       coalesce(p.engine_version = '{current_version}', false) AS is_current
FROM p LEFT JOIN cur USING (species, metric)"""
