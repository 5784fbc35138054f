"""Jobs that model the data: duplicate-person clusters, forecasts and outliers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.text import clean_text, fold_name
from hourglass.operators.graph import components
from hourglass.operators.timelog import kept_rows, member_month_hours
from hourglass.schema import DEFAULT_YEAR, HOURS_PER_DAY
from hourglass.session import materialize
from hourglass.sources import tables


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids linked through shared (normalised) names, as clusters of two or more ids."""
    log = tables.time_log(spark, tables_dir)
    edges = (
        log.select(clean_text("qai_id").alias("node"), fold_name("full_name").alias("key"))
        .filter("node != '' AND key != ''")
        .distinct()
    )
    comp = components(edges)
    sized = comp.join(comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")), "component")
    return sized.filter("cluster_size >= 2").select(
        F.col("node").alias("qai_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


# ---------------------------------------------------------------- forecast

_FEATURES = ["last", "recent3", "mean_to_date"]


def _monthly_vectors(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Per id: ``h``, its 12 monthly effective-hour sums of the year (0 for a month without rows),
    and ``seen``, in how many of January to November it has kept rows."""
    hours = member_month_hours(kept_rows(tables.time_log(spark, tables_dir), year))
    per_id = hours.groupBy("qai_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.month("month"), "effective_hours"))).alias("_m"),
        F.count_if(F.month("month") <= 11).alias("seen"),
    )
    h = F.array(*[F.coalesce(F.col("_m")[F.lit(i)], F.lit(0.0)) for i in range(1, 13)])
    return per_id.select("qai_id", h.alias("h"), "seen")


def _features(h, t) -> list:
    """Predictors of month ``t`` (1-based) from months before it only."""
    prior = F.slice(h, F.lit(1), t - 1)
    total = F.aggregate(prior, F.lit(0.0), lambda acc, x: acc + x)
    last = F.element_at(h, t - 1)
    recent3 = (F.element_at(h, t - 1) + F.element_at(h, t - 2) + F.element_at(h, t - 3)) / 3.0
    return [last, recent3, total / (t - 1).cast("double")]


def member_hours_forecast(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """December effective hours per member, forecast from January to November.

    A linear blend of three predictors (last month, mean of the last three,
    mean to date) plus an intercept is fitted by least squares on back-tests
    -- predicting April to November from the months before each -- using
    only January to November.  The normal equations are summed across the
    cluster; the driver only solves a 4 x 4 system.  Members need kept rows
    in at least three of January to November.
    """
    vectors = _monthly_vectors(spark, tables_dir, year).filter(F.col("seen") >= 3)
    backtest = vectors.select("h", F.explode(F.sequence(F.lit(4), F.lit(11))).alias("t"))
    feats = _features(F.col("h"), F.col("t"))
    x = [F.lit(1.0), *feats]
    y = F.element_at(F.col("h"), F.col("t"))
    # Months logged as infinite hours carry no usable signal for the fit.
    backtest = backtest.filter(_finite(y) & _finite(feats[2]))
    sums = backtest.select(
        *[(x[i] * x[j]).alias(f"xx{i}{j}") for i in range(4) for j in range(4)],
        *[(x[i] * y).alias(f"xy{i}") for i in range(4)],
    ).agg(*[F.sum(c).alias(c) for c in [f"xx{i}{j}" for i in range(4) for j in range(4)] + [f"xy{i}" for i in range(4)]])
    row = sums.collect()[0]
    xtx = np.array([[row[f"xx{i}{j}"] or 0.0 for j in range(4)] for i in range(4)])
    xty = np.array([row[f"xy{i}"] or 0.0 for i in range(4)])
    if np.isfinite(xtx).all() and np.isfinite(xty).all() and xtx.any():
        weights = np.linalg.lstsq(xtx + 1e-6 * np.eye(4), xty, rcond=None)[0]
    else:
        weights = np.array([0.0, 1.0, 0.0, 0.0])
    dec = _features(F.col("h"), F.lit(12))
    pred = F.lit(float(weights[0]))
    for w, f in zip(weights[1:], dec):
        pred = pred + F.lit(float(w)) * f
    # A member whose history holds an infinite month keeps the last month's figure.
    pred = F.when(_finite(pred), F.greatest(pred, F.lit(0.0))).otherwise(dec[0])
    return vectors.select("qai_id", pred.alias("predicted_hours"))


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# ---------------------------------------------------------------- outliers


def anomalous_log_entries(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, threshold: float = 3.5
) -> DataFrame:
    """Kept log entries whose effective hours look implausible, with the reasons.

    Reasons: 'negative' (below 0), 'over_day' (more than 24 hours in one
    entry), 'not_finite' (infinite), and 'outlier' -- a robust z-score
    against the member's own entries, |x - median| / (1.4826 x MAD), above
    ``threshold``.  Median and MAD are approximate percentiles per member,
    aggregates with bounded memory even for a member holding much of the log.
    """
    entries = kept_rows(tables.time_log(spark, tables_dir), year).select(
        "qai_id", "month", "work_day", "submitted_at", F.col("effective_work_hour").alias("effective_hours")
    )
    kept = materialize(entries, "entry-hours")  # read three times below, cleaned once
    finite = kept.filter(~F.col("effective_hours").isin(float("inf"), float("-inf")))
    med = finite.groupBy("qai_id").agg(F.percentile_approx("effective_hours", 0.5, 10_000).alias("member_median"))
    # Per-member statistics have one row per member; adaptive execution copies
    # them to every task if they are small and splits hot members otherwise.
    dev = finite.join(med, "qai_id").groupBy("qai_id").agg(
        F.percentile_approx(F.abs(F.col("effective_hours") - F.col("member_median")), 0.5, 10_000).alias("_mad")
    )
    stats = med.join(dev, "qai_id")
    scored = kept.join(stats, "qai_id", "left")
    spread = F.greatest(F.col("_mad") * 1.4826, F.lit(0.25))
    z = (F.col("effective_hours") - F.col("member_median")) / spread
    not_finite = F.col("effective_hours").isin(float("inf"), float("-inf"))
    reasons = F.array_compact(
        F.array(
            F.when(not_finite, F.lit("not_finite")),
            F.when(F.col("effective_hours") < 0, F.lit("negative")),
            F.when(~not_finite & (F.col("effective_hours") > 3 * HOURS_PER_DAY), F.lit("over_day")),
            F.when(~not_finite & (F.abs(z) > threshold), F.lit("outlier")),
        )
    )
    return (
        scored.select(
            "qai_id",
            "month",
            "work_day",
            "submitted_at",
            "effective_hours",
            "member_median",
            F.when(~not_finite, z).alias("robust_z"),
            reasons.alias("reasons"),
        )
        .filter(F.size("reasons") > 0)
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

from hourglass.functions import sql as _sql

IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT {_sql.utrim('qai_id')} AS id,
         regexp_replace(lower({_sql.utrim('full_name')}), '{_sql.WS}+', ' ', 'g') AS k
  FROM time_log
),
links AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM edges a JOIN edges b USING (k)
  WHERE a.id <> '' AND b.id <> '' AND k <> ''
),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS qai_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
"""
