"""Reconciliation of funnel reports against the location report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.funnel import MEASURES, MONEY_MEASURES

# Reports that may legitimately differ from the location totals (rows whose
# app name resolves to nothing are left out of the app report).
MAY_DIFFER = ["app"]
REPORTS = ["location", "carrier", "network", "device", "os", "platform", *MAY_DIFFER]

# Money totals match when they agree to this relative tolerance.
MONEY_TOLERANCE = 1e-9


def reconcile_reports(long: DataFrame) -> DataFrame:
    """Per report of ``long`` (dimension, keys, nine measures): its number of
    groups, the grand totals, and whether they equal the location report's.
    A report without groups has totals of 0.

    Evaluating the result raises when a report outside ``MAY_DIFFER`` does not
    match.
    """
    sums = long.groupBy("dimension").agg(F.count(F.lit(1)).alias("n_groups"), *[F.sum(m).alias(m) for m in MEASURES])
    reports = long.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, REPORTS))).alias("report"))
    totals = (
        reports.join(sums, F.col("report") == F.col("dimension"), "left").drop("dimension").fillna(0, ["n_groups", *MEASURES])
    )
    # One row per report: the location totals are spread to each with a window.
    whole = Window.partitionBy()
    with_location = totals.select(
        "*",
        *[
            F.max(F.when(F.col("report") == "location", F.col(m))).over(whole).alias(f"_loc_{m}")
            for m in MEASURES
        ],
    )
    same = None
    for m in MEASURES:
        a, b = F.col(m), F.col(f"_loc_{m}")
        if m in MONEY_MEASURES:
            eq = F.abs(a - b) <= F.lit(MONEY_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
        else:
            eq = a == b
        same = eq if same is None else same & eq
    matches = F.coalesce(same, F.lit(False))
    must = ~F.col("report").isin(MAY_DIFFER)
    checked = F.when(
        must & ~matches,
        F.raise_error(F.concat(F.lit("funnel report disagrees with location totals: "), F.col("report"))),
    ).otherwise(matches)
    return with_location.select(
        "report", "n_groups", *MEASURES, checked.cast("boolean").alias("matches_location")
    )
