"""The chance that an ad event is a click, learned from earlier impressions and clicks."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a bidder knows of an ad event before it happens.
KNOWN = [
    "appid", "advertisersid", "adspacetype", "adplatformproviderid", "client", "devicetype",
    "provincename", "cityname", "networkmannername", "ispname",
]
FOLDS = 5
PRIOR_EVENTS = 10.0
_LIMIT = 1e-6


def _odds(clicks: Column, events: Column, share: float) -> Column:
    """Log-odds of a value's clicks against the overall ``share``; few events stay near 0."""
    smoothed = (clicks + PRIOR_EVENTS * share) / (events - clicks + PRIOR_EVENTS * (1 - share))
    return F.log(smoothed * (1 - share) / share)


def _with_odds(events: DataFrame, counts: DataFrame, share: float, by_fold: bool) -> DataFrame:
    """``events`` with one feature per known column: the log-odds of its value, in training without the event's own fold."""

    def joined(rows: DataFrame, name: str) -> DataFrame:
        sums = lambda *keys: counts.groupBy(*keys).agg(F.sum("clicks").alias("clicks"), F.sum("events").alias("events"))
        whole = sums(name).select(F.col(name).alias("_value"), F.col("clicks").alias("_clicks"), F.col("events").alias("_events"))
        if not by_fold:
            table = whole.select("_value", _odds(F.col("_clicks"), F.col("_events"), share).alias(f"{name}_odds"))
            return rows.join(table, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
        own = sums(name, "fold").join(whole, F.col(name).eqNullSafe(F.col("_value")))
        left = _odds(F.col("_clicks") - F.col("clicks"), F.col("_events") - F.col("events"), share)
        table = own.select("_value", F.col("fold").alias("_fold"), left.alias(f"{name}_odds"))
        return rows.join(table, F.col(name).eqNullSafe(F.col("_value")) & (F.col("fold") == F.col("_fold")), "left").drop("_value", "_fold")

    return reduce(joined, KNOWN, events).fillna(0.0, [f"{name}_odds" for name in KNOWN])


def click_chances(log: DataFrame, since: str) -> DataFrame:
    """(sessionid, clicked, chance) of every counted impression and click from ``since`` on, or without a date.

    Learned from the events before ``since``. Each value of a known column has log-odds
    from its own events, and a logistic regression weighs the columns. It is fitted on
    odds that leave out a fifth of the events at a time, so that a column with many rare
    values gets no credit for knowing its own events by heart. Events that are alike in the known columns are learned
    and scored together. Without both impressions and clicks to learn from, every chance is the same.
    """
    known = [F.col(c).cast("string").alias(c) for c in KNOWN]
    events = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3)).select(
        "sessionid", (F.col("requestmode") == 3).cast("int").alias("clicked"), F.coalesce(F.col("requestdate") < since, F.lit(False)).alias("past"), *known
    )
    fold = F.pmod(F.xxhash64("sessionid"), F.lit(FOLDS)).alias("fold")
    counts = events.where("past").groupBy(*KNOWN, fold).agg(F.sum("clicked").alias("clicks"), F.count(F.lit(1)).alias("events")).persist()
    total = counts.agg(F.sum("clicks").alias("clicks"), F.sum("events").alias("events")).first()
    clicks, n = total.clicks or 0, total.events or 0
    scored = events.where(~F.col("past")).drop("past")
    if not 0 < clicks < n:
        counts.unpersist()
        return scored.select("sessionid", "clicked", F.lit((clicks + 0.5) / (n + 1)).alias("chance"))
    share, odds = clicks / n, [f"{name}_odds" for name in KNOWN]
    assemble = VectorAssembler(inputCols=odds, outputCol="features")
    both = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("clicks").cast("double").alias("weight")),
                            F.struct(F.lit(0.0).alias("label"), (F.col("events") - F.col("clicks")).cast("double").alias("weight"))))
    training = _with_odds(counts, counts, share, True).select(*odds, both).where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=0.01, standardization=False).fit(assemble.transform(training))
    kinds = _with_odds(scored.select(*KNOWN).distinct(), counts, share, False)
    chance = F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - _LIMIT)), F.lit(_LIMIT))
    judged = model.transform(assemble.transform(kinds)).select(*[F.col(c).alias(f"_{c}") for c in KNOWN], chance.alias("chance"))
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KNOWN]
    return scored.join(judged, reduce(Column.__and__, alike), "left").select("sessionid", "clicked", "chance")
