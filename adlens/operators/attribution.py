"""Which impression led to each click."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.identifiers import all_ids
from adlens.operators.joins import split_join

BLOCK_SECONDS = 3600
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def seconds_of(text: Column) -> Column:
    """Seconds from 1970 to a time written as yyyy-MM-dd HH:mm:ss, without a time zone; null for any other text."""
    day = F.datediff(F.substring(text, 1, 10).try_cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    hours, minutes, seconds = (F.substring(text, at, 2).try_cast("long") for at in (12, 15, 18))
    return F.when(text.rlike(_TIME), day * 86400 + hours * 3600 + minutes * 60 + seconds)


def _with_user(events: DataFrame, users: DataFrame) -> DataFrame:
    """``events`` (with ``ids``) and their ``user``: all of a row's trusted identifiers belong to one."""
    members = users.where(F.col("profile_id").isNotNull()).select(F.col("id").alias("member"), "profile_id")
    held = events.select("ids").distinct().select("ids", F.explode("ids").alias("id"))
    found = split_join(held, members, "id", "member").groupBy(F.col("ids").alias("of_ids")).agg(F.max("profile_id").alias("user"))
    return split_join(events, found, "ids", "of_ids", "left").drop("ids", "of_ids")


def attribute_clicks(log: DataFrame, users: DataFrame, days: int = 7) -> DataFrame:
    """(sessionid, adorderid, shown, delay) of every counted click on an ad order, repeated ones included.

    ``shown`` is the session of the latest impression of the same order that the click's
    user saw in the ``days`` before it (of several at that time, the smallest), and ``delay`` the
    seconds between them. Both are null if there is none, or if the click has no
    user or no readable time. ``users`` maps identifiers (id) to users (profile_id, null for junk).

    An event first looks back within its own hour, then at the latest impression of each earlier hour, so
    a user with very many events is spread over tasks by hour.
    """
    counted = (F.col("iseffective") == 1) & (F.col("adorderid") != 0) & F.col("requestmode").isin(2, 3)
    events = log.where(counted).select(
        "sessionid", "adorderid", (F.col("requestmode") == 3).alias("click"), seconds_of(F.col("requestdate")).alias("at"), all_ids().alias("ids")
    )
    known = _with_user(events, users).withColumn("block", F.floor(F.col("at") / BLOCK_SECONDS))
    can_match = F.col("user").isNotNull() & F.col("at").isNotNull()
    group = ["user", "adorderid"]

    shows = known.where(~F.col("click") & can_match).groupBy(*group, "block", "at").agg(F.min("sessionid").alias("shown"))
    clicks = known.where("click")
    seen = F.struct(F.col("at").alias("shown_at"), "shown")
    rows = shows.select(*group, "block", "at", F.lit(None).cast("string").alias("sessionid"), F.lit(False).alias("click"), seen.alias("seen")).unionByName(
        clicks.where(can_match).select(*group, "block", "at", "sessionid", "click", F.lit(None).cast("struct<shown_at:long,shown:string>").alias("seen"))
    )
    # Impressions come before clicks of the same second.
    within = Window.partitionBy(*group, "block").orderBy("at", "click").rowsBetween(Window.unboundedPreceding, 0)
    own_hour = rows.withColumn("own", F.last("seen", ignorenulls=True).over(within)).where("click")

    # One row per user, order and hour: the last impression of that hour, and of all hours before.
    hours = rows.groupBy(*group, "block").agg(F.max("seen").alias("latest"), F.max("click").alias("clicked"))
    before = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.withColumn("earlier", F.last("latest", ignorenulls=True).over(before)).where("clicked").select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "block")], "earlier"
    )
    same = [F.col(c) == F.col(f"_{c}") for c in (*group, "block")]
    best = F.coalesce("own", "earlier")
    delay = F.col("at") - best["shown_at"]
    credited = own_hour.join(earlier, same, "left").select(
        "sessionid", "adorderid", F.when(delay <= days * 86400, F.struct(best["shown"].alias("shown"), delay.alias("delay"))).alias("credit")
    )
    return credited.select("sessionid", "adorderid", "credit.shown", "credit.delay").unionByName(
        clicks.where(~can_match).select("sessionid", "adorderid", F.lit(None).cast("string").alias("shown"), F.lit(None).cast("long").alias("delay"))
    )
