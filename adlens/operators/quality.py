"""Faults in the input that ingestion and linking would otherwise hide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.identifiers import all_ids
from adlens.functions.numbers import decimal_text
from adlens.functions.once import evaluate_once
from adlens.functions.text import split_all
from adlens.schema import AD_LOG_FIELDS, N_FIELDS


def number_faults(lines: DataFrame) -> DataFrame:
    """(field, n_empty, n_bad): per number column, the raw values that ingestion turns into 0.

    ``n_empty`` counts '' and ``n_bad`` other text that is no finite number of the
    column's type. Lines that ingestion drops are left out.
    """
    numbers = [(i, name, kind) for i, (name, kind) in enumerate(AD_LOG_FIELDS) if kind != "s"]
    kept = evaluate_once(lines, [], f=split_all(F.col("value"), ",")).where(F.size("f") >= N_FIELDS)
    values = kept.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(k).alias("kind"), F.col("f").getItem(i).alias("raw")) for i, n, k in numbers]))
    )
    raw = F.col("raw")
    whole = raw.rlike(r"\A[+-]?[0-9]+\z") & raw.try_cast("int").isNotNull()
    decimal = F.abs(F.nullif(decimal_text(raw), F.lit("")).try_cast("double")) < float("inf")
    readable = F.coalesce(F.when(F.col("kind") == "i", whole).otherwise(decimal), F.lit(False))
    counts = values.groupBy("name").agg(
        F.count_if(raw == "").alias("n_empty"), F.count_if((raw != "") & ~readable).alias("n_bad")
    )
    fields = lines.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for _, n, _ in numbers])).alias("field"))
    return fields.join(counts, F.col("field") == F.col("name"), "left").select(
        "field", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_empty", "n_bad")]
    )


def shared_identifiers(log: DataFrame, least: int = 3) -> DataFrame:
    """(id, n_devices, n_rows): identifiers seen with ``least`` or more values of another kind.

    A device has one value of each kind, so these are junk values that join
    unrelated users. Rows with the same identifiers are counted first; an
    identifier on very many rows is then spread over the values it occurs with.
    Two identifiers that occur together are sent as one pair and counted for both.
    """
    rows = log.select(all_ids().alias("ids")).groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    # An outer explode, as a plain one adds a filter that tests every identifier of the log a second time.
    each = rows.select("ids", "n", F.posexplode_outer("ids").alias("i", "id"))
    is_first = F.col("i") == 0
    # Each identifier is paired with those after it; one that is alone on its row has a null partner.
    pairs = each.select("n", "i", "id", F.posexplode_outer(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("j", "other")).where(
        is_first | F.col("other").isNotNull()
    )
    # The pairs with a row's first identifier count the row: once for it, and once for each partner.
    together = pairs.groupBy("id", "other").agg(
        F.sum(F.when(is_first & (F.coalesce("j", F.lit(0)) == 0), F.col("n"))).alias("n_id"),
        F.sum(F.when(is_first, F.col("n"))).alias("n_other"),
    )
    side = lambda a, b, n: F.struct(F.col(a).alias("id"), F.substring_index(b, ": ", 1).alias("kind"), F.col(n).alias("n"))
    sides = together.select(F.inline(F.array(side("id", "other", "n_id"), side("other", "id", "n_other")))).where(F.col("id").isNotNull())
    per_kind = sides.groupBy("id", "kind").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("n"))
    # Kinds with few values matter only for the rows they count.
    found = per_kind.where((F.col("values") >= least) | F.col("n").isNotNull()).groupBy("id").agg(
        F.max(F.when(F.col("kind").isNotNull(), F.col("values"))).alias("n_devices"), F.sum("n").alias("n_rows")
    )
    return found.where(F.col("n_devices") >= least)
