"""The nine ad-funnel measures and the reports built from them.

Counts are whole numbers; spend and cost are money columns divided by 1000.
Null numbers act as 0, so a null flag never satisfies a condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _money(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def measure_conditions() -> dict[str, Column]:
    """Condition of each counted measure, in report order."""
    mode, node = _n("requestmode"), _n("processnode")
    effective, billing = _n("iseffective") == 1, _n("isbilling") == 1
    return {
        "org_num": (mode == 1) & (node >= 1),
        "val_num": (mode == 1) & (node >= 2),
        "ad_num": (mode == 1) & (node == 3),
        "bid_num": effective & billing & (_n("isbid") == 1),
        "bidwin_num": effective & billing & (_n("iswin") == 1) & (_n("adorderid") != 0),
        "show_num": (mode == 2) & effective,
        "click_num": (mode == 3) & effective,
    }


def _won() -> Column:
    return (_n("iseffective") == 1) & (_n("isbilling") == 1) & (_n("iswin") == 1)


MONEY_MEASURES = {"ad_consume": "winprice", "ad_cost": "adpayment"}
COUNT_MEASURES = [
    "org_num", "val_num", "ad_num", "bid_num", "bidwin_num", "show_num", "click_num",
]
MEASURES = COUNT_MEASURES + list(MONEY_MEASURES)
MEASURE_COLUMNS = (
    "org_num bigint, val_num bigint, ad_num bigint, bid_num bigint, bidwin_num bigint, "
    "show_num bigint, click_num bigint, ad_consume double, ad_cost double"
)

# Only these log columns feed the measures; selecting them first keeps scans narrow.
MEASURE_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


def row_measures(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Per-row 0/1 flags for the seven counts and per-row spend and cost."""
    won = _won()
    flags = [F.when(c, 1).otherwise(0).alias(n) for n, c in measure_conditions().items()]
    money = [
        F.when(won, _money(src) / F.lit(1000.0)).otherwise(F.lit(0.0)).alias(n)
        for n, src in MONEY_MEASURES.items()
    ]
    return log.select(*keys, *flags, *money)


def money_won(source: str) -> Column:
    """The money column ``source`` of a won and billed row, 0 for any other row."""
    return F.when(_won(), _money(source)).otherwise(F.lit(0.0))


def measure_aggs() -> list[Column]:
    """Aggregate expressions for the nine measures.

    Money is summed before dividing by 1000: the inputs are whole-valued, so
    the sum is exact in any order and the report is deterministic.
    """
    counts = [F.count_if(c).alias(n) for n, c in measure_conditions().items()]
    money = [(F.sum(money_won(src)) / F.lit(1000.0)).alias(n) for n, src in MONEY_MEASURES.items()]
    return counts + money


def funnel(log: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Group by ``keys`` and compute the nine measures in one partial+final aggregate."""
    return log.groupBy(*keys).agg(*measure_aggs())


def measure_totals() -> list[Column]:
    """Sums of report measure columns (for reconciling reports)."""
    return [F.sum(m).alias(m) for m in MEASURES]
