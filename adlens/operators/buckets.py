"""Recoding of log dimensions into the closed report buckets.

Comparisons are exact: no trimming or case folding, and null falls back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "其他"  # the fallback bucket ("other")

# Carrier names kept as their own bucket: China Telecom, China Mobile, China Unicom.
CARRIERS = ["电信", "移动", "联通"]
# Network types kept as their own bucket.
NETWORKS = ["2G", "3G", "4G", "Wifi"]
# devicetype codes: 1 phone, 2 tablet.
DEVICE_TYPES = {1: "手机", 2: "平板"}
# client codes: 1 Android, 2 iOS.
OS_TYPES = {1: "Android", 2: "IOS"}


def keep_if_in(c: Column, allowed: list[str], default: str = OTHER) -> Column:
    """``c`` when it is exactly one of ``allowed``, else ``default`` (null too)."""
    return F.when(c.isin(allowed), c).otherwise(F.lit(default))


def map_codes(c: Column, mapping: dict[int, str], default: str = OTHER) -> Column:
    """The label of ``c``'s code in ``mapping``, else ``default`` (null too)."""
    out = None
    for code, label in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(default))


def carrier_bucket() -> Column:
    """Carrier bucket of ``ispname``."""
    return keep_if_in(F.col("ispname"), CARRIERS)


def network_bucket() -> Column:
    """Network bucket of ``networkmannername``."""
    return keep_if_in(F.col("networkmannername"), NETWORKS)


def device_bucket() -> Column:
    """Device bucket of ``devicetype`` (phone, tablet, other)."""
    return map_codes(F.col("devicetype"), DEVICE_TYPES)


def os_bucket() -> Column:
    """Operating-system bucket of ``client``."""
    return map_codes(F.col("client"), OS_TYPES)


def bucket_dimensions(log: DataFrame) -> DataFrame:
    """Each row's carrier, network, device and OS bucket."""
    return log.select(
        "sessionid",
        carrier_bucket().alias("carrier"),
        network_bucket().alias("network"),
        device_bucket().alias("device"),
        os_bucket().alias("os"),
    )
