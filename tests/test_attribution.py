"""Clicks are credited to the right impression. All users and sessions are made up for the tests."""

import random
from collections import Counter
from datetime import datetime, timedelta

from adlens.functions.identifiers import ID_COLUMNS
from adlens.operators.attribution import attribute_clicks, seconds_of
from pyspark.sql import functions as F

START = datetime(2026, 5, 1)
NAMES = ["sessionid", "adorderid", "requestmode", "iseffective", "requestdate", *ID_COLUMNS]
SCHEMA = ", ".join(f"{n} {'int' if n in NAMES[1:4] else 'string'}" for n in NAMES)


def brute(rows, users, days):
    read = lambda t: datetime.strptime(t, "%Y-%m-%d %H:%M:%S") if t and len(t) == 19 else None
    user = lambda r: next((users[i] for i in (f"IM: {r[5]}", f"MC: {r[6]}") if users.get(i)), None)
    out = []
    for c in rows:
        if c[2] != 3 or c[3] != 1 or c[1] == 0:
            continue
        seen = [
            (read(r[4]), r[0]) for r in rows
            if r[1:4] == (c[1], 2, 1) and user(c) and user(r) == user(c) and read(c[4]) and read(r[4])
            and timedelta(0) <= read(c[4]) - read(r[4]) <= timedelta(days=days)
        ]
        latest = max((t for t, _ in seen), default=None)
        out.append((c[0], c[1], min((s for t, s in seen if t == latest), default=None), int((read(c[4]) - latest).total_seconds()) if latest else None))
    return out


def test_credit_equals_brute_force(spark):
    rng = random.Random(4)
    users = {"IM: 1": "a", "MC: 1": "a", "IM: 2": "b", "MC: 0": None}
    rows = []
    for i in range(600):
        at = (START + timedelta(seconds=rng.choice([rng.randrange(7200), rng.randrange(864000)]) // 60 * 60)).strftime("%Y-%m-%d %H:%M:%S")
        at = rng.choice([at] * 20 + [None, "", "2026-05-01", "2026-13-01 00:00:00x"])
        row = (f"s{rng.randrange(400)}", rng.choice([0, 7, 8]), rng.choice([1, 2, 2, 3, 3]), rng.choice([0, 1, 1, 1]), at)
        rows.append((*row, rng.choice(["", "1", "2"]), rng.choice(["", "0", "1"]) if row[0] > "s2" else "", *[""] * (len(ID_COLUMNS) - 2)))
    # A row never holds identifiers of two users.
    rows = [r if r[5] != "2" else (*r[:6], "0", *r[7:]) for r in rows]
    found = attribute_clicks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(users.items()), "id string, profile_id string"), 3)
    assert Counter(tuple(r) for r in found.collect()) == Counter(brute(rows, users, 3))


def test_only_whole_times_are_read(spark):
    texts = ["1970-01-02 00:00:01", "2026-02-30 00:00:00", "2026-05-01 24:00:00", " 2026-05-01 00:00:00", "2026-05-01", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(seconds_of(F.col("t")).alias("s")).collect()
    assert [r.s for r in found] == [86401, None, None, None, None, None]
