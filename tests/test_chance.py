"""Click chances on made-up events: with one telling column, with none, and with nothing to learn from."""

import math
import random

import pytest

from adlens.operators.chance import KNOWN, click_chances

NAMES = ["sessionid", "requestdate", "requestmode", "iseffective", *KNOWN]
SCHEMA = ", ".join(f"{n} {'int' if n in ('requestmode', 'iseffective') else 'string'}" for n in NAMES)


def events(spark, rule, n=2600, past=2000):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        known = [rng.choice(["a", "b", None]) if c != "appid" else f"app{rng.randrange(300)}" for c in KNOWN]
        known[KNOWN.index("cityname")] = f"c{rng.randrange(20)}"
        date = "2026-05-01 00:00:00" if i < past else rng.choice([None, "2026-05-08 00:00:00"])
        rows.append((f"s{i}", date, 3 if rule(known, rng) else 2, 1, *known))
    return spark.createDataFrame(rows, SCHEMA)


def losses(found):
    share = sum(r.clicked for r in found) / len(found)
    loss = -sum(math.log(r.chance if r.clicked else 1 - r.chance) for r in found) / len(found)
    return loss, -share * math.log(share) - (1 - share) * math.log(1 - share)


def test_a_telling_column_is_found(spark):
    tells = lambda known, rng: known[KNOWN.index("cityname")] in ("c1", "c2", "c3")
    found = click_chances(events(spark, tells), "2026-05-07").collect()
    assert len(found) == 600
    assert min(r.chance for r in found if r.clicked) > max(r.chance for r in found if not r.clicked)


def test_chance_events_lose_little(spark):
    found = click_chances(events(spark, lambda known, rng: rng.random() < 0.2), "2026-05-07").collect()
    loss, base = losses(found)
    assert loss < 1.05 * base and all(0 < r.chance < 1 for r in found)


@pytest.mark.parametrize("past", [0, 5])
def test_nothing_to_learn_from(spark, past):
    found = click_chances(events(spark, lambda known, rng: False, 20, past), "2026-05-07").collect()
    assert len(found) == 20 - past and len({r.chance for r in found}) == 1 and 0 < found[0].chance < 1
