import hashlib
import random

import numpy as np
import pytest

from adlens.llm.periodic_runs import branching_squares, find_periodic_runs, periodic_runs, run_digests


def brute_runs(codes, min_words, min_repeats):
    """Every maximal periodic stretch, by trying all periods and keeping the smallest."""
    found = {}
    for q in range(1, len(codes) // min_repeats + 1):
        start = 0
        for i in range(q, len(codes) + 1):
            if i == len(codes) or codes[i] != codes[i - q]:
                if i - start >= max(min_words, min_repeats * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (4, 2), (6, 3), (1, 2), (9, 4)])
def test_runs_equal_brute_force(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(400):
        codes = []
        while len(codes) < rng.choice([5, 40, 150]):
            unit = [rng.randrange(3) for _ in range(rng.randint(1, 12))]
            codes += unit * rng.randint(1, 8)
        assert periodic_runs(np.array(codes), min_words, min_repeats) == brute_runs(codes, min_words, min_repeats)


def test_branching_squares_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        codes = [rng.randrange(2) for _ in range(rng.randint(1, 40))]
        expected = {
            (i, q)
            for q in range(1, len(codes) // 2 + 1)
            for i in range(len(codes) - 2 * q + 1)
            if codes[i : i + q] == codes[i + q : i + 2 * q]
            and (i + 2 * q == len(codes) or codes[i + 2 * q] != codes[i + q])
        }
        starts, periods = branching_squares(np.array(codes))
        assert sorted(zip(starts.tolist(), periods.tolist())) == sorted(expected)


def test_long_stretch_of_one_word():
    assert periodic_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_odd_rows(spark):
    unit = " a\tB  c\n"
    rows = [(1, None, 5), (2, "", 5), (3, " \n ", 5), (4, unit * 9, 5), (4, unit * 9, 5), (None, "x " * 23, 5), (6, "é x " * 12, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.n_words, r.collapsed): [tuple(x) for x in r.runs] for r in find_periodic_runs(docs).collect()}
    assert found == {
        (1, 0, ""): [], (2, 0, ""): [], (3, 0, ""): [],
        (4, 27, "a B c"): [(0, 27, 3)], (None, 23, " ".join("x" * 23)): [], (6, 24, "é x"): [(0, 24, 2)],
    }
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_digests_take_the_run_repeated_most_often(spark):
    words = "a b c d e f g h ".split() * 3 + ["x"] + "i j k l m n o p".split() * 3 + ["y"] + ["z"] * 24
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "none")], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(find_periodic_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1])[1:6] == (3, 50, 24, 1, 24_000)
    assert rows[1].runs_sha256 == sha("0,24,8\n25,24,8\n50,24,1\n")
    assert rows[1].collapsed_sha256 == sha("a b c d e f g h x i j k l m n o p y z")
    assert tuple(rows[2])[1:] == (0, None, None, None, None, sha(""), sha("none"))
