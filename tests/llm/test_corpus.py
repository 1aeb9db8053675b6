"""Text-corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import gzip
import random
import re
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import archives, decontamination, fingerprints, language, language_model, near_duplicates, packing, repeated_passages, tokens, toxicity
from adlens.llm.text import hashed_words
from adlens.llm.tokens import TextEncoder, default_tokenizer, encoder
from adlens.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, n_removed int"
_WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 5)) for i in range(400)]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    shared = _text(900, 25)
    near = _text(7, 120).split(" ")
    edited = " ".join([*near[:60], "changed", *near[61:]])
    long = "The " * 4000
    return [
        (1, _text(1, 80), "en", 1), (2, _text(2, 40) + " " + shared, "en", None), (3, shared + " " + _text(3, 50), None, 1),
        (4, " ".join(near), "en", 1), (5, edited, "en", 1), (6, " ".join(near), "en", 1), (6, " ".join(near), "en", 1),
        (7, None, "en", 1), (8, "", None, 1), (9, "é è ê", "fr", 1), (10, " \t\n", "fr", 1), (11, long, "en", 1), (12, long + "End", "en", 1),
        (None, shared, "en", 1), (13, "a b c d e", "en", 1), (14, "12 34!", "en", 1), (1, "other text of the same id", "en", 1),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@cache
def _tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def _ids(text):
    plain = _tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*plain, 0], "<u4").tobytes()


def _key(row):
    return tuple((x is not None, x) for x in row)


def test_packed_pieces_join_to_each_text(docs, texts, none):
    pieces = packing.pack(docs, sequence_tokens=64).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        total = sum(p.length for p in own)
        assert total <= 64 and total & (total - 1) == 0
    assert sum(p.length for p in pieces) == sum(len(_ids(t[1])) // 4 for t in texts)
    one = sorted((p for p in pieces if p.doc_id == 11), key=lambda p: p.start)
    assert b"".join(bytes(p.ids) for p in one) == _ids(texts[11][1])
    assert packing.pack(none).count() == 0


def test_curve_neighbours_are_grid_neighbours():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    path = grid[np.argsort(packing.hilbert_key(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _linked(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for _, t, *_ in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = [min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group]
    return sorted(_key((t[0], len(s), low)) for t, s, low in zip(texts, sets, lowest))


def test_near_duplicates_match_brute_force(docs, texts, none):
    found = near_duplicates.near_duplicates(docs, 4).collect()
    assert sorted(_key((r.doc_id, r.n_shingles, r.component_id)) for r in found) == _linked(texts, 4)
    kept = near_duplicates.without_near_duplicates(docs, 4)
    assert kept.columns == docs.columns and kept.where("doc_id in (4, 5, 6)").count() == 1
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("larger", [39, 40])
def test_small_set_within_a_larger_one_meets_it(spark, larger):
    every = np.arange(1, larger + 1, dtype=np.uint64)
    rows = [(1, 32, every[-32:].tobytes()), (2, larger, every.tobytes())]
    sets = spark.createDataFrame([(i, n, bytearray(s)) for i, n, s in rows], "set_id long, n long, sketch binary")
    groups = spark.createDataFrame([], "member long, group_id long")
    pairs = near_duplicates._pairs_between_groups(near_duplicates._rarest_values(sets, groups))
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]


def test_edited_copies_of_one_text_do_not_all_meet(spark, none, monkeypatch):
    # Made-up edits: most copies resemble neither the original nor each other enough, each tenth one the copy before it.
    original, rows = _text(70, 120).split(" "), []
    for i in range(300):
        words, rng = list(original), random.Random(i)
        for at in rng.sample(range(120), 2 if i % 3 == 0 else 8):
            words[at] = f"edit{i}x{at}"
        if i % 10 == 9:
            words = [*rows[-1][1].split(" ")[:-1], f"end{i}"]
        rows.append((i, " ".join(words), "en", i))
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, folder):
        compared.append(pairs.count())
        return confirmed(pairs, folder)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, none.schema), 4).collect()
    assert sorted(_key((r.doc_id, r.n_shingles, r.component_id)) for r in found) == _linked(rows, 4)
    assert sum(compared) < 10 * len(rows)


def test_strings_spread_evenly_over_shards(spark):
    rows = spark.createDataFrame([(i, _text(i, 2000)) for i in range(20)], "doc_id long, text string")
    sent = repeated_passages._send_stretches(repeated_passages._keyed(rows), 64)
    sizes = [r.n for r in sent.groupBy("shard").agg(F.sum(F.length("pieces")).alias("n")).collect()]
    assert len(sizes) == 64 and max(sizes) < 3 * sum(sizes) / 64


def test_repeated_passages_match_brute_force(docs, texts, none):
    first = {}
    rows = [(t[0], (t[1] or "").encode()) for t in texts]
    for i, t in rows:
        for s in range(len(t) - 49) if i is not None else ():
            first[t[s : s + 50]] = min(i, first.get(t[s : s + 50], i))
    wanted = []
    for i, t in rows:
        gone = bytearray(len(t))
        for s in range(len(t) - 49) if i is not None else ():
            if first[t[s : s + 50]] < i:
                gone[s : s + 50] = b"\1" * 50
        wanted.append((i, len(t), sum(gone), bytes(c for c, g in zip(t, gone) if not g)))
    found = repeated_passages.remove_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "text").collect()
    assert sorted(_key((*r[:3], bytes(r[3]))) for r in found) == sorted(map(_key, wanted))
    assert repeated_passages.remove_repeats(none).count() == 0


def test_language_model_counts_and_sums_to_one(spark, none):
    model = language_model.train(spark.createDataFrame([("a b a b c a b d",), ("b a c c a b",), (None,)], "text string"))
    assert model.sums["tokens"] == 17 and model.sums["words"] == 5
    known = [language_model.token_stream(np.frombuffer(w, np.uint8), np.array([0, 1]))[1][0] for w in (b"a", b"b", b"c", b"d", b"x")]
    every = np.array([*known, language_model.END], np.uint64)
    for history in (language_model.START, *known):
        scores, _ = model.token_scores(np.full(len(every), history, np.uint64), every)
        assert (10**scores).sum() == pytest.approx(1)
    empty = language_model.train(none)
    assert language_model.score(none, empty).count() == 0
    assert language_model.score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), empty).first().n_known == 0


def test_word_pairs_seen_once_count(spark):
    model = language_model.train(spark.createDataFrame([("a b",), ("c d",)], "text string"))
    a, b, d = (language_model.token_stream(np.frombuffer(w, np.uint8), np.array([0, 1]))[1][0] for w in (b"a", b"b", b"d"))
    (followed, other), _ = model.token_scores(np.array([a, a]), np.array([b, d]))
    assert followed > other + 0.3


def test_language_of_held_out_texts(spark, docs, none):
    german, french = "der die und nicht werden schon", "le la des avec être très déjà"
    mixed = lambda words, seed: " ".join(random.Random(seed).choices(words.split(), k=30))
    rows = [(i, mixed(w, i), lang) for lang, w in (("de", german), ("fr", french)) for i in range(30)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, mixed(german, 99), 3.5), (2, mixed(french, 98), 1.0), (3, "12 !?", 1.0), (4, None, 1.0)], "doc_id long, text string, score double")
    assert {r.doc_id: r.lang_pred for r in language.identify(new, profiles).collect()} == {1: "de", 2: "fr", 3: "und", 4: "und"}
    assert {r.lang_pred for r in language.identify(docs, language.learn_profiles(none)).collect()} == {"und"}


def test_toxic_texts_score_higher(spark, none):
    rows = [(i, _text(i + 50, 60) + (" vile fool" if i % 2 else ""), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id < 150").select("doc_id", "text"), table.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(table.where("doc_id >= 150"), model).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if not i % 2)
    untaught = toxicity.learn(none, none.select("doc_id", F.lit(1).alias("toxic")))
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, "word")], "doc_id long, text string"), untaught)
    assert all(0 <= r.score <= 1 for r in odd.collect())


def test_reworded_benchmark_passages_are_found(spark, none):
    items = [(i, _text(5000 + i, 40)) for i in range(6)]
    words = items[0][1].split(" ")
    reworded = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words))
    held = [(i, _text(i, 200), None) for i in range(30)] + [(100, f"{_text(70, 90)} {items[1][1]} {_text(71, 50)}", None), (101, f"{_text(72, 60)} {reworded} {_text(73, 60)}", None), (102, None, None)]
    table = spark.createDataFrame(held, "doc_id long, text string, item_id string").drop("item_id")
    benchmark = spark.createDataFrame([*items, (7, None), (8, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contamination(table, benchmark).collect()} == {(100, 1), (101, 0)}
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.without_contaminated(table, benchmark.limit(0)).count() == len(held)


@pytest.mark.parametrize("before", range(40, 44))
def test_passage_of_everyday_words_is_found_among_rare_ones(before):
    hashed = lambda text: hashed_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    passage = " ".join(_WORDS[20:36])
    words, _ = hashed(passage)
    weights = np.full(decontamination.TERM_BUCKETS, 190.0)
    weights[decontamination._buckets(words)] = 20.0
    terms = np.unique(words)
    directions = np.full((len(terms), 1), len(terms) ** -0.5, np.float32)
    index = decontamination.PassageIndex.build([(5, words)], weights, terms, directions)
    rare = [f"rare{i}" for i in range(100)]
    assert index.scan(*hashed(" ".join([*rare[:before], passage, *rare[before:]]))) == {(0, 0): 1.0}
    assert index.scan(*hashed(" ".join(rare))) == {}


def test_fingerprints_stay_close_under_edits(spark):
    a, b = _text(1, 300), _text(4, 300)
    rows = spark.createDataFrame([("edit", a, a[:1000] + b[:300]), ("same", a, a), ("none", None, ""), ("short", "ab", "ab")], "k string, text string, other string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(rows, "text", "x"), "other", "y")
    found = {r.k: r.l for r in both.select("k", fingerprints.likeness("x", "y").alias("l")).collect()}
    assert found["same"] == found["none"] == found["short"] == 1 and 0.3 < found["edit"] < 1


def _arc(version, pages):
    extra = " 200 - - 0 x.arc" if version == 2 else ""
    head = f"{version} 0 Example\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20260501 text/plain{extra} {len(head)}\n".encode() + head
    for url, html in pages:
        block = b"HTTP/1.1 200 OK\r\n\r\n" + html
        out += f"\n{url} 192.0.2.1 20260501120000 text/html{extra} {len(block)}\n".encode() + block
    return out


def test_archives_convert_and_read_back(spark):
    page = b"WARC/1.1\r\n\r\n<p>\xff</p>\n\n"
    files = [(_arc(1, [("http://a/1", page), ("http://a/2", b"")]),), (_arc(2, [("http://a/3", page)]),), (_arc(1, [("http://a/4", b"x")])[:-1],), (None,)]
    folder = archives.arc_to_warc(spark.createDataFrame(files, "content binary"), F.col("target_uri"))
    found = {r.target_uri: r for r in archives.read_warc(spark, folder).where("record_type != 'warcinfo'").collect()}
    assert {u: (r.record_type, r.refers_to_uri, r.payload_bytes) for u, r in found.items()} == {
        "http://a/1": ("revisit", "http://a/3", len(page)), "http://a/2": ("response", None, 0), "http://a/3": ("response", None, len(page)),
    }
    assert bytes(found["http://a/3"].payload) == page and found["http://a/3"].date == "2026-05-01T12:00:00Z"
    assert found["http://a/1"].payload_digest == archives.payload_digest(page)


def test_one_insult_among_many_rare_words_decides():
    # Invented words: 9 is said in many toxic texts only, 1 to 4 in one text each, 5 in all.
    words = np.array([9, 1, 2, 3, 4, 5], np.uint64)
    model = toxicity.fit_ratios(words, np.array([40, 1, 1, 0, 0, 50]), np.array([0, 0, 0, 1, 1, 60]))
    insult, once, _, other, _, common, unknown = model.ratios(np.array([9, 1, 2, 3, 4, 5, 77], np.uint64))
    assert insult > 3 * max(once, abs(common)) and once > 0 > other and unknown == 0


def test_runs_are_encoded_like_whole_texts():
    texts = ["a <|endoftext|>b  <|endoftext|>\n c", "<|endoftext|>", " \n<|endoftext|>  x", "no\tspecial  one\n\n"]
    assert encoder(default_tokenizer()).encode(texts) == [_ids(t) for t in texts]


def test_words_are_encoded_once_whatever_signs_follow_them():
    # Made-up words; each is looked up apart from the signs and digits behind it.
    found = TextEncoder(default_tokenizer())
    texts = ["zorble, zorble. it's zorble3 don't-zorble", None, "l'été zorble\u00a0zorble", "", " zorble--\n zorble"]
    assert found.encode(texts) == [_ids(t or "") for t in texts]
    assert {r for r in found._memo if "zorble" in r and "\u00a0" not in r} == {"zorble", " zorble", "\n zorble", "-zorble"}


def test_frequent_runs_outlive_a_full_memo(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_ENTRIES", 3)
    found = TextEncoder(default_tokenizer())
    encoded = []
    whole = found._encode_whole
    monkeypatch.setattr(found, "_encode_whole", lambda runs: encoded.extend(runs) or whole(runs))
    for text in ("often a b c", "often d e f", "often g h i", "often"):
        assert found.encode([text]) == [_ids(text)]
    assert encoded.count("often") == 1


def test_a_bad_archive_header_loses_only_its_record(spark):
    good = _arc(1, [("http://a/1 with space", b"one"), ("http://a/2", b"two"), ("http://a/3", b"three")])
    packed = gzip.compress(_arc(2, [("http://a/4", b"four")]))
    broken = good.replace(next(x for x in good.split(b"\n") if x.startswith(b"http://a/2")), b"http://a/2 no header")
    folder = archives.arc_to_warc(spark.createDataFrame([(broken,), (packed,)], "content binary"), F.col("target_uri"))
    found = {r.target_uri: bytes(r.payload) for r in archives.read_warc(spark, folder).where("record_type != 'warcinfo'").collect()}
    assert found == {"http://a/1 with space": b"one", "http://a/3": b"three", "http://a/4": b"four"}
    assert [r.error[:16] for r in archives.unreadable_records(spark, folder).collect()] == ["no record header"]


def test_counts_beyond_32_bits_stay_whole():
    assert language_model._stored_counts(np.array([1, 5 << 32])).tolist() == [1, 5 << 32]
    assert language_model._stored_counts(np.array([1, 7])).dtype == np.uint32


def test_strings_that_one_document_has_are_not_compared():
    # Made-up texts: all share 16 bytes, but only the first and the last share 50.
    common, shared = b"sixteen bytes...", bytes(range(97, 121)) * 3
    texts = [b"A" * 40 + common + shared, b"B" * 60 + common + b"C" * 60, b"D" * 30 + common + shared]
    begins = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    counts = np.array([len(t) - 49 for t in texts])
    context, begin, strings = repeated_passages.maybe_shared(text, np.array([7, 8, 9]), begins, counts)
    assert context.tolist() == [0, 2]
    assert (begin - begins[context]).tolist() == [40, 30]
    assert strings.tolist() == [len(common + shared) - 49] * 2


def test_new_words_reach_the_tokenizer_together(monkeypatch):
    # Made-up words, all different; runs with white space at the end or none before them stand alone.
    found, given = TextEncoder(default_tokenizer()), []
    ids = found._ids
    monkeypatch.setattr(found, "_ids", lambda texts: given.extend(texts) or ids(texts))
    text = "first" + "".join(f" {a}orb{b}é" for a in "bcdfgklmnp" for b in "aeiouklmst") + "\n\nIt's  so \n"
    assert found.encode([text]) == [_ids(text)]
    assert len(given) < 10


def test_ids_that_cross_two_runs_are_not_used(monkeypatch):
    found = TextEncoder(default_tokenizer())
    # With widths that do not fit the text, no id can be given to a run.
    monkeypatch.setattr(found, "_widths", found._widths + 1)
    assert found.encode([" one two\n three"]) == [_ids(" one two\n three")]


def test_only_stretches_that_may_repeat_are_sent(spark):
    parts, shared = 4, _text(4000, 30)
    rows = [(i, _text(4001 + i, 300) + (f" {shared} " if i in (3, 17) else "")) for i in range(30)]
    keyed = repeated_passages._keyed(spark.createDataFrame(rows, "doc_id long, text string"))
    folder = scratch_path(spark, "pieces")
    repeated_passages._save_common_pieces(keyed, folder, parts)
    shards = parts * repeated_passages.SHARDS_PER_PARTITION
    sizes = [sum(len(r.pieces) // 4 for r in repeated_passages._send_stretches(keyed, shards, *f).collect()) for f in ([], [folder])]
    assert 0 < sizes[1] < sizes[0] / 10


def test_texts_that_share_short_pieces_alone_are_not_sent(spark):
    # Made-up texts: all hold the same 24 bytes, and no two share 50.
    rows = [(i, f"{_text(5000 + i, 40)}<the same short piece...>{_text(6000 + i, 40)}") for i in range(20)]
    keyed = repeated_passages._keyed(spark.createDataFrame(rows, "doc_id long, text string"))
    folder = scratch_path(spark, "pieces")
    repeated_passages._save_common_pieces(keyed, folder, 2)
    assert repeated_passages._send_stretches(keyed, 2 * repeated_passages.SHARDS_PER_PARTITION, folder).count() == 0
