import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlens.llm.alignment import (
    Fragment, align_tokens, byte_ranges, document_alignments, finished, joined, range_fragment, token_pair, with_pair_counts,
)

A_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    """Encodes a whole text at once and compares all token pairs."""
    a = Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=B_FILE)
    pair = token_pair(A_FILE, B_FILE)

    def align(text):
        none = ([], [], [], Counter())
        if not text:
            return none
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spans = []
        for found, table in zip(ids, (pair.a_bytes, pair.b_bytes)):
            if b"".join(table[i] for i in found) != (" " + text).encode():
                return none
            ends = np.cumsum([len(table[i]) for i in found]).tolist()
            spans.append(list(zip([0, *ends], ends, found)))
        groups, rest = [], [list(s) for s in spans]
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            taken = []
            for side in rest:
                n = sum(e <= end for _, e, _ in side)
                taken.append([i for _, _, i in side[:n]])
                del side[:n]
            groups.append("|".join(",".join(map(str, t)) for t in taken))
        links = Counter((x, y) for s, e, x in spans[0] for t, f, y in spans[1] if max(s, t) < min(e, f))
        return ids[0], ids[1], groups, links

    return align


PIECES = [
    "the", " ", "  ", "\n", "\n ", "\t", "naïve", "自然", "語言", "🙂", "<|endoftext|>", "</s>", "<s>", "'ll", "12345", ".", ", ",
    " ", "　", "\u0085", "\x1c", "\x00", "é", "ing", "Überraschung", " a", "x" * 30, "Ⅳ",
]


def odd_texts(n, seed, size=25):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(1, size))) for _ in range(n)] + ["▁", "a▁b", " ", "\n", "", "a  "]


def test_groups_and_links_equal_whole_encoding(spark, plain):
    texts = [None, *odd_texts(400, 1), "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in align_tokens(docs).collect():
        a, b, groups, links = plain(texts[r.doc_id])
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (len(a), len(b), len(groups), ";".join(groups)), repr(texts[r.doc_id])
        assert dict(zip(zip(r.link_a, r.link_b), r.link_n)) == links


def test_joining_is_associative(plain):
    pair, rng = token_pair(A_FILE, B_FILE), random.Random(5)
    for text in odd_texts(60, 2, 80):
        if not text:
            continue
        parts = [range_fragment(pair, *r) for r in byte_ranges(text, rng.randint(1, 30))]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at : at + 2] = [joined(pair, [parts[at], Fragment(), parts[at + 1]])]
        whole = finished(pair, parts[0])
        a, b, groups, links = plain(text)
        assert (whole.n_a, whole.n_b, whole.groups) == (len(a), len(b), ";".join(groups))
        assert dict(zip(zip(*(x.tolist() for x in whole.links[:2])), whole.links[2].tolist())) == links


def test_long_texts_are_cut_and_put_together(spark):
    texts = [(1, " ".join(odd_texts(300, 7)) * 9), (1, "short"), (2, "naïve text, " * 4000), (None, "語" * 5000), (2, "naïve text, " * 4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = lambda size: sorted(map(str, align_tokens(docs, range_bytes=size).collect()))
    assert rows(700) == rows(1 << 30)


def test_pair_counts(spark, plain):
    texts = odd_texts(150, 3, 8) * 2
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_links int")
    links = [plain(t)[3] for t in texts]
    n_docs = Counter(k for found in links for k in found)
    most = defaultdict(int)
    for (a, _), n in n_docs.items():
        most[a] = max(most[a], n)
    expected = {
        i: (sum(x.values()), sum(n for k, n in x.items() if n_docs[k] == most[k[0]]), sum(n * n_docs[k] for k, n in x.items()))
        for i, x in enumerate(links)
    }
    found = with_pair_counts(align_tokens(docs)).collect()
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in found} == expected
    assert with_pair_counts(align_tokens(docs.limit(0))).count() == 0


def test_documents(spark, data_root, plain):
    texts = dict(zip(*pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["doc_id", "text"]).to_pydict().values()))
    rows = document_alignments(spark, f"{data_root}/sf0.001").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        if len(texts[r.doc_id] or "") < 3000:
            _, _, groups, links = plain(texts[r.doc_id])
            assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            assert r.n_links == sum(links.values())
