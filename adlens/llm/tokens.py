"""Token ids of whole texts from a public tokenizer file.

Byte-level vocabularies split a text into pieces before merging, and no piece
crosses from a character that is not white space to one that is, or from a letter
to a digit or a sign other than an apostrophe. A text can therefore be encoded run by
run: equal runs of a block are encoded once, and runs that were seen before come
from a memo. Texts with white space other than spaces and newlines, or with the
string of a special token, are encoded whole. Such a string is that token, as the
tokenizer file says.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adlens.llm.text import blocks

END_ID = 0
MEMO_ENTRIES = 500_000
RUNS_TOGETHER = 100

_OTHER_SPACE = re.compile(r"[^\S \n]")
_BYTES = np.arange(256)
_GAP = np.isin(_BYTES, [0x20, 0x0A])
_LETTER = np.isin(_BYTES & ~0x20, np.arange(ord("A"), ord("Z") + 1)) & (_BYTES < 128)
# After a letter, these begin a new piece in any byte-level vocabulary.
_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & (_BYTES != ord("'"))
# Control characters, and the first bytes of all white space beyond ASCII.
_MAY_BE_SPACE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3]) | (_BYTES < 0x20) & ~_GAP


def default_tokenizer() -> str:
    """The tokenizer file used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _slices(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of neighbouring slices of ids."""
    held, bounds = ids.tobytes(), [0, *(ends * 4).tolist()]
    return [held[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


class TextEncoder:
    """Encodes texts to arrays of little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        added = {i: t.content.encode() for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._special = list(added.values())
        # Bytes of text behind each id: a byte-level vocabulary writes each as one character.
        widths = {i: len(t) for t, i in self._tokenizer.get_vocab().items()} | {i: len(t) for i, t in added.items()}
        self._widths = np.zeros(max(widths, default=0) + 1, np.int64)
        self._widths[list(widths)] = list(widths.values())
        # Runs of late and those before them: when the memo is full, runs that were not used for long go.
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """(ids of all texts, how many each has)."""
        found = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), list(map(len, found))

    def _encode_together(self, runs: list[str]) -> list[bytes] | None:
        """Ids of each run, from texts of many runs; None if an id would belong to two of them."""
        ids, _ = self._ids(["".join(runs[i : i + RUNS_TOGETHER]) for i in range(0, len(runs), RUNS_TOGETHER)])
        ends = np.cumsum(self._widths[ids])
        run_ends = np.cumsum(pc.binary_length(pa.array(runs, pa.large_string())).to_numpy())
        last = np.searchsorted(ends, run_ends)
        if len(runs) and (last[-1] != len(ids) - 1 or (ends[last] != run_ends).any()):
            return None
        return _slices(ids, last + 1)

    def _encode_whole(self, runs: list[str]) -> list[bytes]:
        """Ids of each run, without a look at the memo."""
        # Between a sign and white space a new piece begins, so such runs may stand side by side.
        fit = [r[0] in " \n" and not r[-1].isspace() for r in runs]
        together = self._encode_together(list(compress(runs, fit)))
        if together is None:
            fit, together = [False] * len(runs), []
        ids, sizes = self._ids([r for r, f in zip(runs, fit) if not f])
        side_by_side, alone = iter(together), iter(_slices(ids, np.cumsum(sizes, dtype=np.int64)))
        return [next(side_by_side if f else alone) for f in fit]

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        """Ids of each of different runs."""
        if len(self._memo) > MEMO_ENTRIES:
            self._memo, self._older = {}, self._memo
        memo, older = self._memo, self._older
        found = list(map(memo.get, runs))
        new = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            ids = older.get(runs[i])
            if ids is None:
                new.append(i)
            else:
                found[i] = memo[runs[i]] = ids
        for i, ids in zip(new, self._encode_whole([runs[i] for i in new])):
            found[i] = ids
            if len(runs[i]) <= 40:
                memo[runs[i]] = ids
        return found

    def _indivisible(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Numbers of the texts that must be encoded whole."""
        text_of = lambda at: np.unique(np.searchsorted(offsets, at, "right") - 1)
        texts = [i for i in text_of(np.flatnonzero(_MAY_BE_SPACE[data])).tolist() if _OTHER_SPACE.search(str(data[offsets[i] : offsets[i + 1]], "utf-8"))]
        held = data.tobytes()
        special = [m.start() for s in self._special if s in held for m in re.finditer(re.escape(s), held)]
        return np.union1d(np.array(texts, np.int64), text_of(np.array(special, np.int64)))

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Ids of each text ``data[offsets[i]:offsets[i + 1]]``, in UTF-8, followed by the end id."""
        begins = np.zeros(len(data) + 1, bool)
        if len(data):
            gap = _GAP[data]
            begins[1:-1] = gap[1:] & ~gap[:-1] | _SIGN[data[1:]] & _LETTER[data[:-1]]
        for i in self._indivisible(data, offsets).tolist():
            begins[offsets[i] : offsets[i + 1]] = False
        begins[offsets] = True
        cuts = np.flatnonzero(begins)
        runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        found = self._encode_runs(runs.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        run = runs.indices.to_numpy()
        own = sizes[run]
        ends = np.concatenate([[0], np.cumsum(own)])
        out = ids[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[run] - ends[:-1], own)].tobytes()
        end = np.array([END_ID], "<u4").tobytes()
        bounds = (ends[np.searchsorted(cuts, offsets)] * 4).tolist()
        return [out[a:b] + end for a, b in zip(bounds[:-1], bounds[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text followed by the end id; a null text is empty."""
        rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
        return [ids for _, data, offsets in blocks([rows]) for ids in self.encode_block(data, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)
