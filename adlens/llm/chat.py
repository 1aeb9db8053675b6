"""Conversations with text, images, audio and documents, written as training text.

A turn's content is a list of typed parts. ``PartVisitor`` has one method per
type and turns each part into text: words stay, with control strings escaped,
and an attachment becomes a placeholder in its place. What was attached where,
and how many tokens the placeholder expands to, is kept beside the text, as is
the loss mask: the stretches that a model learns to write.

A turn reads ``<|turn|>role<|text|>content<|end|>`` and a line break. A backslash in
front of any control string's second character, and in front of every backslash,
keeps texts from holding one; removing it gives the text back.

Turns are sorted over all tasks and joined to segments, so that a conversation
of any length is spread over tasks: its segments follow one another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
SEGMENT_CHARS = 1 << 20
TURNS_TOGETHER = 256

# Control strings of this template and of common chat models: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_ESCAPED = r"(?=\\)|(?<=<)(?=\||/?s>|<SYS>>|</SYS>>)|(?<=\[)(?=/?INST\])"

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
_ATTACHMENT = "struct<kind:string,ref:string,at:long,tokens:long>"
SEGMENTS = (
    "conv_id long, segment long, n_turns long, text string, loss array<struct<start:long,length:long>>, "
    f"attachments array<{_ATTACHMENT}>"
)


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit(r"\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


class PartVisitor:
    """What each kind of content part becomes; a subclass may count tokens for another model.

    Each method takes a part and returns its text and, for an attachment, the number of tokens it expands to.
    """

    patch = 28
    audio_tokens_per_second = 25.0
    page_tokens = 1024

    def text(self, part: Column) -> tuple[Column, Column | None]:
        return escape(F.coalesce(part["text"], F.lit(""))), None

    def image(self, part: Column) -> tuple[Column, Column | None]:
        across, down = (F.ceil(F.coalesce(part[side], F.lit(0)) / self.patch) for side in ("width", "height"))
        return F.lit("<|image|>"), F.greatest(across * down, F.lit(1))

    def audio(self, part: Column) -> tuple[Column, Column | None]:
        tokens = F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.audio_tokens_per_second)
        return F.lit("<|audio|>"), F.greatest(tokens, F.lit(1))

    def document(self, part: Column) -> tuple[Column, Column | None]:
        return F.lit("<|document|>"), F.greatest(F.coalesce(part["pages"], F.lit(0)) * self.page_tokens, F.lit(1))

    def visit(self, part: Column) -> Column:
        """(kind, ref, text, tokens) of a part; ``tokens`` is null for text. Any other kind fails the job."""
        unknown = F.raise_error(F.concat(F.lit("unknown kind of content part: "), F.coalesce(part["kind"], F.lit("null"))))
        text, tokens = unknown.cast("string"), F.lit(None).cast("long")
        for kind, method in (("text", self.text), ("image", self.image), ("audio", self.audio), ("document", self.document)):
            own_text, own_tokens = method(part)
            text = F.when(part["kind"] == kind, own_text).otherwise(text)
            if own_tokens is not None:
                tokens = F.when(part["kind"] == kind, own_tokens.cast("long")).otherwise(tokens)
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), text.alias("text"), tokens.alias("tokens"))


def text_part(text: Column) -> Column:
    """A turn's content that is one text; null counts as empty."""
    fields = [F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text")]
    return F.array(F.struct(*fields, *[F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")]).cast(PART))


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Segments of formatted conversations from ``turns`` (conv_id, turn, role, parts).

    ``loss`` lists the stretches of ``text``, in code points, that turns of the
    roles ``learned`` say. An attachment's placeholder stands at ``at`` and expands to ``tokens``
    tokens. Turns come by number, null first, and equal ones by role and text. A null
    role is '', null or no parts are an empty text, repeated rows are repeated turns,
    and other columns are ignored. A conversation of up to ``TURNS_TOGETHER`` turns and
    ``SEGMENT_CHARS`` characters is one segment. A longer one is spread over tasks;
    its segments are numbered in its order, with gaps.
    """
    visitor = visitor or PartVisitor()
    shown = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visitor.visit).alias("parts"),
    ).select("*", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("content"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c for c in ("conv_id", "segment", "n_turns", "text", "loss", "attachments")]
        span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        item = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())])
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span), pa.list_(item)]
        number = TaskContext.get().partitionId() << 40
        conv_id: int | None = None
        texts: list[str] = []
        loss: list[dict] = []
        attached: list[dict] = []
        length = 0

        def segment() -> pa.RecordBatch:
            row = [conv_id, number, len(texts), "".join(texts), loss, attached]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for c, role, parts, content in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "attached", "content"))):
                if texts and (c != conv_id or length + len(content) > SEGMENT_CHARS):
                    yield segment()
                    number, texts, loss, attached, length = number + 1, [], [], [], 0
                conv_id = c
                head = TURN + role + TEXT
                at = length + len(head)
                if role in learned:
                    loss.append({"start": at, "length": len(content)})
                attached += [{**p, "at": at + p["at"]} for p in parts]
                texts.append(head + content + END)
                length = at + len(content) + len(END)
        if texts:
            yield segment()

    # Where an attachment stands in its turn is the length of the parts before it.
    placed = F.filter(
        F.transform(
            "parts",
            lambda p, i: F.struct(
                p["kind"].alias("kind"), p["ref"].alias("ref"),
                F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0).cast("long"), lambda n, q: n + F.length(q["text"])).alias("at"),
                p["tokens"].alias("tokens"),
            ),
        ),
        lambda p: p["tokens"].isNotNull(),
    )
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", F.xxhash64("content")]
    stretch = F.floor(F.col("turn") / TURNS_TOGETHER)
    rows = shown.select("conv_id", "turn", escape(F.col("role")).alias("role"), placed.alias("attached"), "content")
    ordered = rows.repartitionByRange(tasks, "conv_id", stretch).sortWithinPartitions(*order)
    return ordered.select("conv_id", "role", "attached", "content").mapInArrow(join, SEGMENTS)


def parse_segment(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a segment, unescaped; placeholders stay."""
    turns = text.split(END)[:-1]
    return [tuple(unescape(x) for x in turn[len(TURN) :].split(TEXT, 1)) for turn in turns]


def conversation_digests(segments: DataFrame) -> DataFrame:
    """One row per conversation of ``format_turns``: its turns, checksums of all turns
    and of all learned text, and the lengths of both in code points.

    The checksums go on from segment to segment, so no conversation is held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done: list[tuple] = []
        conv_id, begun = None, False
        all_turns, learned, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        row = lambda: (conv_id, n_turns, all_turns.hexdigest(), loss_chars, learned.hexdigest(), chars)
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for c, text, loss in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "text", "loss"))):
                if begun and c != conv_id:
                    done.append(row())
                    all_turns, learned, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                conv_id, begun = c, True
                for role, said in parse_segment(text):
                    all_turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in loss:
                    said = unescape(text[span["start"] : span["start"] + span["length"]])
                    learned.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
            if done:
                yield table(done)
                done = []
        if begun:
            yield table([row()])

    tasks = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = segments.select("conv_id", "segment", "text", "loss").repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
