"""Convert ARC web archives to WARC, and read WARC files back.

An ARC file begins with a block that names its version, which fixes the fields of
every record's header line; the last field declares the length of what follows.
Converted records get a WARC identifier, timestamp, type and payload digest made
from those. Records whose payload another record already holds become revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.joins import split_join
from adlens.session import scratch_path

# Fields of a record's header line by ARC version.
HEADER_FIELDS = {
    1: ["url", "ip", "date", "content_type", "length"],
    2: ["url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"],
}
RECORDS_PER_FILE = 5000
RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CONVERTED = (
    "record_id string, record_type string, target_uri string, ip string, date string, content_type string, "
    "head binary, payload binary, payload_bytes long, payload_digest string, error string"
)
WARC_RECORDS = "record_type string, record_id string, target_uri string, refers_to string, refers_to_uri string, date string, payload_digest string, payload_bytes long, payload binary"


# What ends every header line: an address, a date, a content type, any version 2 fields, and the length.
_HEADER = re.compile(rb"^\S[^\r\n]* [0-9A-Fa-f.:]+ [0-9]{4,14} \S+ (?:[^\r\n]* )?[0-9]+\r?$", re.MULTILINE)


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes] | str]:
    """(header fields, block) of each record of an ARC file, its version block first; gzip is unpacked.

    A header line or length that does not fit the version gives what is wrong with it, as a string,
    and reading goes on at the next line that looks like a header. A URL may hold spaces.
    """
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at, fields = 0, HEADER_FIELDS[1]
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        first = line.startswith("filedesc://")
        names = HEADER_FIELDS[1] if first and line.count(" ") == 4 else HEADER_FIELDS[2] if first else fields
        values = line.rsplit(" ", len(names) - 1)
        fits = len(values) == len(names) and values[-1].isascii() and values[-1].isdigit()
        block = content[end + 1 : end + 1 + int(values[-1])] if fits else b""
        version = block.split(b" ", 1)[0] if first else b"1"
        if not fits or len(block) < int(values[-1]) or version not in (b"1", b"2"):
            yield f"no record header at byte {at}" if not fits else f"record at byte {at} is cut short or of an unknown version"
            following = _HEADER.search(content, end + 1)
            at = following.start() if following else len(content)
            continue
        if first:
            fields = HEADER_FIELDS[int(version)]
        yield dict(zip(names, values)), block
        at = end + 1 + len(block)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _timestamp(date: str) -> str:
    """An ARC date (up to 14 digits, missing ones zero or the first day) as a WARC date."""
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _converted(content: bytes) -> Iterator[tuple]:
    for number, record in enumerate(arc_records(content)):
        if isinstance(record, str):
            yield (*[None] * 10, record)
            continue
        fields, block = record
        if fields["url"].startswith("filedesc://"):
            kind, head, payload, content_type = "warcinfo", b"", block, "application/warc-fields"
        elif block.startswith(b"HTTP/"):
            split = block.find(b"\r\n\r\n")
            split = len(block) if split < 0 else split + 4
            kind, head, payload, content_type = "response", block[:split], block[split:], "application/http; msgtype=response"
        else:
            kind, head, payload, content_type = "resource", b"", block, fields["content_type"]
        digest = payload_digest(payload)
        name = "\n".join([fields["url"], fields["date"], str(number), digest])
        yield (
            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", kind, fields["url"], fields["ip"],
            _timestamp(fields["date"]), content_type, head, payload, len(payload), digest, None,
        )


def _rows_as_batches(rows: Iterator[tuple], schema: str, max_rows: int = 500) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(f.split() for f in schema.split(", ")))
    types = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[k] for k in kinds]
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(names))

    for row in rows:
        held.append(row)
        if len(held) == max_rows:
            yield batch()
            held = []
    yield batch()


def convert_arc(archives: DataFrame) -> DataFrame:
    """``CONVERTED`` rows of the ARC files in ``content`` (binary; null or empty: none), as read by ``binaryFile``.

    Where a header is malformed or a record cut short, a row holds only the error, and the
    file's next record follows.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (r for b in batches for content in b.column("content") for r in _converted(content.as_py() or b""))
        return _rows_as_batches(found, CONVERTED)

    return archives.select("content").mapInArrow(convert, CONVERTED)


def mark_revisits(records: DataFrame, newest: Column, min_bytes: int = 0) -> DataFrame:
    """``records`` with refers_to and refers_to_uri: the record that holds the same payload of ``min_bytes`` or more.

    Among responses with equal payloads that with the largest ``newest`` stays a
    response (ties: the largest record id); the others become revisits of it.
    """
    rows = records.withColumn("_rank", F.struct(newest.alias("newest"), "record_id", "target_uri"))
    can_repeat = (F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes)
    kept = rows.where(can_repeat).groupBy(F.col("payload_digest").alias("_digest")).agg(F.max("_rank").alias("_kept"))
    repeats = can_repeat & (F.col("_rank") != F.col("_kept"))
    return split_join(rows, kept, "payload_digest", "_digest", "left").select(
        *[c for c in records.columns if c != "record_type"],
        F.when(repeats, F.lit("revisit")).otherwise(F.col("record_type")).alias("record_type"),
        F.when(repeats, F.col("_kept.record_id")).alias("refers_to"),
        F.when(repeats, F.col("_kept.target_uri")).alias("refers_to_uri"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write marked records as gzip-compressed WARC 1.1 files to the new folder ``path``; error rows are left out."""

    def line(name: str, value) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", "record_type"),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("target_uri"))),
        line("WARC-Date", "date"),
        line("WARC-IP-Address", "ip"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", "refers_to_uri"),
        line("WARC-Profile", F.when(revisit, F.lit(_REVISIT_PROFILE))),
        # An extension field, so that a revisit still tells how large the page was.
        line("X-Payload-Length", "payload_bytes"),
        line("Content-Type", "content_type"),
        line("Content-Length", F.length("block")),
        F.lit("\r\n"),
    )
    whole = F.concat(header.cast("binary"), F.col("block")).cast("string")
    # The text writer ends each value with the separator, which is how WARC ends a record.
    records.where(F.col("error").isNull()).withColumn("block", block).select(whole.alias("value")).write.options(
        lineSep=RECORD_END.decode(), compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record of an uncompressed WARC stream, one at a time."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))
        stream.read(len(RECORD_END))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``WARC_RECORDS`` of the gzip-compressed WARC files under ``path``; revisits have no payload."""

    def rows(content: bytes) -> Iterator[tuple]:
        for fields, block in warc_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
            kind = fields["warc-type"]
            payload = block
            if kind in ("response", "revisit"):
                payload = block.partition(b"\r\n\r\n")[2]
            strip = lambda name: fields[name].strip("<>") if name in fields else None
            yield (
                kind, strip("warc-record-id"), fields.get("warc-target-uri"), strip("warc-refers-to"),
                fields.get("warc-refers-to-target-uri"), fields.get("warc-date"),
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                int(fields.get("x-payload-length", len(payload))), None if kind == "revisit" else payload,
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (r for b in batches for content in b.column("content") for r in rows(content.as_py()))
        return _rows_as_batches(found, WARC_RECORDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, WARC_RECORDS)


def arc_to_warc(archives: DataFrame, newest: Column, min_bytes: int = 0) -> str:
    """Convert ARC files to a new folder of WARC files with repeated payloads as revisits; returns the folder.

    What could not be read is listed by ``unreadable_records``.
    """
    spark, folder = archives.sparkSession, scratch_path(archives.sparkSession, "warc")
    converted = f"{folder}-converted"
    convert_arc(archives).write.parquet(converted, compression="zstd")
    write_warc(mark_revisits(spark.read.schema(CONVERTED).parquet(converted), newest, min_bytes), folder)
    return folder


def unreadable_records(spark: SparkSession, folder: str) -> DataFrame:
    """(error): what was wrong with each stretch of the ARC files that ``arc_to_warc`` left out of ``folder``."""
    return spark.read.schema(CONVERTED).parquet(f"{folder}-converted").where(F.col("error").isNotNull()).select("error")
