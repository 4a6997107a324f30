"""Write web pages to WARC archives and read them back.

A payload is sent in HTTP chunks inside a response record. A long record is
segmented: its first part is followed by continuation records that name it,
carry a segment number and, in the last one, the total length. Pages whose
payload another record already holds become revisits of it.

Archives are written and read through Spark's text files with the record
separator as line separator, so they can lie in any store Spark reaches. They
are compressed, so one task reads each archive. No block holds the line that
starts a record: a chunk ends inside any such text of a payload.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import read_table
from ballotscope.sources.storage import checkpoint_dir, snapshot

NAME = b"WARC/1.1"
VERSION = NAME + b"\r\n"
END = "\r\n\r\n"
#: Longest block of one record; longer ones are segmented.
SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
#: Payloads of fewer bytes are stored again instead of being revisited.
MIN_REVISIT_BYTES = 0
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 SHA-1, as archives write digests: each 20 bits make four letters."""
    hex_digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hex_digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing, never with a record's first line in one piece.

    The line end does not count: the framing or the next record may add it.
    """
    cuts = {*range(0, len(payload), size), *(m.start() + 4 for m in re.finditer(re.escape(NAME), payload)), len(payload)}
    ends = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        parts.append(body[end + 2 : at])
        if body[at : at + 2] != b"\r\n":
            return None
        at += 2
    return None


def page_records(page: int, url: str, payload: bytes, digest: str, revisits: int | None, segment: int) -> list[bytes]:
    """The record of a page, or its segments in order, each without the closing blank lines."""
    address = re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    name = f"<urn:uuid:{uuid.uuid4()}>"
    head = f"Page-Id: {page}\r\nWARC-Target-URI: {address}\r\nContent-Type: application/http;msgtype=response\r\n"
    head += f"WARC-Payload-Digest: sha1:{digest}\r\n"
    if revisits is not None:
        block = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
        head += f"Refers-To-Page: {revisits}\r\n"
        head += "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    else:
        block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    pieces = [block[at : at + segment] for at in range(0, len(block), segment)]
    records = []
    for number, piece in enumerate(pieces, 1):
        kind = "continuation" if number > 1 else "response" if revisits is None else "revisit"
        fields = f"WARC-Type: {kind}\r\nWARC-Record-ID: {name if number == 1 else f'<urn:uuid:{uuid.uuid4()}>'}\r\n"
        fields += head if number == 1 else f"WARC-Segment-Origin-ID: {name}\r\n"
        if len(pieces) > 1:
            fields += f"WARC-Segment-Number: {number}\r\n"
        if 1 < number == len(pieces):
            fields += f"WARC-Segment-Total-Length: {len(block)}\r\n"
        records.append(VERSION + f"{fields}Content-Length: {len(piece)}\r\n\r\n".encode() + piece)
    return records


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, segment: int = SEGMENT_BYTES) -> None:
    """Archive ``pages`` (page_id, url, payload) in the new folder ``path``, one compressed file per task.

    Of equal payloads the one with the largest page_id is stored, the others
    revisit it. A null payload is empty, a null url too; a page without an id
    has none when read back.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")).withColumn("d", sha1_base32(F.col("payload")))
    stored = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("d").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    # Stored first, so that the join can split a payload that very many pages share.
    linked = rows.join(snapshot(stored.where("n > 1").select("d", "first")), "d", "left")
    revisits = F.when(F.col("first") != F.col("page_id"), F.col("first"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                records = page_records(row["page_id"], row["url"], row["payload"], row["d"], row["revisits"], segment)
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = linked.select("page_id", "url", "payload", "d", revisits.alias("revisits")).mapInArrow(archive, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``: page_id, record_type, refers_to, digest, http_length and payload.

    Segments are grouped by the record they continue, put in order and joined.
    The payload is null for revisits, and where segments are missing, the
    total length is wrong or the chunks are broken.
    """
    lines = spark.read.option("lineSep", END + VERSION.decode()).text(path)
    header = F.substring_index("value", END, 1)

    def of(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?:^|\n){name}: *([^\r\n]*)", 1), F.lit(""))

    start = F.octet_length("header") + len(END) + 1
    records = lines.withColumn("header", header).select(
        of("WARC-Type").alias("record_type"),
        F.coalesce(of("WARC-Segment-Origin-ID"), of("WARC-Record-ID")).alias("origin"),
        of("Page-Id").try_cast("long").alias("page_id"),
        of("Refers-To-Page").try_cast("long").alias("refers_to"),
        F.regexp_replace(of("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        of("WARC-Segment-Number").cast("int").alias("number"),
        of("WARC-Segment-Total-Length").cast("long").alias("total"),
        F.col("value").cast("binary").substr(start, of("Content-Length").cast("int")).alias("block"),
    )
    fields = ["record_type", "page_id", "refers_to", "digest"]
    parts = F.sort_array(F.collect_list(F.struct("number", "block")))
    segmented = (
        records.where("number is not null")
        .groupBy("origin")
        .agg(parts.alias("parts"), F.max("total").alias("total"), *[F.min_by(c, "number").alias(c) for c in fields])
        .withColumn("block", F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary"))
    )
    sound = (F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["number"] == F.size("parts"))
    whole = records.where("number is null").select(*fields, "block").unionByName(segmented.select(*fields, F.when(sound, F.col("block")).alias("block")))

    def decode(blocks: pa.Array) -> pa.Array:
        out = []
        for block in blocks.to_pylist():
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            is_chunked = re.search(rb"(?i)\ntransfer-encoding: *chunked", head)
            out.append(dechunked(body) if is_chunked else body if block is not None else None)
        return pa.array(out, pa.binary())

    length = F.regexp_extract(F.substring_index(F.col("block").cast("string"), END, 1), r"\nContent-Length: (\d+)", 1)
    revisit = F.col("record_type") == "revisit"
    return whole.select(
        *fields,
        F.when(revisit, length.cast("long")).alias("http_length"),
        F.when(~revisit, F.arrow_udf(decode, "binary")("block")).alias("payload"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and give each page's payload digest and record type."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    write_archives(pages, path)
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path).select(
        "page_id",
        F.when(revisit, F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
