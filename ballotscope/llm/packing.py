"""Pack tokenised documents into training sequences: concatenate and cut.

The token stream is the concatenation of all documents, each followed by an
end id. One pass tokenises every text, numbers the tokens within its partition
and stores the ids in the checkpoint folder. The partition totals, one row per
partition, are summed up to global offsets, and a second pass over the stored
ids cuts the stream at fixed windows; a document across a boundary gives one
record on each side. Nothing but the ids is written and nothing is shuffled.

Only the end of the stream does not fill a window. It is cut into sequences
whose lengths are powers of two, so no padding is left at all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotscope.llm.common import read_table
from ballotscope.llm.tokenizers_files import BYTE_SYMBOLS, load_json, special_ids, tokenizer_path
from ballotscope.sources.storage import snapshot

SEQUENCE_TOKENS = 2048
END_ID = 1
#: How byte-level BPE vocabularies of this family split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space are more than the faster library's splitting rule can take.
LONGEST_SPACE = 10_000
LONG_SPACE = re.compile(rf"\s{{{LONGEST_SPACE}}}")


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> Callable[[str], np.ndarray]:
    """text -> ids of a byte-level BPE file; special strings in a text get their special ids."""
    import tiktoken
    from tokenizers import Tokenizer

    spec = load_json(path)
    byte = {s: b for b, s in enumerate(BYTE_SYMBOLS)}
    special = special_ids(spec)
    ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    slower = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> np.ndarray:
        if len(text) > LONGEST_SPACE and LONG_SPACE.search(text):
            return np.array(slower().encode(text, add_special_tokens=False).ids, "u4")
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode


def token_stream(docs: DataFrame, path: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text) with their place in its partition's stream.

    A null text counts as empty; every row has at least the end id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = byte_level_encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.append(encoder(t.as_py() or ""), end_id).astype("<u4") for t in batch.column(1)]
            lengths = np.array([len(i) for i in ids], dtype="i8")
            places = place + np.cumsum(lengths) - lengths
            place += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ids), part, dtype="i4")),
                    pa.array(places),
                    pa.array(lengths),
                    pa.array([pack_ids(i) for i in ids], pa.binary()),
                ],
                names=["doc_id", "part", "place", "tokens", "ids"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, part int, place long, tokens long, ids binary")


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as bytes, two each where all fit, after a byte that gives the width."""
    width = 2 if ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(data: bytes) -> np.ndarray:
    """The ids written by :func:`pack_ids`."""
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def window_starts(total: int, length: int) -> np.ndarray:
    """Starts of the sequences behind the last full window, with the stream's end as the last entry."""
    rest, starts = total % length, [total - total % length]
    while rest:
        step = 1 << (rest.bit_length() - 1)
        starts.append(starts[-1] + step)
        rest -= step
    return np.array(starts)


def pack_documents(docs: DataFrame, path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents (doc_id, text) packed into sequences of at most ``length`` tokens.

    Per piece: doc_id, start (tokens of its document before it), ids
    (little-endian unsigned 32-bit), length, doc_tokens, sequence_id and its
    offset there. Rows that repeat an id are packed as documents of their own.
    An empty table gives no rows.
    """
    stream = snapshot(token_stream(docs, path, end_id))
    totals = stream.groupBy("part").agg(F.max(F.col("place") + F.col("tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    total = totals.agg(F.sum("total")).first()[0] or 0
    tail = window_starts(total, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for k, (first, data) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True)):
                ids = unpack_ids(data.as_py())
                end, at = first + len(ids), first
                while at < end:
                    if at < tail[0]:
                        sequence, begin = divmod(at, length)
                        begin, stop = at - begin, at - begin + length
                    else:
                        i = int(np.searchsorted(tail, at, "right")) - 1
                        sequence, begin, stop = int(tail[0]) // length + i, int(tail[i]), int(tail[i + 1])
                    stop = min(stop, end)
                    piece = ids[at - first : stop - first]
                    rows.append((k, at - first, stop - at, piece.tobytes(), len(ids), sequence, at - begin))
                    at = stop
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64()))]
                + [pa.array(c, kind) for c, kind in zip(columns[1:], kinds, strict=True)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    # One row per partition of the stream: as many as there were tasks.
    return (
        stream.join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("base") + F.col("place")).alias("first"), "ids")
        .mapInArrow(cut, f"doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
