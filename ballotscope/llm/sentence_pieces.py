"""Encode whole texts with a BPE model of sentence pieces, and decode them.

Merging pairs one by one needs a whole text in view. Instead every prefix of a
text gets the last token of its encoding, which is unique: an automaton lists
the pieces that end at a place, and the longest of them goes that fits behind
the last token of the prefix before it. Two tokens fit if merging their joined
text gives these two again. From the last token of the whole text the others
follow backwards. The work is linear in the text, however long it is.

Texts are first split where no piece of the model can cross. These chunks
repeat so much that a worker takes most of their ids from memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import read_table
from ballotscope.llm.tokenizers_files import tokenizer_path

#: How models spell a space.
SPACE = "▁"
#: Ways to split a text, the finest first; a model uses the first one that leaves all its pieces whole.
SPLITS = (rf"{SPACE}*[^\W\d_²]+|{SPACE}+(?:[^{SPACE}\w]|[\d_²])*|(?:[^{SPACE}\w]|[\d_²])+", rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", r"(?s:.+)")
#: Chunks, and pairs of pieces, that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000
RESULT = "struct<ids:binary,decoded:string>"


class Remembered(dict):
    """Results of ``find`` by argument, worked out when first asked for."""

    def __init__(self, find: Callable):
        self.find = find

    def __missing__(self, key):
        found = self[key] = self.find(key)
        return found


class PieceBpe:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as model_pb

        with open(path, "rb") as f:
            model = model_pb.ModelProto.FromString(f.read())
        kind = model_pb.ModelProto.SentencePiece
        rules = model.normalizer_spec
        plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        special = {kind.USER_DEFINED, kind.UNUSED} & {p.type for p in model.pieces}
        if model.trainer_spec.model_type != model_pb.TrainerSpec.BPE or not model.trainer_spec.byte_fallback or not plain or special:
            raise ValueError(f"not a plain BPE model with byte fallback: {path}")
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kind.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == kind.BYTE]
        self.begin, self.end = (i.to_bytes(4, "little") for i in (model.trainer_spec.bos_id, model.trainer_spec.eos_id))
        # Control pieces have no text; a byte is written as one of the lone surrogates, which no text holds.
        self.surfaces = [p.piece.replace(SPACE, " ") if p.type == kind.NORMAL else "" for p in model.pieces]
        for value, i in enumerate(self.bytes):
            self.surfaces[i] = chr(value) if value < 128 else chr(0xDC00 + value)
        self.split = next(s for s in map(re.compile, SPLITS) if all(map(s.fullmatch, self.scores)))
        self.endings = ahocorasick.Automaton()
        for piece in self.scores:
            self.endings.add_word(piece, piece)
        self.endings.make_automaton()
        self.fitting = Remembered(self.fits)
        self.known = Remembered(self.chunk_ids)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: always the pair with the best score, the first one of equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(pairs)
            if best == -float("inf"):
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether the second piece can follow the first, which is empty at the start of a text."""
        return self.merge("".join(pair)) == [piece for piece in pair if piece]

    def pieces(self, chunk: str) -> list[str]:
        """The pieces of a chunk: the last one of each prefix from left to right, then those of the whole backwards."""
        # A character that no piece holds stands for itself.
        last, done, fitting = ["", *chunk], -1, self.fitting
        for at, piece in self.endings.iter(chunk):  # by their ends, the longest first
            if at != done and fitting[last[at + 1 - len(piece)], piece]:
                last[at + 1], done = piece, at
        out, at = [], len(chunk)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids of a chunk as little-endian unsigned 32-bit integers; unknown characters give one for each byte."""
        ids: list[int] = []
        for piece in self.pieces(chunk):
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, begin and end included, as little-endian unsigned 32-bit integers."""
        for memory in (self.known, self.fitting):
            if len(memory) > REMEMBERED:
                memory.clear()
        chunks = self.split.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([self.begin, *map(self.known.__getitem__, chunks), self.end])

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` gives them, without the space set before every text."""
        text = "".join(map(self.surfaces.__getitem__, memoryview(ids).cast("I")))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode()
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def piece_bpe(path: str) -> PieceBpe:
    """The coder of a file, built once per worker."""
    return PieceBpe(path)


def coded(text: Column, path: str) -> Column:
    """The ``ids`` of each whole text, with begin and end, and the text ``decoded`` from them; null counts as empty."""

    @F.arrow_udf(RESULT)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = piece_bpe(path)
        for batch in batches:
            ids = [coder.encode(t.as_py() or "") for t in batch]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())], ["ids", "decoded"])

    return code(text)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text decoded from them.

    Null and empty texts have the begin and end ids alone; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", coded(F.col("text"), tokenizer_path("piece_bpe_32k.model")).alias("c")).select(
        "doc_id",
        (F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("c.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
