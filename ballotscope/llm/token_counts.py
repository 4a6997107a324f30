"""Count the tokens of whole texts by merging many pre-tokens at once.

The distinct pre-tokens of a batch lie in one flat numpy array of symbols.
Each round looks up the rank of every adjacent pair, takes each sequence's
lowest-ranked pair and merges all its occurrences simultaneously, until no
sequence has a pair left. The symbols that survive are the tokens. Texts then
add up the counts of their pre-tokens, which repeat so much that most come
from earlier batches.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import read_table
from ballotscope.llm.tokenizers_files import BYTE_SYMBOLS, load_json, special_ids, tokenizer_path

CONTEXT_TOKENS = 2048
#: Pre-tokens whose counts a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000


class WordBpe:
    """Token counts under a BPE file with word ends, as its own library gives them."""

    def __init__(self, path: str):
        spec = load_json(path)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("|".join(map(regex.escape, special_ids(spec))))
        self.inner = np.array([vocab[s] for s in BYTE_SYMBOLS])
        self.last = np.array([vocab[s + end] for s in BYTE_SYMBOLS])
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in model["merges"]])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]])
        self.known: dict[str, int] = {}

    def merge_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty pre-token, all merged rank by rank together."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(d) for d in data], "i8")
        raw = np.frombuffer(b"".join(data), "u1")
        symbols, owner = self.inner[raw], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths, dtype="i8") - 1
        symbols[ends] = self.last[raw[ends]]
        counts, none = np.zeros(len(words), "i8"), len(self.ranks)
        while len(symbols):
            codes = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, codes), none - 1)
            rank = np.append(np.where((self.pairs[at] == codes) & (owner[:-1] == owner[1:]), self.ranks[at], none), none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == none
            counts[owner[starts[done]]] = sizes[done]
            best = np.repeat(lowest, sizes)
            hit = np.flatnonzero((rank == best) & (best < none))
            # In a run of overlapping pairs (aaa) every second one merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(hit) != 1))[: len(hit)]
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.repeat(~done, sizes)
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings inside a text are one token each."""
        split, out = [], []
        for text in texts:
            parts = self.special.split(text)
            words = []
            for part in parts:
                # Lower case goes letter by letter, so a capital sigma has one small form.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words += self.split.findall(plain)
            split.append((words, len(parts) - 1))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in set().union(*(w for w, _ in split)) if w not in self.known]
        self.known.update(zip(new, self.merge_counts(new).tolist(), strict=True))
        for words, special in split:
            out.append(sum(map(self.known.__getitem__, words)) + special)
        return out


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The counter of a file, built once per worker."""
    return WordBpe(path)


def with_token_counts(docs: DataFrame, path: str, name: str = "n_tokens", text: str = "text") -> DataFrame:
    """Add the tokens of each whole ``text`` as a column, in place of one of that name; a null text counts as empty.

    Counts equal the library's wherever Unicode has assigned all characters;
    the two take others to be of different kinds.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = word_bpe(path)
        for batch in batches:
            yield pa.array(counter.count([t or "" for t in batch.to_pylist()]), pa.int64())

    return docs.withColumn(name, count(F.col(text)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
