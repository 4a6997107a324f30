"""Token counts and packed sequences against the tokenizers' own library."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ballotscope.llm import packing, token_counts
from ballotscope.llm.tokenizers_files import tokenizer_path

ODD = ["", " \n\t ", "aaa aaaaaaa", "x<|endoftext|>y <|startoftext|>", "ΑΣ Σ İ é é", "it's 12½ ++ ?!", "ab" * 3000]


@pytest.fixture(scope="module")
def word_bpe():
    path = tokenizer_path("word_bpe_49k.json")
    return token_counts.WordBpe(path), Tokenizer.from_file(path)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(st.characters(exclude_categories=("Cs", "Cn"))), max_size=6))
def test_counts_equal_the_library(word_bpe, texts):
    ours, library = word_bpe
    texts = texts + ODD
    assert ours.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_packing_is_a_round_trip(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, None, "the end " * 40]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    pieces = packing.pack_documents(docs, path, length=64).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(p, "<u4") for p in own.ids]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert set(own.doc_tokens) == {len(ids)}
    filled = pieces.groupby("sequence_id").length.sum()
    assert all(n & (n - 1) == 0 and n <= 64 for n in filled)
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]]


def test_long_white_space_packs_like_in_the_library():
    path = tokenizer_path("byte_bpe_50k.json")
    library, encode = Tokenizer.from_file(path), packing.byte_level_encoder(path)
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x" + " \n" * 4_999 + "y", " " * 9_999 + "<|endoftext|>"):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table_packs_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).count() == 0
