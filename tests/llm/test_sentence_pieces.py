"""Ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ballotscope.llm import sentence_pieces
from ballotscope.llm.tokenizers_files import tokenizer_path

ODD = ["", " ", "   a", "▁ ▁x", "\0\0a", "²²..²", "it's 12½ ++ ?!", "日本語 𓀀", "éé", "\r\n\t  x", "a" * 5000, " " * 50_001, "<s>x</s>"]


@pytest.fixture(scope="module")
def coders():
    path = tokenizer_path("piece_bpe_32k.model")
    return sentence_pieces.PieceBpe(path), SentencePieceProcessor(model_file=path)


def compare(coders, text: str) -> None:
    ours, library = coders
    ids, want = ours.encode(text), library.encode(text, add_bos=True, add_eos=True)
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert ours.decode(ids) == library.decode(want)


@settings(max_examples=400, deadline=None)
@given(text=st.text() | st.text("▁ .1aeinrst²é", max_size=60))
def test_any_text_equals_the_library(coders, text):
    compare(coders, text)


@pytest.mark.parametrize("split", sentence_pieces.SPLITS)
def test_odd_texts_equal_the_library_however_they_are_split(coders, monkeypatch, split):
    monkeypatch.setattr(coders[0], "split", sentence_pieces.re.compile(split))
    coders[0].known.clear()
    for text in ODD:
        compare(coders, text)


def test_columns_of_odd_rows(spark, coders):
    texts = [None, *ODD, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", sentence_pieces.coded(F.col("text"), tokenizer_path("piece_bpe_32k.model")).alias("c")).select("doc_id", "c.*")
    for r in rows.collect():
        want = coders[1].encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert hashlib.sha256(r.ids).digest() == hashlib.sha256(np.array(want, "<u4").tobytes()).digest()
        assert r.decoded == coders[1].decode(want)
    assert rows.where("doc_id < 0").count() == 0


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as model_pb

    (tmp_path / "unigram.model").write_bytes(model_pb.ModelProto().SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        sentence_pieces.PieceBpe(str(tmp_path / "unigram.model"))
