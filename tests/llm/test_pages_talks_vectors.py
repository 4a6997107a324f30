"""Archives, chat format and vector search; all pages and chat turns are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from ballotscope.llm import chat, vector_search, warc


def test_archives_are_a_round_trip(spark, scratch_dir):
    payloads = {
        1: b"same", 2: b"same", 3: b"", 4: None, 5: b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9,
        6: bytes(range(256)) * 50, 7: b"WARC/1.1\r\n" * 700, 8: b"0\r\n\r\n",
    }
    pages = spark.createDataFrame([(k, None if k == 3 else "http://a/é\r\nX: 1", v) for k, v in payloads.items()], "page_id long, url string, payload binary")
    warc.write_archives(pages.repartition(2), f"{scratch_dir}/a", segment=1000)
    read = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()}
    assert read.keys() == payloads.keys()
    assert (read[1].record_type, read[1].refers_to, read[1].http_length) == ("revisit", 2, 4)
    assert (read[3].record_type, read[3].refers_to) == ("revisit", 4)
    for k in (2, 4, 5, 6, 7, 8):
        assert bytes(read[k].payload) == (payloads[k] or b"")
    digest = pages.where("page_id = 6").select(warc.sha1_base32(F.col("payload"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(payloads[6]).digest()).decode()


def test_pages_that_end_like_a_record_starts(spark, scratch_dir):
    sign = b"\r\n\r\nWARC/1.1"
    payloads = {1: b"page" + sign, 2: b"x" * (warc.CHUNK_BYTES - len(sign)) + sign + b"rest", 3: sign * 200}
    pages = spark.createDataFrame([(k, "http://a/", v) for k, v in payloads.items()], "page_id long, url string, payload binary")
    warc.write_archives(pages, f"{scratch_dir}/a", segment=1000)
    assert sorted((r.page_id, bytes(r.payload)) for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()) == [*payloads.items()]


def test_pages_without_an_id(spark, scratch_dir):
    pages = spark.createDataFrame([(None, None, b"a"), (3, None, b"b"), (None, None, b"b")], "page_id long, url string, payload binary")
    warc.write_archives(pages, f"{scratch_dir}/a")
    read = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in read) == [(0, b"a"), (0, b"b"), (3, b"b")]


def test_incomplete_segments_give_no_payload(spark, scratch_dir):
    records = warc.page_records(1, "http://a/", b"x" * 5000, "D", None, 1000)
    rows = spark.createDataFrame([(r.decode(),) for r in records[:2] + records[3:]], "value string")
    rows.write.option("lineSep", warc.END).text(f"{scratch_dir}/a")
    assert [r.payload for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()] == [None]


def test_conversations_read_back(spark):
    odd = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s>", None, "", "ends with <", "/s>[/INST", "\\", "a\nb"]
    rows = [(k % 3, k, role, text) for k, (role, text) in enumerate((r, t) for t in odd for r in ("user", "assistant", "[INST]"))]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.read_conversations(chat.format_conversations(talks)).collect():
        own = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256("".join(b for a, b in own if a == "assistant").encode()).hexdigest()
    assert chat.format_conversations(talks.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((400, 24))
    rows[50:90] = rows[50]  # one common vector
    bad = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + bad, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 20):
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(400), -np.round(scores, 12)))[:5]
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len({*best} & {*own.vec_id})
    assert hits >= 95
    assert got[got.query_id == 60].sort_values("rank").vec_id.tolist() == [50, 51, 52, 53, 54]
    assert vector_search.nearest_vectors(table.where("vec_id >= 1000"), F.lit(True)).count() == 0


def test_neighbours_with_more_lists_than_probes(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((4000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    scores = unit[::20] @ unit.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -2
    best = np.argsort(-scores, axis=1)[:, :5]
    hits = sum(len({*own} & {*got[got.query_id == 20 * q].vec_id}) for q, own in enumerate(best))
    assert hits >= 0.9 * best.size


def test_queries_of_a_list_are_dealt_over_parts(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    index = spark.range(300).selectExpr("id vec_id", "array(1d) embedding", "0 list", "id % 2 = 0 asks")
    probes = F.array(F.struct(F.lit(0).alias("list"), F.lit(0).alias("block")))
    stored, asked = vector_search.search_groups(index, F.lit(0), probes)
    keys = ["list", "block", "part"]
    assert max(r["count"] for r in asked.groupBy(keys).count().collect()) <= 40
    met = stored.select(*keys, F.col("vec_id").alias("v")).join(asked.select(*keys, F.col("vec_id").alias("q")), keys)
    assert met.count() == met.select("v", "q").distinct().count() == 300 * 150
