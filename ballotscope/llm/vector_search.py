"""Nearest neighbours by cosine: inverted lists scanned dimension block by dimension block.

Every vector belongs to the list of its nearest centroid, and a query probes
the lists whose centroids are nearest to it. Inside a list the vectors are
rotated at random, so that any few of their dimensions estimate the whole
distance well. The scan adds up one block of dimensions after another and
drops, after each block, the candidates whose estimate is so far beyond the
query's k-th best distance that a hypothesis test rejects them. Those that
remain are scored exactly on their original values.

Long lists are split into blocks of bounded size, and a query visits each
block, so neither a crowded region nor a common vector fills one task. Many
queries are dealt over parts, each of which scans the blocks for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotscope.llm.common import read_table
from ballotscope.sources.storage import snapshot

NEIGHBOURS = 5
#: Centroids are fitted on at most so many vectors, drawn by a hash of their id.
TRAINING_VECTORS = 20_000
MAX_LISTS = 2_048
#: Share of the lists a query probes, and the least number of lists.
PROBE_SHARE = 0.55
MIN_PROBES = 24
BLOCK_ROWS = 2_048
DIMENSIONS_AT_ONCE = 16
#: Width of the test, in standard errors of a partial distance: larger drops fewer.
TEST_WIDTH = 2.1
SEED = 7


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit vectors by spherical k-means; empty lists keep their start."""
    rng = np.random.default_rng(SEED)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-30), centroids)
    return centroids


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))[0]


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component goes first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), dtype="f8").reshape(len(flat), -1)


def scan(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to ``query`` by squared distance, ties kept."""
    dimensions = rows.shape[1]
    alive, bound = np.arange(len(rows)), np.inf
    partial = np.zeros(len(rows))
    if len(rows) > 4 * k:
        # The candidates that lead after the first block give the bound to test against.
        head = ((rows[:, :DIMENSIONS_AT_ONCE] - query[:DIMENSIONS_AT_ONCE]) ** 2).sum(axis=1)
        leaders = np.argpartition(head, 2 * k)[: 2 * k]
        bound = np.partition(((rows[leaders] - query) ** 2).sum(axis=1), k - 1)[k - 1]
    for start in range(0, dimensions, DIMENSIONS_AT_ONCE):
        stop = min(start + DIMENSIONS_AT_ONCE, dimensions)
        partial += ((rows[alive, start:stop] - query[start:stop]) ** 2).sum(axis=1)
        slack = 1.0 if stop == dimensions else (1 + TEST_WIDTH / np.sqrt(stop)) ** 2
        keep = partial * (dimensions / stop) <= bound * slack + 1e-9
        alive, partial = alive[keep], partial[keep]
    if len(alive) > k:
        alive = alive[partial <= np.partition(partial, k - 1)[k - 1] + 1e-9]
    return alive


def search_groups(index: DataFrame, block: Column, probes: Column) -> tuple[DataFrame, DataFrame]:
    """Stored vectors and queries of ``index`` (vec_id, embedding, list, asks) by list, block and part.

    A part has about ``BLOCK_ROWS`` queries at most, and all stored vectors.
    """
    queries = index.where("asks")
    parts = queries.count() // BLOCK_ROWS + 1
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    stored = index.select("list", block.alias("block"), every.alias("part"), "vec_id", "embedding")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    asked = queries.select("vec_id", "embedding", part.alias("part"), F.explode(probes).alias("p"))
    return stored, asked.select("p.*", "part", "vec_id", "embedding")


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` (vec_id, embedding) that ``queries`` selects.

    Per neighbour: query_id, rank, vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id. A query is not its own
    neighbour. Null, zero and non-finite vectors take no part, nor do those of
    another length than most of the training sample; an empty table gives no rows.
    """
    schema = "query_id long, vec_id long, score double"
    doubles = F.col("embedding").cast("array<double>")
    whole = vectors.select(F.col("vec_id").cast("long"), doubles.alias("embedding"), queries.alias("asks")).where(usable(F.col("embedding")))
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(TRAINING_VECTORS).select("embedding").toPandas().embedding
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes, counts = np.unique([len(v) for v in sample], return_counts=True)
    dimensions = int(sizes[counts.argmax()])
    whole = whole.where(F.size("embedding") == dimensions)
    training = unit_rows(np.stack([v for v in sample if len(v) == dimensions]))
    lists = min(int(np.ceil(np.sqrt(whole.count()))), MAX_LISTS, len(training))
    centroids = fit_centroids(training, lists)

    @F.arrow_udf("int")
    def nearest_list(batch: pa.Array) -> pa.Array:
        return pa.array((unit_rows(as_matrix(batch)) @ centroids.T).argmax(axis=1).astype("i4"))

    index = snapshot(whole.withColumn("list", nearest_list("embedding")))
    filled = np.zeros(lists, "i8")
    for row in index.groupBy("list").count().collect():  # at most MAX_LISTS rows
        filled[row["list"]] = row["count"]
    blocks = np.maximum(-(-filled // BLOCK_ROWS), 1)
    probes = max(MIN_PROBES, int(np.ceil(PROBE_SHARE * lists)))

    @F.arrow_udf("array<struct<list:int,block:int>>")
    def probed(batch: pa.Array) -> pa.Array:
        order = np.argsort(-(unit_rows(as_matrix(batch)) @ centroids.T), axis=1, kind="stable")
        out = []
        for row in order:
            row = row[filled[row] > 0]
            enough = int(np.searchsorted(np.cumsum(filled[row]), 4 * k)) + 1
            out.append([{"list": int(n), "block": b} for n in row[: max(probes, enough)] for b in range(blocks[n])])
        return pa.array(out, pa.list_(pa.struct({"list": pa.int32(), "block": pa.int32()})))

    sizes_of = F.array(*[F.lit(int(b)) for b in blocks]) if blocks.max() > 1 else None
    block = F.lit(0) if sizes_of is None else F.pmod(F.xxhash64("vec_id"), F.get(sizes_of, F.col("list"))).cast("int")
    stored, asked = (side.groupBy("list", "block", "part") for side in search_groups(index, block, probed("embedding")))
    turn = rotation(dimensions)

    def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(asks):
            units, ids = unit_rows(as_matrix(rows["embedding"])), rows["vec_id"].to_numpy()
            rotated = units @ turn
            for query, unit in zip(asks["vec_id"].to_pylist(), unit_rows(as_matrix(asks["embedding"])), strict=True):
                near = scan(unit @ turn, rotated, k + 1)
                near = near[ids[near] != query]
                scores = (units[near] * unit).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.array([], t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    hits = stored.cogroup(asked).applyInArrow(search, schema)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, found among all."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
