"""Find toxic passages and score documents by them.

Words get log-odds of standing in a toxic document, learnt from labelled ones.
A word's estimate starts from the one of its prefix, that prefix's from the
next shorter one, and so on: a chain of Dirichlet priors that also gives
unseen forms of a known insult a high score. One linear scan over a text then
finds all its maximal-scoring segments. How high the best segment of a clean
text of n words gets by chance follows an extreme-value law, fitted on clean
documents; the passages beyond it are the significant ones, and their joint
surprise gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import UNSPACED, read_table
from ballotscope.sources.storage import snapshot

#: The model is fitted on at most so many labelled documents, drawn by a hash of their id.
TRAINING_DOCUMENTS = 12_000
PREFIXES = (2, 3, 4, 5, 6, 7)
LONGEST_WORD = 30
#: Documents' worth of evidence that a prefix lends to the forms below it.
PRIOR = 10.0
#: Subtracted from each word's log-odds, so that ordinary text scores below zero.
DRIFT = 1.5
#: Forms seen in fewer training documents keep the estimate of their prefix.
LEAST_DOCUMENTS = 3
#: A passage is significant when a clean text would hold its like with at most this chance.
SIGNIFICANCE = 0.05
TOXIC_SCORE = 0.7
#: Words whose scores a worker remembers; beyond it the memory starts anew.
REMEMBERED = 250_000

COUNTS = ("n", "toxic", "first_n", "first_toxic")
#: A word, or a letter of a script without spaces.
LETTERS = re.compile(rf"[{UNSPACED}]|[^\W\d_{UNSPACED}]+")
RESULT = "struct<score:double,passages:array<struct<start:int,stop:int,surprise:double>>>"


def forms(word: str) -> list[str]:
    """The prefixes of a word from short to long, then the word itself, marked as whole."""
    word = word[:LONGEST_WORD]
    return [word[:k] for k in PREFIXES if k < len(word)] + [word + "$"]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, stop, score) in one linear scan, left to right.

    Only runs of positive scores can begin or extend a segment. Each kept
    segment remembers the sum before it and after it, and which earlier one
    has a smaller sum before it, so the search never repeats a step.
    """
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []
    for i in positive.tolist():
        start, stop, low, high = i, i + 1, float(sums[i]), float(sums[i + 1])
        j = len(kept) - 1
        while True:
            while j >= 0 and kept[j][2] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= high:
                kept.append((start, stop, low, high, j))
                break
            start, _, low, _, link = kept[j]
            del kept[j:]
            j = link
    return [(a, b, high - low) for a, b, low, high, _ in kept]


@dataclass
class ToxicityModel:
    """Log-odds of word forms, the extreme-value law of clean texts and the score's curve."""

    log_odds: dict[str, float]
    location: tuple[float, float] = (0.0, 0.0)
    scale: float = 1.0
    curve: tuple[float, float] = (1.0, 0.0)
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        """Log-odds of the longest known form of a word, less the drift."""
        for form in reversed(forms(word)):
            if form in self.log_odds:
                return self.log_odds[form] - DRIFT
        return -DRIFT

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words of a text and its maximal segments, counted in words."""
        words = LETTERS.findall(text.lower())
        if len(self.words) > REMEMBERED:
            self.words.clear()
        known = self.words
        for w in set(words):
            if w not in known:
                known[w] = self.word_score(w)
        scores = np.fromiter(map(known.__getitem__, words), "f8", len(words))
        return len(words), maximal_segments(scores)

    def surprise(self, n: int, score: float) -> float:
        """Minus the log of the chance that the best segment of a clean text of ``n`` words scores so high."""
        at = (score - self.location[0] - self.location[1] * math.log(n + 1)) / self.scale
        return at if at > 30 else -math.log(max(-math.expm1(-math.exp(-max(at, -30))), 1e-300))

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Score of a text between 0 and 1, and its significant passages (first word, last word + 1, surprise).

        Without a significant passage the best segment alone gives the score.
        """
        n, found = self.segments(text)
        judged = [(a, b, self.surprise(n, s)) for a, b, s in found]
        passages = [p for p in judged if p[2] >= -math.log(SIGNIFICANCE)]
        evidence = joint_surprise([s for *_, s in passages or judged])
        return 1 / (1 + math.exp(-self.curve[0] * evidence - self.curve[1])), passages


def joint_surprise(surprises: list[float]) -> float:
    """Evidence of all significant passages, or else of the best segment, on a log scale."""
    significant = [s for s in surprises if s >= -math.log(SIGNIFICANCE)]
    return math.log1p(sum(significant) if significant else max(surprises, default=0.0))


def count_forms(sample: DataFrame) -> DataFrame:
    """In how many documents, and how many toxic ones, each word form occurs; ``first_`` without the last third."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter() for _ in range(4)]
            for text, label, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = {f for w in set(LETTERS.findall((text or "").lower())) for f in forms(w)}
                for k, holds in enumerate((True, label, part, part and label)):
                    if holds:
                        counts[k].update(found)
            rows = {"form": list(counts[0])} | {n: [c[f] for f in counts[0]] for n, c in zip(COUNTS, counts, strict=True)}
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema({"form": pa.string()} | dict.fromkeys(COUNTS, pa.int64())))

    counts = sample.select("text", "toxic", "part").mapInArrow(count, "form string, " + ", ".join(f"{n} long" for n in COUNTS))
    return counts.groupBy("form").agg(*[F.sum(n).alias(n) for n in COUNTS]).where(F.col("n") >= LEAST_DOCUMENTS)


def chained_log_odds(counts: dict[str, tuple[int, int]], share: float) -> dict[str, float]:
    """Log-odds of each form against the share of toxic documents, each form's prior being its prefix."""
    logit = math.log(share / (1 - share))
    rates: dict[str, float] = {}
    for form in sorted(counts, key=lambda f: (len(f), f)):
        shorter = form.removesuffix("$") if form.endswith("$") else form[:-1]
        prior = next((rates[shorter[:k]] for k in range(len(shorter), 1, -1) if shorter[:k] in rates), share)
        n, toxic = counts[form]
        rates[form] = (toxic + PRIOR * prior) / (n + PRIOR)
    return {f: math.log(r / (1 - r)) - logit for f, r in rates.items()}


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve of labels over one feature, by Newton steps with a weak pull to zero."""
    design, w, pull = np.column_stack([x, np.ones(len(x))]), np.zeros(2), np.array([0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag(pull)
        step = np.linalg.solve(hessian, design.T @ (y - p) - pull * w)
        w += np.clip(step, -5, 5)
        if abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model on at most ``documents`` rows of ``labelled`` (doc_id, text, toxic).

    Word counts of two thirds of them are tried on the rest, which gives the
    extreme-value law and the curve; the final word counts take in all.
    Without both labels every score is the share of toxic documents.
    """
    key = F.xxhash64("doc_id")
    sample = snapshot(labelled.where(F.col("toxic").isNotNull()).withColumn("part", F.pmod(key, F.lit(3))))
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    share = ((toxic or 0) + 0.5) / (n + 1)
    counts = count_forms(sample).toPandas() if toxic and toxic < n else None
    model = ToxicityModel({})
    if counts is None:
        model.curve = (0.0, math.log(share / (1 - share)))
        return model
    seen = counts[counts.first_n > 0]
    model.log_odds = chained_log_odds(dict(zip(seen.form, zip(seen.first_n, seen.first_toxic, strict=True), strict=True)), share)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.segments(t or "") for t in batch.column(0).to_pylist()]
            scores = [[s for *_, s in segments] for _, segments in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), pa.array(scores, pa.list_(pa.float64())), batch.column(1)],
                names=["n", "scores", "toxic"],
            )

    rest = sample.where("part = 0").select("text", F.col("toxic").cast("int"))
    fitted = rest.mapInArrow(best, "n long, scores array<double>, toxic int").toPandas()
    clean = fitted[fitted.toxic == 0]
    if len(clean) > 1:
        length, top = np.log(clean.n.to_numpy() + 1), np.array([max(s, default=0.0) for s in clean.scores])
        slope = max(float(np.polyfit(length, np.minimum(top, np.quantile(top, 0.95)), 1)[0]), 0.0) if np.ptp(length) > 0 else 0.0
        # Quantiles of the law: its scale is taken from the upper part, where it is used.
        middle, high = np.quantile(top - slope * length, [0.5, 0.97])
        model.scale = max(float(high - middle) / (math.log(-math.log(0.5)) - math.log(-math.log(0.97))), 0.25)
        model.location = (float(middle) + model.scale * math.log(-math.log(0.5)), slope)
    evidence = [joint_surprise([model.surprise(n, s) for s in scores]) for n, scores in zip(fitted.n, fitted.scores, strict=True)]
    model.curve = fit_curve(np.array(evidence), fitted.toxic.to_numpy(float))
    model.log_odds = chained_log_odds(dict(zip(counts.form, zip(counts.n, counts.toxic, strict=True), strict=True)), share)
    model.words.clear()
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text and its significant toxic passages as character spans, the worst first.

    A null text counts as empty and has the score of a text without words; equal texts have equal scores.
    """

    @F.arrow_udf(RESULT)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct(
            {
                "score": pa.float64(),
                "passages": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32(), "surprise": pa.float64()})),
            }
        )
        for batch in batches:
            rows = []
            for value in batch:
                body = value.as_py() or ""
                score, found = model.judge(body)
                spans = []
                if found:
                    at = [m.span() for m in LETTERS.finditer(body.lower())]
                    spans = [{"start": at[a][0], "stop": at[b - 1][1], "surprise": s} for a, b, s in sorted(found, key=lambda p: -p[2])]
                rows.append({"score": score, "passages": spans})
            yield pa.array(rows, kind)

    return judge(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts and labels of at most ``documents`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(documents)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for judging the model."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def fit_on_folder(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> ToxicityModel:
    """The model of a data folder's labels, without the documents held out."""
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(labelled_sample(docs, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the number of toxic passages found."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_folder(spark, data_dir)
    judged = docs.select("doc_id", toxicity(F.col("text"), model).alias("t"))
    return judged.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "t.score",
        (F.col("t.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("t.passages").alias("passages"),
    )
