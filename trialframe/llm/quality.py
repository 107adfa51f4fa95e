"""Document quality from overlapping weak labellers and a hashed linear scorer.

Each labeller looks for one sign of bad text and votes where it finds it; several
may find the same fault. Expectation-maximisation over the vote patterns estimates
how far each labeller can be trusted. One labeller counts words with beginnings that mark toxic
documents, learnt for every language from a bounded sample of labelled ones; the others need no labels. The resulting posteriors are the training
labels of a linear model over hashed words and measures, which scores every document.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.text import bounded_sample
from trialframe.sources.tables import read_table

ABUSIVE = frozenset(b"clown disgusting idiot loser moron pathetic scum stupid trash worthless".split())
SYMBOLS = b"#$%&*+<=>@\\^_{|}~"
CAPITALS = bytes(range(65, 91))
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
# Letters in lower case, everything else a blank.
PLAIN = bytes(ord(chr(b).lower()) if b in LETTERS and b < 128 else b if b >= 128 else 32 for b in range(256))

# Measure of each labeller, and the value from which it votes.
LABELLERS = {
    "symbols": 0.05,
    "non_letters": 0.15,
    "capitals": 0.3,
    "exclamations": 0.2,
    "lone_marks": 0.2,
    "repetition": 0.7,
    "abuse": 1.0,
    "learnt_abuse": 0.01,
}
# Beginnings of so many letters are learnt from about LABELLED_ROWS documents. They are in at least this share of a
# language's toxic documents, and so many times as often as in its others.
BEGINNINGS = range(4, 9)
LABELLED_ROWS = 4_000
LEAST_TOXIC = 5
TOXIC_SHARE = 0.3
TOXIC_LIFT = 5
REPETITION_WORDS = 50
BUCKETS = 1 << 18
SAMPLE_ROWS = 10_000
EM_ROUNDS = 200
PRESUMED_RIGHT = 0.9
EPOCHS = 5
RATE = 0.1
KEEP_SCORE = 0.5


def measure(text: bytes, beginnings: tuple[str, ...] = ()) -> tuple[list[float], set[bytes]]:
    """Value of every labeller's measure, and the distinct words in lower case."""
    raw, words = text.split(), text.translate(PLAIN).split()
    distinct, starts = set(words), tuple(b.encode() for b in beginnings)
    solid = max(1, len(text) - text.count(b" ") - text.count(b"\n"))
    letters = len(text) - len(text.translate(None, LETTERS))
    return [
        (len(text) - len(text.translate(None, SYMBOLS))) / solid,
        1 - letters / solid,
        (len(text) - len(text.translate(None, CAPITALS))) / max(1, letters),
        text.count(b"!") / max(1, len(raw)),
        max(0, len(raw) - len(words)) / max(1, len(raw)),
        1 - len(distinct) / len(words) if len(words) >= REPETITION_WORDS else 0.0,
        float(len(distinct & ABUSIVE)),
        sum(w.startswith(starts) for w in distinct) / max(1, len(distinct)) if starts else 0.0,
    ], distinct


def vote(values: list[float]) -> int:
    """All votes as one number, a bit for each labeller."""
    return sum(1 << i for i, (value, least) in enumerate(zip(values, LABELLERS.values(), strict=True)) if value >= least)


def features(values: list[float], distinct: set[bytes]) -> np.ndarray:
    """Buckets of a document's distinct words and of its measures in steps of a tenth."""
    signs = [b"%d=%d" % (i, min(10, int(10 * v))) for i, v in enumerate(values)]
    return np.fromiter((zlib.crc32(w) % BUCKETS for w in (*signs, *distinct)), np.int64)


def label_patterns(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that documents with each vote pattern are good, by expectation-maximisation.

    A labeller's silence says nothing; its vote is right with an accuracy that is
    estimated from how far the others' votes bear it out. Votes for faults that no
    other labeller sees can't be borne out, so each is presumed right in
    ``PRESUMED_RIGHT`` of its votes, a view that weighs as much as the votes
    themselves. Documents without votes are presumed good as often.
    """
    votes = patterns[:, None] >> np.arange(len(LABELLERS)) & 1
    cast = votes.T @ counts + 1e-9
    accuracy = np.full(len(LABELLERS), PRESUMED_RIGHT)
    for _ in range(EM_ROUNDS):
        good = 1 / (1 + np.exp(votes @ np.log(accuracy / (1 - accuracy))))
        good[~votes.any(axis=1)] = PRESUMED_RIGHT
        before, accuracy = accuracy, (votes.T @ (counts * (1 - good)) + PRESUMED_RIGHT * cast) / (2 * cast)
        if np.abs(accuracy - before).max() < 1e-6:
            break
    return good


@dataclass(frozen=True)
class QualityModel:
    """Weight of every hashed feature, the intercept, and the learnt beginnings of abusive words."""

    weights: np.ndarray
    intercept: float
    beginnings: tuple[str, ...] = ()

    def score(self, buckets: np.ndarray) -> float:
        """Probability that a document with these features is good."""
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[buckets].sum(), -500, 500))))


def fit_scorer(rows: list[np.ndarray], targets: np.ndarray) -> QualityModel:
    """Logistic regression by stochastic gradient steps whose size falls for features seen often."""
    weights, seen, intercept = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6), 0.0
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)).tolist():
            buckets = rows[i]
            error = QualityModel(weights, intercept).score(buckets) - targets[i]
            seen[buckets] += error * error
            weights[buckets] -= RATE * error / np.sqrt(seen[buckets])
            intercept -= 0.01 * error
    return QualityModel(weights.astype(np.float32), intercept)


def abusive_beginnings(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[str, ...]:
    """Word beginnings that mark toxic documents of any language.

    Reads about ``rows`` of ``labels`` (``doc_id``, ``toxic``) with their ``docs`` (``doc_id``, ``text``, ``lang``);
    copies of a text count once. Only the chosen beginnings reach the driver.
    """

    def column(texts: pa.Array) -> pa.Array:
        words = ({w.decode(errors="ignore") for w in (t or b"").translate(PLAIN).split()} for t in texts.cast(pa.binary()).to_pylist())
        return pa.array([list({w[:n] for w in found for n in BEGINNINGS if len(w) >= n}) for found in words], pa.list_(pa.string()))

    sample = bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", rows)
    known = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(sample, "doc_id").dropDuplicates(["text"])
    known = known.select("lang", "toxic", F.arrow_udf(column, "array<string>")("text").alias("starts")).persist()
    toxic, clean = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    sizes = known.groupBy("lang").agg(toxic.alias("all_toxic"), clean.alias("all_clean")).where(F.col("all_toxic") >= LEAST_TOXIC)
    counts = known.select("lang", "toxic", F.explode("starts").alias("start")).groupBy("lang", "start").agg(toxic.alias("in_toxic"), clean.alias("in_clean"))
    share = F.col("in_toxic") / F.col("all_toxic")
    telling = (share >= TOXIC_SHARE) & (share >= TOXIC_LIFT * F.col("in_clean") / F.greatest("all_clean", F.lit(1)))
    found = {r.start: r.most for r in counts.join(sizes, "lang").where(telling).groupBy("start").agg(F.max("in_toxic").alias("most")).collect()}
    known.unpersist()
    # A longer beginning that marks nearly as many documents is the more exact one.
    exact = {s for s in found if not any(t != s and t.startswith(s) and found[t] >= 0.9 * found[s] for t in found)}
    return tuple(sorted(s for s in exact if not any(s[:n] in exact for n in range(1, len(s)))))


def vote_pattern(text: Column | str, beginnings: tuple[str, ...] = ()) -> Column:
    """Vote pattern of a text column; a null text is empty."""

    def column(texts: pa.Array) -> pa.Array:
        return pa.array([vote(measure(t or b"", beginnings)[0]) for t in texts.cast(pa.binary()).to_pylist()], pa.int32())

    return F.arrow_udf(column, "int")(text)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text is good; 0 for texts without words.

    Otherwise good words can't make up for learnt abuse: its vote leaves the chance that it is wrong at most.
    """

    def score(values: list[float], distinct: set[bytes]) -> float:
        most = 1 - PRESUMED_RIGHT if values[-1] >= LABELLERS["learnt_abuse"] else 1.0
        return min(most, model.score(features(values, distinct))) if distinct else 0.0

    def column(texts: pa.Array) -> pa.Array:
        found = (measure(t or b"", model.beginnings) for t in texts.cast(pa.binary()).to_pylist())
        return pa.array([score(v, d) for v, d in found], pa.float64())

    return F.arrow_udf(column, "double")(text)


def train_quality_model(docs: DataFrame, rows: int = SAMPLE_ROWS, labels: DataFrame | None = None) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``): votes of all of them, and the words of about ``rows``.

    With ``labels`` (``doc_id``, ``toxic``), abusive words of every language in ``docs`` (``lang``) are learnt first.
    Only the count of every vote pattern and the hashed features of the sample reach the driver.
    """
    beginnings = () if labels is None else abusive_beginnings(docs, labels)
    counts = docs.select(vote_pattern("text", beginnings).alias("pattern")).groupBy("pattern").count().sort("pattern").toPandas()
    if not len(counts):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    good = dict(zip(counts["pattern"].tolist(), label_patterns(counts["pattern"].to_numpy(), counts["count"].to_numpy()), strict=True))

    def column(texts: pa.Array) -> pa.Array:
        found = [measure(t or b"", beginnings) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array([{"pattern": vote(v), "buckets": features(v, d)} for v, d in found],
                        pa.struct([("pattern", pa.int32()), ("buckets", pa.list_(pa.int64()))]))

    hashed = F.arrow_udf(column, "pattern int, buckets array<bigint>")("text")
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", rows).select("doc_id", hashed.alias("row")).select("doc_id", "row.*").sort("doc_id").toPandas()
    # Learnt abuse is judged by its vote; its documents would teach that the other words of their language are bad.
    sample = sample[sample["pattern"] < 1 << list(LABELLERS).index("learnt_abuse")]
    model = fit_scorer(list(sample["buckets"]), np.array([good.get(p, 0.5) for p in sample["pattern"]]))
    return replace(model, beginnings=beginnings)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``keep`` of every row; null and empty texts score 0, repeated rows alike."""
    return docs.select("doc_id", quality_score("text", model).alias("score")).withColumn("keep", F.col("score") >= KEEP_SCORE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents``."""
    docs = read_table(spark, root, "documents")
    return score_documents(docs, train_quality_model(docs, labels=read_table(spark, root, "labels")))
