"""Language identification that fuses text, declared language and address evidence.

A hashed character-trigram model gives each text's likelihood under every
language and under an unknown one. The declared language counts as far as
declarations are found to agree with the texts, and each host's own language mix
is a prior, smoothed towards its domain's, its address suffix's and the corpus's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions import col
from trialframe.llm.text import SAMPLE_STEPS, text_blocks
from trialframe.session import checkpoint_dir
from trialframe.sources.tables import read_table

UNKNOWN = "und"
# Stands for every language where no text says which one it is in.
UNLABELLED = "mul"
MOST_LANGUAGES = 64
LEAST_ROWS = 20
BUCKETS = 1 << 16
SAMPLE_ROWS = 20_000
UNKNOWN_PRIOR = 1e-3
SMOOTHING_ROWS = 10.0
MIN_PROBABILITY = 0.5
LEVELS = ("suffix", "domain", "host")
# Neighbouring trigrams share characters, so three of them count as one piece of evidence.
OVERLAP = 3

# Letters in lower case; other ASCII characters are gaps between words.
FOLD = np.arange(256, dtype=np.uint32)
FOLD[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]

PAGE_MARKUP = r"(?is)<(script|style|nav)\b.*?</\1>|<[^>]*>|&\w+;"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram bucket, one column per language, relative to the unknown language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigram bucket at every position, and whether it counts: inside one text and not all gaps."""
    chars = np.concatenate([FOLD[data], np.full(2, 32, np.uint32)])
    packed = chars[:-2] | chars[1:-1] << 8 | chars[2:] << 16
    valid = packed != 0x202020
    for back in (1, 2):
        ends = offsets[1:] - back
        valid[ends[ends >= offsets[:-1]]] = False
    return (packed * np.uint32(2654435761)) >> np.uint32(16), valid


def labelled_languages(labelled: DataFrame, most: int = MOST_LANGUAGES, least: int = LEAST_ROWS) -> dict[str, int]:
    """The ``most`` frequent values of ``lang`` with their rows; those with fewer than ``least`` rows only if all are so rare."""
    named = labelled.where((F.trim("lang") != "") & (F.col("lang") != UNKNOWN))
    counts = {r["lang"]: r["count"] for r in named.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()}
    return dict(sorted((k, n) for k, n in counts.items() if n >= least)) or dict(sorted(counts.items()))


def train_language_model(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit trigram frequencies of the languages that ``labelled`` names (columns ``doc_id``, ``text``, ``lang``).

    About ``rows`` rows are read, as many of each language, chosen by a hash of ``doc_id``. Without any
    labels there is one language, ``mul``. The counts that reach the driver are bounded by the model's size.
    """
    found = labelled_languages(labelled)
    languages = tuple(found) or (UNLABELLED,)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(SAMPLE_STEPS))
    chosen = reduce(lambda a, b: a | b, [(F.col("lang") == name) & (place < int(min(1.0, rows / len(found) / n) * SAMPLE_STEPS))
                                         for name, n in found.items()], F.lit(False))
    known = labelled.where(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            labels = np.array([languages.index(v) for v in batch.column(0).to_pylist()], np.int64)
            first = 0
            for data, offsets in text_blocks(batch.column(1)):
                bucket, valid = _buckets(data, offsets)
                label = np.repeat(labels[first : first + len(offsets) - 1], np.diff(offsets))
                flat = label[valid] * BUCKETS + bucket[valid]
                totals += np.bincount(flat, minlength=totals.size).reshape(totals.shape)
                first += len(offsets) - 1
        label, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(totals[label, bucket])], ["label", "bucket", "n"])

    counts = (
        known.select("lang", "text").repartition(4).mapInArrow(count, "label bigint, bucket bigint, n bigint")
        .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], counts["label"]] += counts["n"]
    return LanguageModel(tuple(languages), np.log(table / table.sum(axis=0) * BUCKETS).astype(np.float32))


def text_evidence(text: Column | str, model: LanguageModel) -> Column:
    """Log-likelihood of a text under each language relative to the unknown one; null without letters."""

    def column(texts: pa.Array) -> pa.Array:
        rows = []
        for data, offsets in text_blocks(texts):
            bucket, valid = _buckets(data, offsets)
            at = np.flatnonzero(valid)
            cuts = np.searchsorted(at, offsets)
            found = np.diff(cuts) > 0
            sums = np.zeros((len(found), len(model.languages)))
            if len(at):
                sums[found] = np.add.reduceat(model.weights[bucket[at]], cuts[:-1][found], axis=0, dtype=np.float64)
            rows += [s if f else None for s, f in zip((sums / OVERLAP).tolist(), found.tolist(), strict=True)]
        return pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(column, "array<double>")(text)


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def posterior(scores: Column) -> Column:
    """Probabilities from an array of log scores."""
    powers = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    return F.transform(powers, lambda power: power / F.aggregate(powers, F.lit(0.0), lambda total, other: total + other))


def _host_priors(rows: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Language mix of every host, each level shrunk towards the level above it."""
    mass = [f"mass_{i}" for i in range(len(languages))]
    prior = [f"prior_{i}" for i in range(len(languages))]
    sums = [F.sum(F.get("likely", F.lit(i))).alias(m) for i, m in enumerate(mass)]
    counts = rows.groupBy(*LEVELS).agg(*sums).checkpoint()
    overall = counts.agg(*[F.sum(m).alias(m) for m in mass]).first()
    total = sum(v or 0.0 for v in overall) + len(languages)
    priors = None
    for depth in range(1, len(LEVELS) + 1):
        keys = list(LEVELS[:depth])
        level = counts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in mass])
        if priors is None:
            above = [F.lit(((overall[m] or 0.0) + 1.0) / total) for m in mass]
        else:
            level = level.join(priors, keys[:-1])
            above = [F.col(p) for p in prior]
        size = _sum([F.col(m) for m in mass]) + SMOOTHING_ROWS
        priors = level.select(*keys, *[((F.col(m) + SMOOTHING_ROWS * a) / size).alias(p) for m, a, p in zip(mass, above, prior, strict=True)])
    return priors


def identify_languages(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """``id``, ``language`` and ``probability`` for rows of ``id``, ``text``, ``declared``, ``host``, ``domain``, ``suffix``.

    Any column may be null: a missing declaration or address is no evidence, and
    a text without letters has language ``und`` with probability 1. Ties go to
    the language that is listed first. Repeated rows are judged alike.
    """
    checkpoint_dir(rows.sparkSession)
    languages, ids = model.languages, range(len(model.languages))
    silent = F.array(*[F.lit(0.0) for _ in ids])
    scored = (
        rows.select("id", "declared", *[F.coalesce(k, F.lit("")).alias(k) for k in LEVELS], text_evidence("text", model).alias("evidence"))
        .withColumn("likely", F.concat(F.coalesce("evidence", silent), F.array(F.lit(float(np.log(UNKNOWN_PRIOR))))))
        .withColumn("likely", posterior(F.col("likely")))
        .checkpoint()
    )
    agreed = _sum([F.when(F.col("declared") == name, F.get("likely", F.lit(i))).otherwise(0.0) for i, name in enumerate(languages)])
    declared = scored.where(F.col("declared").isin(*languages) & F.col("evidence").isNotNull())
    hits, n = declared.agg(F.sum(agreed), F.count("*")).first()
    trust = min(0.999, ((hits or 0.0) + 1.0) / (n + 2.0))
    fused = []
    for i, name in enumerate(languages):
        said = F.when(F.col("declared") == name, float(np.log(trust))).when(
            F.col("declared").isin(*languages), float(np.log((1.0 - trust) / max(1, len(languages) - 1)))).otherwise(0.0)
        fused.append(F.coalesce(F.get("evidence", F.lit(i)), F.lit(0.0)) + said + F.log(f"prior_{i}"))
    fused.append(F.lit(float(np.log(UNKNOWN_PRIOR / len(languages)))))
    found = scored.join(_host_priors(scored, languages), list(LEVELS)).select("id", "evidence", F.array(*fused).alias("scores"))
    found = found.withColumn("final", posterior(F.col("scores")))
    names = F.array(*[F.lit(name) for name in (*languages, UNKNOWN)])
    best = F.array_max("final")
    blank = F.col("evidence").isNull()
    return found.select("id", F.when(blank, UNKNOWN).otherwise(F.get(names, (F.array_position("final", best) - 1).cast("int"))).alias("language"),
                        F.when(blank, 1.0).otherwise(best).alias("probability"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page in ``pages``, with the text model fitted on ``documents``."""
    model = train_language_model(read_table(spark, root, "documents"))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", PAGE_MARKUP, " ").alias("text"),
        F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang=["']?([a-z]+)""", 1)).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
    return identify_languages(pages, model).withColumnRenamed("id", "page_id")


def keep_identified(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` without the rows whose language can't be told.

    A row's ``source`` stands for its host and ``lang`` for its declaration. A text whose declared
    language is too rare to be learnt can't be judged, so it stays if it has letters.
    Rows without ``doc_id`` stay.
    """
    model = train_language_model(docs)
    foreign = F.coalesce(~F.col("lang").isin(*model.languages, UNKNOWN, "") & F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.where(~foreign).select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
        F.lit(None).cast("string").alias("domain"), F.lit(None).cast("string").alias("suffix"))
    found = identify_languages(rows, model)
    rejected = found.where((F.col("language") == UNKNOWN) | (F.col("probability") < min_probability))
    return docs.join(rejected.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*map(col, docs.columns))
