"""Scans text histories for secrets, each distinct content once per rule version.

Every historical version of every path is addressed by the hash of its content.
A ledger holds what each rule version found in each blob; only pairs that it
lacks are scanned, and the findings are joined back to all paths that held the
blob. Everything runs as built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.session import output_dir
from trialframe.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern to look for. Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("webtoken", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,end:int>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Code-point spans (end exclusive) of the leftmost, non-overlapping matches of ``rule``.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to every match's position.
    """
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.arrays_zip(between.alias("gap"), matches.alias("found"), values.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        kept = F.coalesce(F.length(piece["value"]) >= rule.least, F.lit(False))
        spans = F.coalesce(state["spans"], F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.when(kept, F.concat(spans, F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(spans).alias("spans"))

    found = F.aggregate(pieces, begin, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(F.array().cast(SPANS))


def scan_history(versions: DataFrame, folder: str, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path``, ``version`` and ``findings`` (``start``, ``rank``, ``end``, ``kind``, sorted) of every row of ``versions``.

    ``versions`` has ``path``, ``version`` and ``content``; null contents are
    empty and repeated rows are kept. ``ledger`` is what earlier runs wrote
    (``blob``, ``kind``, ``rule_version``, ``spans``); this run's new entries are
    written to ``folder``. ``rank`` is the rule's place in ``rules``.
    """
    spark = versions.sparkSession
    content = F.coalesce("content", F.lit(""))
    addressed = versions.select("path", "version", content.alias("content"), F.sha2(content, 256).alias("blob"),
                                F.xxhash64("path", "version").alias("copy"))
    pairs = F.explode(F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version")) for r in rules]))
    unseen = addressed.groupBy("blob").agg(F.min("copy").alias("copy")).select("blob", "copy", pairs.alias("rule")).select("blob", "copy", "rule.*")
    if ledger is not None:
        unseen = unseen.join(ledger, ["blob", "kind", "rule_version"], "left_anti")
    todo = unseen.groupBy("blob", "copy").agg(F.collect_set("kind").alias("todo"))
    # One copy of each blob is read; the hash of its path spreads the copies of a common blob.
    texts = addressed.select("blob", "copy", "content").join(todo.hint("shuffle_hash"), ["blob", "copy"])
    entries = F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version"),
                 F.when(F.array_contains("todo", r.kind), find_spans(F.col("content"), r)).alias("spans")) for r in rules])
    texts.select("blob", F.explode(entries).alias("entry")).select("blob", "entry.*").where("spans is not null").write.parquet(folder)

    known = spark.read.parquet(folder)
    if ledger is not None:
        known = known.unionByName(ledger)
    current = " or ".join(f"(kind = '{r.kind}' and rule_version = {r.version})" for r in rules)
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind")).cast("int")
    findings = (
        known.where(current).where(F.size("spans") > 0).select("blob", "kind", rank.alias("rank"), F.explode("spans").alias("span"))
        .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("span.start", "rank", "span.end", "kind"))).alias("findings"))
    )
    return addressed.select("path", "version", "blob").join(findings, "blob", "left").select(
        "path", "version", F.coalesce("findings", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")).alias("findings"))


def _listed(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all ``documents``: counts by kind, all spans, and a digest of those of the three basic kinds."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("path"), F.lit(0).alias("version"), F.col("text").alias("content"))
    found = scan_history(docs, output_dir(spark, "secret_ledger"))
    kinds = F.col("findings.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
