"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree in all but
``radius`` of any blocks that the bits are cut into. Fingerprints are therefore
dealt into shards by every choice of agreeing blocks, and each shard is searched
with a BK-tree. Shards fix all but about 22 bits, which bounds their size
whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions import col
from trialframe.llm.components import connected_components
from trialframe.session import checkpoint_dir
from trialframe.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BITS = 64


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats counted; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    cuts = map(slice, starts[:-width].tolist(), (starts[width:] - 1).tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """SimHash column (bigint) of a text column; a null text counts as empty."""

    def column(texts: pa.Array) -> pa.Array:
        values = [simhash(t.as_py() or b"", width) for t in texts.cast(pa.binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(column, "bigint")(text)


class HammingTree:
    """BK-tree over integers: a child hangs on the edge of its bit distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        """Insert ``value``; a value that is there already changes nothing."""
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int) -> Iterator[int]:
        """All stored values within ``radius`` bits of ``value``."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            found, children = open_nodes.pop()
            distance = (found ^ value).bit_count()
            if distance <= radius:
                yield found
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the values of one shard exactly as all its pairs within ``radius`` would."""
    tree, leader = HammingTree(), {}

    def top(value: int) -> int:
        while leader[value] != value:
            leader[value] = value = leader[leader[value]]
        return value

    links = []
    for value in values:
        leader[value] = value
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            if a != b:
                leader[max(a, b)] = min(a, b)
                links.append((value, other))
        tree.add(value)
    return links


def block_masks(radius: int) -> list[int]:
    """Bit masks such that any two values within ``radius`` bits agree under at least one mask."""
    n_blocks = radius + 4
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, n_blocks - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of column ``fingerprint`` within ``radius`` bits."""
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(block_masks(radius))]
    shards = (
        fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.mask", "key.bits").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column(0):
                links += shard_links(members.values.to_numpy().view(np.uint64).tolist(), radius)
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return shards.mapInArrow(search, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach. Null and
    empty texts share fingerprint zero and are linked like any other. A row
    without ``doc_id`` is grouped too but never names a group, so a group of
    such rows only has a null ``component_id``. Repeated rows are kept.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint("text", width).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def keep_first_of_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest ``doc_id``.

    Rows without ``doc_id`` stay; rows that repeat a ``doc_id`` stay or go together.
    """
    groups = near_duplicate_groups(docs, width, radius)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*map(col, docs.columns))
