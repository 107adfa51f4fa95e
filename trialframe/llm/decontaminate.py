"""Finds benchmark passages inside documents, allowing a share of edits.

An item of ``m`` characters that occurs with at most ``e`` edits shares at least
``m + 1 - q - q * e`` of its q-grams with the text, all on diagonals (text
position less item position) that lie within ``e`` of each other. Shared q-grams
are counted in overlapping bands of diagonals; bands that reach the bound are
verified by aligning the item inside the band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.text import SEPARATORS, text_blocks
from trialframe.sources.tables import read_table

GRAM = 8
EDIT_SHARE = 0.1
BLOCK_CHARS = 4 << 20
SLOTS = 20

# ASCII letters in lower case, every separator a space; positions stay as they are.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[SEPARATORS] = 32

LEAKS = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"


@dataclass(frozen=True)
class PassageIndex:
    """Q-grams of a block of benchmark items, sorted, with where they occur."""

    item_ids: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    bounds: np.ndarray
    present: np.ndarray
    grams: np.ndarray
    items: np.ndarray
    positions: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    two = data[:-1] | data[1:].astype(np.uint16) << 8
    four = two[:-2] | two[2:].astype(np.uint32) << 16
    return four[:-4] | four[4:].astype(np.uint64) << np.uint64(32)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)


def build_index(items: list[tuple[int, str]], edit_share: float = EDIT_SHARE) -> PassageIndex:
    """Index ``(item_id, text)`` pairs. Items shorter than a q-gram identify nothing and are left out."""
    kept = [(i, FOLD[np.frombuffer(t.encode(), np.uint8)]) for i, t in items if t and len(t.encode()) >= GRAM]
    sizes = np.array([len(t) for _, t in kept], np.int64)
    # A short item gets fewer edits, as its bound would otherwise ask for nothing.
    edits = np.minimum((sizes * edit_share).astype(np.int64), (sizes - GRAM) // GRAM)
    grams = [_grams(t) for _, t in kept]
    flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    present = np.zeros(1 << SLOTS, bool)
    present[_slot(flat)] = True
    counts = [len(g) for g in grams]
    return PassageIndex(
        [i for i, _ in kept], [t for _, t in kept], edits, sizes + 1 - GRAM - GRAM * edits, present, flat[order],
        np.repeat(np.arange(len(kept)), counts)[order],
        np.concatenate([*[np.arange(c) for c in counts], np.zeros(0, np.int64)]).astype(np.int64)[order],
    )


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Best place of ``item`` in ``text``: edits, start, end, on diagonals ``low`` to ``high``; None beyond ``budget``.

    Among equal costs the earliest end wins, then the latest start.
    """
    near = max(0, low)
    exact = text[near : max(near, high + len(item))].tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, near + exact, near + exact + len(item)
    width = high - low + 1
    lanes = np.arange(width)
    far = len(item) + len(text) + 1
    cost = np.where((lanes + low >= 0) & (lanes + low <= len(text)), 0, far)
    start = lanes + low
    for row in range(1, len(item) + 1):
        place = lanes + low + row
        inside = (place >= 1) & (place <= len(text))
        same = np.zeros(width, bool)
        same[inside] = text[place[inside] - 1] == item[row - 1]
        step = np.where(inside, cost + ~same, far)
        skip = np.append(cost[1:] + 1, far)
        skip[(place < 0) | (place > len(text))] = far
        origin = np.where(step <= skip, start, np.append(start[1:], 0))
        step = np.minimum(step, skip)
        # Extra text characters: the cheapest lane to the left, one edit for each lane between.
        level = step - lanes
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, lanes, 0))
        cost, start = lowest + lanes, origin[source]
        if cost.min() > budget:
            return None
    best = int(np.argmin(cost))
    return int(cost[best]), int(start[best]), best + low + len(item)


def _candidates(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and band of every band of diagonals that reaches its item's bound."""
    grams = _grams(data)
    at = np.flatnonzero(index.present[_slot(grams)])
    left = np.searchsorted(index.grams, grams[at], "left")
    hits = np.searchsorted(index.grams, grams[at], "right") - left
    row = np.searchsorted(offsets, at, "right") - 1
    hits[at + GRAM > offsets[row + 1]] = 0
    entry = np.repeat(left - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
    item, row = index.items[entry], np.repeat(row, hits)
    # Diagonals are counted from the row's start, moved up to stay positive.
    diagonal = np.repeat(at, hits) - offsets[row] - index.positions[entry] + _reach(index)
    stride = index.edits[item] + 1
    band = diagonal // stride
    n_bands = int(np.diff(offsets).max(initial=0)) + 2 * _reach(index) + 2
    key = (row * len(index.texts) + item) * n_bands + band
    # A band spans two strides, so each q-gram also counts for the band before its own.
    keys = np.concatenate([key, key - (band > 0)])
    places = np.tile(index.positions[entry], 2)

    def enough(found: np.ndarray) -> np.ndarray:
        values, counts = np.unique(found, return_counts=True)
        return values[counts >= index.bounds[values // n_bands % len(index.texts)]]

    full = enough(keys)
    if len(full):
        # Each place in the item counts once, however often the text repeats its q-gram.
        kept = full[np.minimum(np.searchsorted(full, keys), len(full) - 1)] == keys
        size = _reach(index)
        full = enough(np.unique(keys[kept] * size + places[kept]) // size)
    keys = full
    return keys // n_bands // len(index.texts), keys // n_bands % len(index.texts), keys % n_bands


def _reach(index: PassageIndex) -> int:
    return max(len(t) for t in index.texts)


def leaks_in(index: PassageIndex, texts: pa.Array) -> list[list[dict]]:
    """Benchmark passages of each text, with code-point positions, the best place of each item only."""
    found: list[list[dict]] = []
    for data, offsets in text_blocks(texts):
        rows: list[dict[int, tuple]] = [{} for _ in range(len(offsets) - 1)]
        folded = FOLD[data]
        for row, item, band in zip(*map(np.ndarray.tolist, _candidates(index, folded, offsets)), strict=True):
            text, passage = folded[offsets[row] : offsets[row + 1]], index.texts[item]
            stride = int(index.edits[item]) + 1
            low = band * stride - _reach(index)
            place = align(passage, text, low - stride, low + 3 * stride, stride - 1)
            if place and place < rows[row].get(item, (len(passage),)):
                rows[row][item] = place
        for row, places in enumerate(rows):
            lead = (data[offsets[row] : offsets[row + 1]] & 0xC0) != 0x80 if places else None
            found.append([
                {"item_id": index.item_ids[item], "start": int(lead[:start].sum()), "end": int(lead[:end].sum()), "edits": edits}
                for item, (edits, start, end) in sorted(places.items())])
    return found


def leaks(text: Column | str, index: PassageIndex) -> Column:
    """Array of the benchmark passages in a text column; empty for clean, null and empty texts."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))

    def column(texts: pa.Array) -> pa.Array:
        return pa.array(leaks_in(index, texts) if index.texts else [[]] * len(texts), kind)

    return F.arrow_udf(column, LEAKS)(text)


def benchmark_indexes(benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS) -> list[PassageIndex]:
    """Indexes over blocks of ``benchmark`` (``item_id``, ``text``) of about ``block_chars`` characters each.

    One block is sent to every task at a time, so a benchmark of any size can
    be searched, in one pass over the documents per block. Null items are left out.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // block_chars) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [build_index([tuple(r) for r in items.where(part == k).sort("item_id", "text").toLocalIterator()], edit_share)
            for k in range(n_blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end``, ``edits`` of every benchmark passage found in ``docs``."""
    parts = [F.explode(leaks("text", index)).alias("leak") for index in benchmark_indexes(benchmark)]
    found = [docs.select("doc_id", part).select("doc_id", "leak.*") for part in parts]
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all ``documents``."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; null and empty texts stay."""
    for index in benchmark_indexes(benchmark):
        docs = docs.where(F.size(leaks("text", index)) == 0)
    return docs
