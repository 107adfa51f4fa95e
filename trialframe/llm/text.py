"""Text helpers shared by the corpus operators: column buffers and bounded samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word separators: space and the control characters tab to carriage return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True

# Arrays of eight bytes and more a character are made for one block at a time.
BLOCK_BYTES = 256 << 10
SAMPLE_STEPS = 1 << 30


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and row offsets of a text or binary column, in runs of rows of about ``limit`` bytes.

    Every row lies whole in one run, so a text longer than ``limit`` gets a
    run of its own. Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of all words; no word spans two rows."""
    solid = ~SEPARATORS[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    Reruns choose the same rows, and the choice doesn't depend on partitioning.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SAMPLE_STEPS)) < int(share * SAMPLE_STEPS))
