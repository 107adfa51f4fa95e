"""Compresses vectors to a byte for each of their parts, by codebooks that are learnt from all vectors.

Each part of a vector is replaced by the nearest entry of its position's codebook. The
search keeps, for every entry, all entries in order of distance from it. It walks along the list of the
nearest entry so far, jumps to another list when that entry is nearer, and ends when the
list is further away than twice the distance found: nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.session import checkpoint_dir
from trialframe.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Squared distances of larger scaled components could exceed 64 bits.
LARGEST = 1 << 24
SEARCH_ROWS = 4096


class Codebook:
    """Entries of one part position, and for every entry the others in order of distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = np.stack([((entries - entry) ** 2).sum(axis=1) for entry in entries])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each part's nearest entry; ties go to the lower index."""
        found = [self._search(parts[i : i + SEARCH_ROWS]) for i in range(0, len(parts), SEARCH_ROWS)]
        return np.concatenate([best for best, _ in found]), np.concatenate([distance for _, distance in found])

    def _search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        best, place = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(parts), size), bool)
        visited[:, 0] = True
        active = np.arange(len(parts))
        while len(active):
            # Distances are squared, so twice the distance is four times the value.
            active = active[self.gaps[best[active], place[active]] <= 4 * distance[active]]
            entry = self.order[best[active], place[active]]
            place[active] += 1
            fresh = ~visited[active, entry]
            rows, entry = active[fresh], entry[fresh]
            visited[rows, entry] = True
            found = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = entry[nearer], found[nearer], 0
            active = active[place[active] < size]
        return best, distance


def _assigned(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position the batch's parts, their nearest entries and distances; the vectors are the last column."""
    vectors = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(batch.num_rows, -1)
    for parts, book in zip(np.split(vectors, len(books), axis=1), books, strict=True):
        yield parts, *book.nearest(parts)


def _improved(rows: DataFrame, entries: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry moved to the mean of its parts, rounded down; unused ones stay."""
    width = entries[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        sums = np.zeros((len(books), len(entries[0]), width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for total, (parts, nearest, _) in zip(sums, _assigned(batch, books), strict=True):
                    np.add.at(total, nearest, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        part, entry = np.nonzero(sums[:, :, -1])
        columns = [part, entry, *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", *names])

    names = [*[f"sum_{i}" for i in range(width)], "n"]
    partial = rows.select("vector").mapInArrow(add_up, ", ".join(f"{c} bigint" for c in ("part", "entry", *names)))
    moved = [e.copy() for e in entries]
    # One row for each entry of each codebook, whatever the number of vectors.
    for part, entry, *totals, n in partial.groupBy("part", "entry").agg(*[F.sum(c) for c in names]).collect():
        moved[part][entry] = [total // n for total in totals]
    return moved


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every usable vector, and the scaled codebooks.

    ``code`` has two hex digits for each part, ``error`` is the squared distance from the scaled vector to
    what the code stands for. ``entries`` is 256 at most. The codebooks start with the vectors of the smallest
    ``vec_id``s (none last) and are improved ``rounds`` times. Vectors take no part if they are null, hold null,
    non-finite or huge components (2^24 and more when scaled), can't be cut into equal ``parts`` or
    have another length than the first vector. Repeated rows stay; without usable vectors there are no codebooks.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    length = F.size("embedding")
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable & (length > 0) & (length % parts == 0)).select("vec_id", "label", vector.alias("vector"))
    first = [r.vector for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()]
    if not first:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), []
    rows = rows.where(F.size("vector") == len(first[0]))
    first = [r.vector for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    books = np.split(np.array(first, np.int64), parts, axis=1)
    for _ in range(rounds):
        books = _improved(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(b) for b in books]
        for batch in batches:
            if batch.num_rows:
                found = [(nearest, distance) for _, nearest, distance in _assigned(batch, searched)]
                codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                step = 2 * parts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([codes[i : i + step] for i in range(0, len(codes), step)]),
                     pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"
    return rows.mapInArrow(encode, schema), books


def restore_vectors(code: Column | str, books: list[np.ndarray], scale: int = SCALE) -> Column:
    """The vector that a code stands for, as doubles."""
    code = F.col(code) if isinstance(code, str) else code

    def entry(part: int, book: np.ndarray) -> Column:
        table = F.array(*[F.lit((e / scale).tolist()) for e in book])
        return F.get(table, F.conv(code.substr(2 * part + 1, 2), 16, 10).cast("int"))

    return F.concat(*[entry(part, book) for part, book in enumerate(books)])


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every vector of ``embeddings``, with the summed error of its label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, root, "embeddings"))
    codes = codes.checkpoint()
    digits = ",".join(str(x) for book in books for x in book.ravel().tolist())
    # A few sums for each label; adaptive execution sends them to the rows or splits a frequent label.
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(digits.encode()).hexdigest()).alias("codebooks_sha256"))
