"""Byte-pair encoding and decoding of texts by tables of last tokens.

Every beginning of a byte string has one encoding, and so one last token. That token
is the only one that ends there and fits behind the last token of what lies before it.
A table of these tokens, filled from left to right, gives the encoding when read
backwards. It can be continued when bytes are added, and after an edit only the tokens near
the edit are worked out again.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.sources.tables import read_table

# How the vocabulary's texts were cut before its pairs were merged; no token spans two pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Before a single space a new piece always begins.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
TEXT_STEP = 1 << 20
CACHE_BYTES = 48 << 20
CACHED_PIECE = 64
OUTPUT_ROWS = 256
CACHED_PAIRS = 1 << 18
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1


class PairFits(dict):
    """Whether one token can follow another in an encoding, by ``left << ID_BITS | right``; worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]) -> None:
        self.ranks, self.tokens = ranks, tokens
        self.ends, self.starts = {}, {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that lie at one side of ``token`` while it is merged, each with the rank of the merge that ends it."""
        parts, edge = [token[i : i + 1] for i in range(len(token))], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, float("inf")), i) for i, (a, b) in enumerate(pairwise(parts)))
            before = parts[side]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if parts[side] != before:
                edge.append((before, rank))
        return [*edge, (token, float("inf"))]

    def __missing__(self, key: int) -> bool:
        left, right = key >> ID_BITS, key & ID_MASK
        if left not in self.ends:
            self.ends[left] = self._edge(self.tokens[left], -1)
        if right not in self.starts:
            self.starts[right] = self._edge(self.tokens[right], 0)
        ends, starts, i, j = self.ends[left], self.starts[right], 0, 0
        # Both lists end with infinity, so the right one never runs out first.
        while i < len(ends):
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            joint = self.ranks.get(a + b)
            # Of equal ranks the leftmost pair is merged first.
            if joint is not None and joint < a_ends and joint <= b_ends:
                break
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)
        fits = i == len(ends)
        if len(self) >= CACHED_PAIRS:
            self.clear()
        self[key] = fits
        return fits


class Vocabulary:
    """Tokens by id, a search for all tokens in a text, and which tokens can follow each other.

    Every token must be what its own bytes are merged to, and of higher rank than its parts, as
    in vocabularies learnt by merging; a token that isn't can only stand for a whole piece.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fits = PairFits(ranks, self.tokens)
        self.search = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.search.add_word(token.decode("latin-1"), (rank, len(token)))
        self.search.make_automaton()


class PrefixTable:
    """The last token of every beginning of a byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, "", array("i", [-1])
        self.append(data)

    def _fill(self, stop: int) -> None:
        """Find the last tokens of all beginnings up to ``stop`` bytes."""
        known, last, fits = len(self.last), self.last, self.vocabulary.fits
        last.extend([-1] * (stop + 1 - known))
        for at, (token, length) in self.vocabulary.search.iter(self.data, max(0, known - self.vocabulary.longest), stop):
            end = at + 1
            if end >= known and last[end] < 0 and (end == length or fits[last[end - length] << ID_BITS | token]):
                last[end] = token

    def append(self, data: bytes) -> None:
        """Add ``data`` at the end; nothing before it is worked out again."""
        self.data += data.decode("latin-1")
        self._fill(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``; returns how many bytes were worked out again.

        A last token depends on as many bytes as the longest token has, so once
        that many agree with the old ones, all that follow do.
        """
        old, longest = self.last[stop + 1 :], self.vocabulary.longest
        self.data = self.data[:start] + data.decode("latin-1") + self.data[stop:]
        self.last = self.last[: start + 1]
        edited = start + len(data)
        end = edited
        self._fill(end)
        while end < len(self.data):
            end = min(len(self.data), end + longest)
            self._fill(end)
            if self.last[-longest:] == old[: end - edited][-longest:]:
                self.last.extend(old[end - edited :])
                break
        return end - start

    def ids(self) -> list[int]:
        """Token ids of the whole string."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class PieceIds(dict):
    """Ids of text pieces as bytes, worked out when first asked for.

    Pieces in use stay known: when the newer half is full it becomes the older one,
    and pieces that are found there move back.
    """

    def __init__(self, vocabulary: Vocabulary, limit: int = CACHE_BYTES) -> None:
        self.vocabulary, self.half, self.older, self.size = vocabulary, limit // 2, {}, 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = array("I", [whole] if whole is not None else PrefixTable(self.vocabulary, data).ids()).tobytes()
        if len(piece) <= CACHED_PIECE:
            # A string, its ids and their places in the table take about 200 bytes beside their contents.
            self.size += 200 + 4 * len(piece) + len(ids)
            if self.size > self.half:
                self.older, self.size = dict(self), 0
                self.clear()
            self[piece] = ids
        return ids


def text_pieces(text: str, pattern: regex.Pattern) -> Iterator[list[str]]:
    """The matches of ``pattern`` in order; those of a long text come in several lists."""
    start = 0
    while len(text) - start > TEXT_STEP and (cut := SAFE_CUT.search(text, start + TEXT_STEP)):
        yield pattern.findall(text, start, cut.start())
        start = cut.start()
    yield pattern.findall(text, start)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the lines of a rank file: a token in base 64, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def decode_ids(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that stored token ids stand for; null ids stay null."""

    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
        for rows in batches:
            yield pa.array([None if row is None else b"".join(map(tokens.__getitem__, np.frombuffer(row, "<u4").tolist()))
                            for row in rows.to_pylist()], pa.binary())

    return F.arrow_udf(column, "binary")(ids)


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the one for many languages in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (bytes) for every row of ``docs``.

    ``ranks`` is the content of a rank file. Null texts are empty, and empty texts have no ids. Texts of any length
    are encoded whole, in time proportional to their length. Strings that look like special tokens are ordinary
    text. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, find = Vocabulary(parse_ranks(ranks)), regex.compile(pattern)
        known, token = PieceIds(vocabulary), vocabulary.tokens.__getitem__
        for batch in batches:
            # A few rows at a time, so that their ids don't pile up.
            for first in range(0, batch.num_rows, OUTPUT_ROWS):
                rows = batch.slice(first, OUTPUT_ROWS)
                ids = [b"".join(b"".join(map(known.__getitem__, pieces)) for pieces in text_pieces(text.as_py() or "", find))
                       for text in rows.column(1)]
                decoded = [b"".join(map(token, np.frombuffer(row, "<u4").tolist())) for row in ids]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every row of ``documents``, with digests of its ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, root, "documents"), read_ranks()).select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
