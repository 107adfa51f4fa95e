"""Stores documents as token ids in compressed segments that can be read one document at a time.

A segment is one row: the documents' frames end to end, with the offset of each.
A frame holds one document's ids as little-endian unsigned 32-bit integers,
compressed on its own with a dictionary shared by the whole store. Small
documents compress well that way and can be read without their neighbours.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialframe.llm.text import bounded_sample
from trialframe.session import output_dir
from trialframe.sources.tables import read_table

END_ID = 0
SEGMENT_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_ROWS = 1000
SAMPLE_PIECE = 8 << 10
CACHE_BYTES = 128 << 20
# A string, its ids and their places in the table, beside their contents.
WORD_BYTES = 200
WORDS_PER_CALL = 100

ENCODE_ROWS = 1024

SEGMENT_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())), ("frames", pa.binary()),
])
SEGMENTS = ("part int, start bigint, tokens bigint, first_id bigint, last_id bigint, dictionary string, "
            "doc_ids array<bigint>, offsets array<int>, frames binary")
# A blank inside or at the end of a longer run of blanks: there a word's ids depend on what precedes it.
LONG_BLANK = re.compile(r"\s (?:\s|\Z)")
# Found faster, and in every text that has the above.
DOUBLE_BLANK = re.compile(r" (?:\s|\Z)")


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer always cuts before a single space, so the words that follow
    single spaces have the same ids in every text. Texts with longer runs of
    blanks or with the tokenizer's special strings are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores.
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        groups = [" " + " ".join(words[i : i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(encoding.ids for encoding in found), "<u4")
        cuts = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
        self.words.update(zip(words, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        plain = [not (DOUBLE_BLANK.search(t) and LONG_BLANK.search(t) or any(s in t for s in self.special)) for t in texts]
        split = [t.split(" ") if p else [] for t, p in zip(texts, plain, strict=True)]
        # Words in use stay known: they move back from the older half of the cache.
        if self.size > CACHE_BYTES // 2:
            self.words, self.older, self.size = {}, self.words, 0
        new = set().union(*(s[1:] for s in split)) - self.words.keys()
        self.size += sum(map(len, new)) * 4 + len(new) * WORD_BYTES
        back = new & self.older.keys()
        self.words.update((w, self.older[w]) for w in back)
        self._learn([w for w in new - back if w])
        self.words[""] = self._whole(" ")
        get = self.words.__getitem__
        return [self._whole(s[0]) + b"".join(map(get, s[1:])) if p else self._whole(t)
                for t, p, s in zip(texts, plain, split, strict=True)]


def train_dictionary(docs: DataFrame, tokenizer_json: str, rows: int = SAMPLE_ROWS) -> bytes:
    """Compression dictionary from the id arrays of about ``rows`` documents; empty if they hold too little."""
    texts = [r[0] for r in bounded_sample(docs.where("text is not null").select("doc_id", "text"), "doc_id", rows).select("text").toLocalIterator()]
    ids = b"".join(WordEncoder(tokenizer_json).encode(texts))
    pieces = [ids[i : i + SAMPLE_PIECE] for i in range(0, len(ids), SAMPLE_PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_store(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) under ``path`` in ascending ``doc_id`` order.

    Null texts are empty, a null ``doc_id`` comes first, and rows that repeat a
    ``doc_id`` follow one another. Every document ends with id 0. ``path/segments``
    holds the segments and ``path/dictionary`` the shared dictionary with its hash.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_json)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, content binary").write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words and ids refer to nothing, so searching them for reference cycles is wasted time.
        gc.disable()
        try:
            yield from segments(batches)
        finally:
            gc.enable()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compress = zstandard.ZstdCompressor(**shared).compress
        end = np.array([END_ID], "<u4").tobytes()
        part, start, tokens = TaskContext.get().partitionId(), 0, 0
        ids, offsets, frames = [], [0], []

        def segment() -> pa.RecordBatch:
            row = {"part": part, "start": start, "tokens": tokens, "first_id": ids[0], "last_id": ids[-1],
                   "dictionary": name, "doc_ids": ids, "offsets": offsets, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], SEGMENT_SCHEMA)

        for batch in batches:
            for first in range(0, batch.num_rows, ENCODE_ROWS):
                rows = batch.slice(first, ENCODE_ROWS)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for doc_id, data in zip(rows.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    ids.append(doc_id)
                    frames.append(compress(data + end))
                    offsets.append(offsets[-1] + len(frames[-1]))
                    tokens += len(data) // 4 + 1
                    if offsets[-1] >= SEGMENT_BYTES:
                        yield segment()
                        start, tokens = start + tokens, 0
                        ids, offsets, frames = [], [0], []
        if ids:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, SEGMENTS).write.parquet(f"{path}/segments")


def read_token_store(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit integers) of stored documents.

    ``start`` counts the ids of all documents before. With ``doc_id``, only
    segments that may hold that document are read and only its frame is decompressed.
    """
    contents = {r["hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    # One row per written partition, so the running total is small.
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    before = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("before"))
    if doc_id is not None:
        segments = segments.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    placed = segments.join(before, "part").select((F.col("before") + F.col("start")).alias("start"), "dictionary", "doc_ids", "offsets", "frames")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(c)) if c else zstandard.ZstdDecompressor()
                   for name, c in contents.items()}
        for batch in batches:
            for row in batch.to_pylist():
                reader, start, found = readers[row["dictionary"]], row["start"], []
                for key, (a, b) in zip(row["doc_ids"], pairwise(row["offsets"]), strict=True):
                    frame = row["frames"][a:b]
                    if doc_id is None or key == doc_id:
                        found.append({"doc_id": key, "start": start, "ids": reader.decompress(frame)})
                    start += zstandard.frame_content_size(frame) // 4
                yield pa.RecordBatch.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]))

    return placed.mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def store_and_check(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Store ``docs`` and read the files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document."""
    spark = docs.sparkSession
    path = output_dir(spark, "token_store")
    write_token_store(docs, path, read_tokenizer(tokenizer))
    return read_token_store(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token store of all ``documents``, with the place and checksum of each as read back."""
    return store_and_check(read_table(spark, root, "documents"))
