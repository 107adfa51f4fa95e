"""Byte-pair encoding against a public library, and tables of last tokens after appends and edits."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from trialframe.llm import byte_pairs

PARTS = ["a", "the", "ing", "er", " ", "  ", "\n", "\t", "é", "漢字", "ия", "12", "'s", "'ll", "…", "-", "----", "ß", "<|endoftext|>", "\U0001f600"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def public(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randrange(25))) for _ in range(n)]


def test_documents_encode_as_the_public_library_does_and_decode_back(spark, ranks, public):
    # A long text of words, and one word that is as long as a book.
    long = " ".join(made_up_texts(60_000))
    texts = [None, "", "x", "x", long, "schön" * 60_000, *made_up_texts(500)]
    rows = [(i if i != 3 else None, text, "e", 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `meta.url` string, ids int").repartition(4)
    found = byte_pairs.encode_and_decode(docs, ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[3 if row.doc_id is None else row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    stored = byte_pairs.encode_and_decode(docs, ranks).select("decoded", byte_pairs.decode_ids("ids", ranks).alias("again"))
    assert stored.where("decoded = again").count() == len(texts)
    assert byte_pairs.encode_and_decode(docs.limit(0), ranks).count() == 0


def test_tables_follow_appends_and_edits(ranks):
    vocabulary, draw = byte_pairs.Vocabulary(byte_pairs.parse_ranks(ranks)), random.Random(5)
    table = byte_pairs.PrefixTable(vocabulary)
    for text in made_up_texts(60):
        table.append(text.encode())
    assert table.ids() == byte_pairs.PrefixTable(vocabulary, table.data.encode("latin-1")).ids()
    near = []
    for _ in range(200):
        start = draw.randrange(len(table.data))
        stop = min(len(table.data), start + draw.randrange(6))
        data = "".join(draw.choices(PARTS, k=draw.randrange(3))).encode()
        text = table.data.encode("latin-1")
        expected = text[:start] + data + text[stop:]
        redone = table.replace(start, stop, data)
        fresh = byte_pairs.PrefixTable(vocabulary, expected)
        assert table.data == fresh.data and table.last == fresh.last
        near.append(redone <= len(data) + 4 * vocabulary.longest)
    assert sum(near) > 0.9 * len(near)
    assert b"".join(vocabulary.tokens[i] for i in table.ids()) == table.data.encode("latin-1")


def test_words_in_use_stay_known(ranks):
    known = byte_pairs.PieceIds(byte_pairs.Vocabulary(byte_pairs.parse_ranks(ranks)), limit=20_000)
    for i in range(500):
        assert known[" word"] == known[" word"]
        known[f" w{i}"], known["long" * 100]
        assert known.size <= 10_000 and " word" in known.keys() | known.older.keys()
