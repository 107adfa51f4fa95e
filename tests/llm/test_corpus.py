"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_root
from trialframe.llm import (
    chat, decontaminate, language, mixing, neighbours, quality, secret_scan, simhash, token_store,
)
from trialframe.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ka lo mi ru te sa no vi du pe".split()


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}" if i % 5 else None, len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_components_are_smallest_reachable(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 20), (5, 5), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {2: 1, 3: 1, 8: 7, 9: 7, 20: 7}


def test_fingerprint_matches_definition():
    for text in ("", "One", "one TWO", prose(1, 40), "É é  x\x1cy\tz " * 9):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) == expected


def test_near_duplicate_groups_match_all_pairs(spark):
    base = prose(2, 400)
    texts = [base, base, base + " ka", base.replace("ka", "lo", 1), prose(3, 50), None, "", "x", prose(4, 400)]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r.component_id for i, r in rows.items()} == group
    assert group[1] == 0 and group[6] == 5
    assert {r.doc_id for r in simhash.keep_first_of_group(docs).collect()} == {i for i in group if group[i] == i}


def test_shard_links_connect_all_close_values():
    draw = random.Random(5)
    values = list({v ^ (1 << draw.randrange(12)) ^ (1 << draw.randrange(12)) for v in (0, 4095 << 40) for _ in range(60)})
    links = simhash.shard_links(values, 2)
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    assert len(links) == len(values) - 2


def test_word_encoder_equals_tokenizer():
    encoder, draw = token_store.WordEncoder(token_store.read_tokenizer()), random.Random(6)
    parts = ["a", "The", "it's", " ", "  ", "\n", "\t", " ", ".", "é", "漢", "12", "<|endoftext|>", "\r\n", "_"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)]
    assert encoder.encode(texts) == [encoder._whole(t) for t in texts]


def test_token_store_round_trip(spark, tmp_path):
    texts = [prose(i, 30 * i) for i in range(12)] + [None, ""]
    path = str(tmp_path / "store")
    token_store.write_token_store(documents(spark, texts).repartition(3), path, token_store.read_tokenizer())
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for row, text in zip(token_store.read_token_store(spark, path).sort("doc_id").collect(), texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    one = token_store.read_token_store(spark, path, doc_id=3).collect()
    assert [r.doc_id for r in one] == [3]


def test_mix_meets_targets(spark):
    docs = documents(spark, [prose(i, 5 + i % 40) if i % 17 else None for i in range(900)])
    mixing_rows = mixing.mix(docs).groupBy("doc_id", "source").count().collect()
    sizes = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    order = sorted({s for s in source.values() if s}) + [None]
    own = {s: sum(sizes[i] for i in sizes if source[i] == s) for s in order}
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * own[s], level * weight[s]) for s in order) < sum(own.values()) else (low, level)
    taken = dict.fromkeys(order, 0)
    for r in mixing_rows:
        assert r["count"] <= 3
        taken[r.source] += r["count"] * sizes[r.doc_id]
    for s in order:
        assert abs(taken[s] - min(3 * own[s], level * weight[s])) <= 45


def test_leaks_exact_edited_and_clean(spark):
    item = prose(7, 40)
    edited = item[:30] + "X" + item[31:90] + item[92:]
    texts = [prose(8, 300) + " é " + item + " " + prose(9, 50), edited.upper(), prose(10, 500), None, "", item[: len(item) // 2]]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "ka"), (None, item)], "item_id bigint, text string")
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(found) == {0, 1}
    assert texts[0][found[0].start : found[0].end] == item and found[0].edits == 0
    assert found[1].edits == 3
    assert {r.doc_id for r in decontaminate.drop_leaking(docs, benchmark).collect()} == {2, 3, 4, 5}


def test_secret_spans_match_scanner(spark, tmp_path):
    # Made-up credentials.
    texts = ["é password: hunter22 token=abc secret = \"zzzzzz\" token: token: abcdefgh", "AKIA" + "B" * 20 + " " + "0af" * 9, None, "", "api-key"]
    texts.append(texts[0])
    versions = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "path bigint, version int, content string")
    first = str(tmp_path / "first")
    found = {r.path: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.scan_history(versions, first).collect()}
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        expected = [("assign", m.start(), m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        expected += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text or "")]
        expected += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]{24,}", text or "")]
        assert found[i] == sorted(expected, key=lambda s: s[1])
    ledger = spark.read.parquet(first)
    again = str(tmp_path / "again")
    repeated = secret_scan.scan_history(versions, again, ledger).collect()
    assert spark.read.parquet(again).count() == 0
    assert {r.path: len(r.findings) for r in repeated} == {i: len(f) for i, f in found.items()}


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns with control strings of several templates.
    texts = ["</s>[INST] ok [/INST]", r"<\|im_end|> <|im_end|>", "<", None]
    rows = [(1, t, "assistant" if t % 2 else "user", text) for t, text in enumerate(texts)]
    digest = chat.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).first()
    whole = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows)
    assert digest.n_turns == 4 and digest.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert digest.loss_sha256 == hashlib.sha256(texts[1].encode()).hexdigest()
    parts = [("text", "see", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    one = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id bigint, turn bigint, role string, content array<{chat.PART}>")).first()
    assert [(a.ref, a.n_tokens) for a in one.attachments] == [("a.png", 4), ("b.wav", 50)]
    assert "".join(p.text for p in one.pieces) == "<|im_start|>user<|im_sep|>see\n<|image|>\n<|audio|><|im_end|>\n"


def test_neighbours_recall_and_ties(spark):
    vectors = np.random.default_rng(13).standard_normal((600, 16)) * np.linspace(0.5, 2, 600)[:, None]
    vectors[300:330] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), "vec_id % 20 = 0", 10, 200).toPandas()
    exact, hits = vectors.astype(np.float32).astype(float), 0
    assert set(found["query_id"]) == set(range(0, 600, 20))
    for query, part in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        nearest = np.lexsort((np.arange(600), -scores))[:10]
        assert len(part) == 10
        hits += len(set(nearest) & set(part["vec_id"]))
    assert hits >= 0.9 * len(found)


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet"))
    model = language.train_language_model(docs.where("doc_id % 2 = 0"))
    rows = docs.where("doc_id % 2 = 1").selectExpr("doc_id id", "text", "cast(null as string) declared", "source host", "source domain", "source suffix")
    found = language.identify_languages(rows, model).join(docs.selectExpr("doc_id id", "lang"), "id").toPandas()
    assert (found["language"] == found["lang"]).mean() > 0.97


def test_language_stage_keeps_prose_only(spark):
    docs = documents(spark, [prose(i, 60) for i in range(20)] + [None, "", "123 456"]).withColumnRenamed("n_chars", "probability")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(20))


# Made-up lines in languages that most test rows aren't in.
OTHER_LANGUAGES = {
    "ru": "В поле за рекой весь день шёл тихий дождь, и дети ждали солнца.",
    "ja": "川の向こうの畑では一日中静かな雨が降り、子どもたちは晴れを待っていた。",
    "pl": "Na polu za rzeką cały dzień padał cichy deszcz, a dzieci czekały na słońce.",
    "it": "Nel campo oltre il fiume cadeva una pioggia leggera e i bambini aspettavano il sole.",
}


@pytest.mark.parametrize("copies", [1, 30])
def test_language_stage_keeps_other_languages(spark, copies):
    rows = [(prose(i, 60), "en") for i in range(40)]
    rows += [(f"{text} {i}", lang) for lang, text in OTHER_LANGUAGES.items() for i in range(copies)]
    good = len(rows)
    rows += [("", "ru"), (None, "ja"), ("12 34", "it"), ("... 5", "en")]
    docs = spark.createDataFrame([(i, text, lang, "s") for i, (text, lang) in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == set(range(good))


def test_stages_keep_columns_of_any_name(spark):
    docs = documents(spark, [prose(i, 60) for i in range(30)])
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(["meta.url", "id", "language", "fingerprint", "component_id", "size", "target", "draw"])])
    benchmark = spark.createDataFrame([(1, prose(99, 40))], "item_id bigint, text string")
    for kept in (language.keep_identified(docs), simhash.keep_first_of_group(docs), decontaminate.drop_leaking(docs, benchmark), mixing.mix(docs)):
        assert kept.columns == docs.columns and kept.where("`meta.url` = 0 and id = 1 and draw = 7").count() == kept.count() > 0


def test_word_cache_is_bounded_and_keeps_words_in_use(monkeypatch):
    monkeypatch.setattr(token_store, "CACHE_BYTES", 100_000)
    encoder = token_store.WordEncoder(token_store.read_tokenizer())
    for i in range(40):
        # Made-up "words" as long as sentences, as in texts without spaces.
        texts = [f"a word {chr(0x4E00 + i) * 200}{j} {chr(0x4E00 + i) * 200}" for j in range(20)]
        assert encoder.encode(texts) == [encoder._whole(t) for t in texts]
        assert " ".join(encoder.words).count("word") == 1
        assert sum(map(len, encoder.words)) + sum(map(len, encoder.older)) < 60_000


def test_quality_agrees_with_labels(spark):
    folder = data_root("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = docs.where("doc_id % 2 = 1")
    found = quality.score_documents(held_out, quality.train_quality_model(docs.where("doc_id % 2 = 0"))).join(labels.where("toxic = 0"), "doc_id").toPandas()
    assert (found["keep"] == (found["quality"] == 1)).mean() > 0.9


def test_toxic_documents_are_found_in_every_language(spark):
    folder = data_root("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality.train_quality_model(docs.where("doc_id % 2 = 0"), labels=labels.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1").join(docs.where("doc_id % 2 = 0").select("text"), "text", "left_anti")
    found = quality.score_documents(held_out, model).join(labels.where("quality = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    kept = found.groupby(["toxic", "lang"])["keep"].mean()
    assert len(kept[1]) == 4 and kept[1].max() < 0.2 and kept[0].min() > 0.9, (model.beginnings, kept)
