"""Operators that work on ids, sizes and texts one by one."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from promolake.llm import fingerprints, language, mixing, pieces, rules, sharding


def test_shards_hold_equally_many_rows_in_gapless_slots(spark, odd_docs, no_docs):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard"))
    slots = defaultdict(list)
    for row in sharding.assign_shards(rows, "doc_id", 16).collect():
        slots[row.shard].append(row.slot)
    assert {len(found) for found in slots.values()} == {62, 63}
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.assign_shards(odd_docs.select("doc_id"), "doc_id", 3).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs.select("doc_id"), "doc_id", 3).count() == 0


def test_a_new_shard_moves_few_keys(spark):
    rows = spark.range(4000).withColumnRenamed("id", "key")
    before, after = (
        {r.key: r.shard for r in sharding.assign_shards(rows, "key", shards, slack=0.25).collect()} for shards in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < 4000 * 0.2
    assert max(Counter(before.values()).values()) <= 1.25 * 4000 / 16 + 1


def test_one_frequent_key_is_dealt_over_the_shards(spark):
    rows = spark.range(900).select(F.lit(1).alias("key"), F.col("id").alias("salt"))
    found = Counter(r.shard for r in sharding.assign_shards(rows, "key", 4, spread_by=["salt"]).collect())
    assert sorted(found.values()) == [225] * 4


def test_water_filling_caps_and_shares_the_rest():
    sizes = {"a": 10, "b": 1000, "c": 2000, "empty": 0}
    targets = mixing.water_fill(sizes, dict.fromkeys(sizes, 1), 3)
    assert targets["a"] == 30 and targets["empty"] == 0
    assert targets["b"] == targets["c"] == pytest.approx((3010 - 30) / 2)


def test_sources_come_within_half_a_document_of_their_targets(spark, odd_docs, no_docs):
    rows = spark.range(3000).selectExpr("id as key", "if(id < 2000, 'big', if(id % 7 = 0, null, 'small')) as source", "id % 50 as size")
    found = mixing.mix_sources(rows.withColumn("copies", F.lit(9)), "key", "source", "size").collect()
    taken, target = Counter(), {}
    for row in found:
        taken[row.source] += row.copies * row["size"]
        target[row.source] = row.target
        assert 0 <= row.copies <= 3
    assert len(target) == 3 and all(abs(taken[source] - target[source]) <= 25 for source in target)
    sized = odd_docs.select("doc_id", "source", F.length("text").alias("size"))
    assert mixing.mix_sources(sized, "doc_id", "source", "size").count() == odd_docs.count()
    assert mixing.mix_sources(no_docs.select("doc_id", "source", "n_chars"), "doc_id", "source", "n_chars").count() == 0


def sample_text(letters: str, seed: int, words: int = 60) -> str:
    """A made-up text whose words use a few fixed syllables of the letters."""
    syllables = [a + b for a in letters for b in letters[::2]]
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(syllables, k=chance.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart_on_new_texts(spark):
    tongues = {"north": "abcdef", "south": "éfghia", "west": "jklmab"}
    rows = [(k, sample_text(letters, k), tongue) for tongue, letters in tongues.items() for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 40"), "text", "lang")
    found = language.identify(docs.where("doc_id >= 40"), "text", model).collect()
    assert all(row.lang == row.lang_pred and 0 < row.score <= 1 for row in found)


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    model = language.train(odd_docs, "text", "lang")
    found = [(row.text, row.lang_pred, row.score) for row in language.identify(odd_docs, "text", model).collect()]
    assert len(found) == odd_docs.count()
    for text, guess, score in found:
        assert (guess == "und" and score == 0) == (not any(c.isalpha() for c in text or ""))
    assert language.identify(no_docs, "text", model).count() == 0
    untaught = language.identify(odd_docs, "text", language.train(no_docs, "text", "lang"))
    assert {row.lang_pred for row in untaught.collect()} == {"und"}


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_on_random_texts(model_path):
    model, library = pieces.PieceModel(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    chance = random.Random(3)
    letters = "aeéñ  ▁\n\t\rthinger你好😀{};<0x0A>"
    texts = ["".join(chance.choices(letters, k=chance.randint(0, 60))) for _ in range(4000)]
    for text in [*texts, "a" * 3000, "  " * 99, " ", "你" * 99, "</s>"]:
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == library.decode(ids.tolist())


def test_pieces_of_odd_documents_decode_to_their_texts(odd_docs, no_docs, model_path):
    model = pieces.PieceModel(model_path)
    encoded = pieces.encode_texts(odd_docs.withColumn("ids", F.lit("old")), "text", model)
    for row in pieces.decode_ids(encoded, "ids", model).collect():
        assert row.decoded == (row.text or "")
    assert pieces.encode_texts(no_docs, "text", model).count() == 0
    stepwise = pieces.decode_ids(encoded, "ids", model).select("doc_id", "ids", "decoded").collect()
    at_once = pieces.round_trip(odd_docs, "text", model).select("doc_id", "ids", "decoded").collect()
    assert sorted(map(repr, at_once)) == sorted(map(repr, stepwise))
    assert pieces.round_trip(no_docs, "text", model).count() == 0


def counted(text: str | None) -> tuple[int, ...]:
    tokens = (text or "").split()
    lines = [line for line in (text or "").split("\n") if line.strip()]
    windows = [tuple(tokens[k : k + 3]) for k in range(len(tokens) - 2)]
    often = Counter(windows)
    inside = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    symbols = sum(c in rules.SYMBOLS for c in text or "")
    return len(tokens), sum(map(len, tokens)), symbols, len(lines) - len(set(lines)), len(inside)


def test_text_statistics_equal_a_plain_count(spark, odd_docs):
    chance = random.Random(4)
    texts = ["".join(chance.choices(["a", "b", "é#", " ", " ", "\n", "*"], k=chance.randint(0, 40))) for _ in range(500)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").union(odd_docs.select("text"))
    for row in rules.text_statistics(rows, "text").collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counted(row.text)


def test_learned_rules_reject_poor_rows_they_have_not_seen(spark):
    chance = random.Random(6)
    rows = []
    for _ in range(900):
        noise, length = chance.random(), chance.random()
        rows.append((noise, length, int(noise > 0.7 or (length < 0.2 and noise > 0.3))))
    found = rules.learn(rows[:600], ["noise", "length"])
    held = spark.createDataFrame(rows[600:], "noise double, length double, poor int")
    right = held.where(rules.first_rule(found).isNotNull() == (F.col("poor") == 1)).count()
    assert len(found) >= 2 and right >= 0.95 * 300
    assert rules.learn([], ["noise"]) == [] == rules.learn([(0.5, 0)] * 9, ["noise"])


def test_fingerprints_follow_the_votes(spark, odd_docs):
    rows = odd_docs.withColumn("_row", F.monotonically_increasing_id())
    found = fingerprints.fingerprint_texts(rows, "text", ["text"]).collect()
    assert len({row.fingerprint for row in found if not (row.text or "").strip()}) == 1
    hashes = spark.sql("select xxhash64('a','b','c') x, xxhash64('b','c','d') y, xxhash64('c','d','e') z").first()
    expected = sum(1 << bit for bit in range(64) if sum((h >> bit) & 1 for h in hashes) > 1.5)
    own = fingerprints.fingerprint_texts(spark.createDataFrame([("a b\nc d e",)], "text string"), "text", ["text"]).first()
    assert own.fingerprint % (1 << 64) == expected


def test_block_tables_find_every_pair_within_the_radius(spark):
    chance = random.Random(8)
    base = [chance.getrandbits(64) for _ in range(20)]
    values = base + [b ^ sum(1 << k for k in chance.sample(range(64), chance.randint(1, 5))) for b in base for _ in range(5)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "f long")
    found = {(row.a, row.b) for row in fingerprints.within_radius(frame, "f", 3).collect()}
    near = lambda a, b: a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3
    assert found == {(a, b) for a in signed for b in signed if near(a, b)}


def test_the_next_text_comes_from_the_next_lower_id(spark):
    rows = [(k * k - 50, f"text {k}") for k in range(90)]
    found = fingerprints.with_next(spark.createDataFrame(rows, "id long, text string"), "id", "text", per_level=8)
    following = {row.text: row._next for row in found.where("not _copy").collect()}
    texts = [text for _, text in sorted(rows, reverse=True)]
    assert following == dict(zip(texts, [*texts[1:], texts[0]], strict=True))


def plain_phrases(text: bytes, sample: bytes) -> int:
    """Cut the text into the longest pieces that the sample has; an unknown symbol opens a new one."""
    piece, count = b"", min(1, len(text))
    for at in range(len(text)):
        symbol = text[at : at + 1]
        if piece + symbol in sample:
            piece += symbol
        else:
            piece, count = symbol if symbol in sample else b"", count + 1
    return count


def test_phrases_reach_over_any_distance():
    chance = random.Random(4)
    samples = {name: "".join(chance.choices(letters, k=3000)) for name, letters in (("one", "ab "), ("two", "abc "))}
    model = language.LanguageModel(samples)
    texts = ["".join(chance.choices("abc ", k=size)) for size in (1, 40, 511, 512, 513, 5000)] + [samples["one"][:2000], ""]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = model.phrases(data, np.cumsum([0, *map(len, texts)]))
    expected = [[plain_phrases(t.encode(), samples[name].encode()) for name in ("one", "two")] for t in texts]
    assert found.astype(int).tolist() == expected


def test_long_words_are_not_remembered():
    model = pieces.PieceModel(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    chance = random.Random(6)
    texts = ["".join(chance.choices("日本語文字列", k=4000)) for _ in range(5)]
    assert [model.encode(t).tolist() for t in texts] == library.encode(texts)
    assert sum(map(len, model.known)) < 1000
