"""Operators that compare documents or pages with each other, and the pipeline."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from promolake.llm import components, repeats, similar, warc
from promolake.llm.components import connected_components
from promolake.llm.hashing import hash_words, spans
from promolake.settings import new_run_folder


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up documents: near copies with ever more changed words, and passages that move around."""
    chance = random.Random(11)
    word = lambda: "".join(chance.choices("abcdefgh", k=4))
    rows, passages = [], [[word() for _ in range(length)] for length in (49, 50, 51, 90)]
    for family in range(12):
        base = [word() for _ in range(chance.choice([6, 40, 150, 400]))]
        for _ in range(6):
            text = list(base)
            for _ in range(chance.randint(0, max(1, len(base) // 25))):
                text[chance.randrange(len(text))] = word()
            if family % 3 == 0:
                at = chance.randrange(len(text))
                text[at:at] = chance.choice(passages)
            rows.append((len(rows), " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string"), rows


def shingles(text: str | None) -> set:
    tokens = (text or "").lower().split()
    return {tuple(tokens[k : k + 5]) for k in range(max(1, len(tokens) - 4))} if tokens else set()


@pytest.mark.parametrize(("tile", "block"), [(5000, 4 << 20), (2, 500)])
def test_groups_of_similar_documents_equal_brute_force(copies, tile, block, monkeypatch):
    monkeypatch.setattr(similar, "TILE_SETS", tile)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", block)
    docs, rows = copies
    sets, group = {key: shingles(text) for key, text in rows}, {key: key for key, _ in rows}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {key: low if found == high else found for key, found in group.items()}
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar.group_similar(docs).collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}
    assert 12 < len(set(group.values())) < len(rows)


def test_odd_documents_are_grouped(odd_docs, no_docs):
    found = sorted((row.doc_id or 0, row.component_id or 0) for row in similar.group_similar(odd_docs).collect())
    pairs = [(0, 0), (0, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (9, 9), (10, 9), (11, 11)]
    assert found == pairs
    assert similar.group_similar(no_docs).count() == 0


def test_components_join_chains_and_cycles(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100)


def test_components_end_when_nothing_changes(spark, monkeypatch):
    rounds, saved = [], components.saved

    def spread(df, label):
        rounds.append(label)
        # Many files, so that their rows come in another order each time.
        return saved(df.repartition(40), label)

    monkeypatch.setattr(components, "saved", spread)
    stars = spark.range(4000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    assert connected_components(stars).count() == 4000
    assert rounds == ["edges", "stars"]


def without_repeats(rows: list[tuple], window: int) -> dict:
    first, kept = {}, {}
    for key, text in sorted(rows):
        tokens = text.split()
        starts = [tuple(tokens[k : k + window]) for k in range(len(tokens) - window + 1)]
        gone = {k + j for k, found in enumerate(starts) if first.setdefault(found, key) < key for j in range(window)}
        kept[key] = " ".join(token for k, token in enumerate(tokens) if k not in gone)
    return kept


@pytest.mark.parametrize("crowded", [500, 1])
def test_repeated_passages_equal_brute_force(copies, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    docs, rows = copies
    found = {row.doc_id: row.kept for row in repeats.remove_repeats(docs.withColumn("kept", F.lit(1))).collect()}
    assert found == without_repeats(rows, 50)
    assert any(found[key] != text for key, text in rows)


def test_a_frequent_passage_takes_one_row_a_document(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 20)
    chance = random.Random(8)
    word = lambda: "".join(chance.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(70))
    around = lambda: " ".join(word() for _ in range(60))
    sizes, divide = [], repeats.divide_crowd

    def watched(crowd, window):
        parts = divide(crowd, window)
        sizes.append((crowd.count(), parts.where("known").count()))
        return parts

    monkeypatch.setattr(repeats, "divide_crowd", watched)
    for copies in (60, 240):
        sizes.clear()
        rows = [(k, f"{around()} {passage} {around()}") for k in range(copies)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert {row.doc_id: row.kept for row in repeats.remove_repeats(docs).collect()} == without_repeats(rows, 50)
        # The passage's windows have few names, each of them one row in a document.
        assert len(sizes) == 1
        assert copies <= sizes[0][0] <= 8 * copies
        assert sizes[0][1] <= sizes[0][0]


def test_a_line_printed_many_times_takes_few_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 20)
    chance = random.Random(12)
    word = lambda: "".join(chance.choices("abcdefgh", k=5))

    def lowest_run(line: str) -> int:
        data = np.frombuffer((line * repeats.RUN * 2).encode(), np.uint8)
        hashes, _ = hash_words(data, np.array([0, len(data)]))
        return int(spans(hashes, np.arange(3), np.arange(3) + repeats.RUN).min())

    # Windows that reach beyond the lines are named after them as well, so all documents differ there.
    line = min((f"{word()} {word()} {word()} " for _ in range(2000)), key=lowest_run)
    around = lambda: " ".join(word() for _ in range(60))
    sizes, divide = [], repeats.divide_crowd

    def watched(crowd, window):
        parts = divide(crowd, window)
        sizes.append((crowd.count(), parts.count()))
        return parts

    monkeypatch.setattr(repeats, "divide_crowd", watched)
    rows = [(k, f"{around()} {line * (100 + k % 3)}{around()}") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: row.kept for row in repeats.remove_repeats(docs).collect()} == without_repeats(rows, 50)
    assert sizes
    assert sum(crowd + parts for crowd, parts in sizes) <= 15 * len(rows)


def test_repeating_words_and_branching_passages_are_divided(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 1)
    chance = random.Random(9)
    # Few different words: runs come again within a window, and passages part at many places.
    base = " ".join(chance.choices("ab", k=120)).split()
    rows = [(0, "x " * 130), (1, "y " + "x " * 90), (2, "x y " * 60), (3, "z " + "x y " * 70)]
    for key in range(4, 40):
        cut = chance.randrange(20, 100)
        text = base[:cut] + chance.choices("ab", k=chance.randint(0, 2)) + base[cut - chance.randint(0, 3) :]
        rows.append((key, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: row.kept for row in repeats.remove_repeats(docs).collect()} == without_repeats(rows, 50)


def test_repeats_in_odd_documents(odd_docs, no_docs):
    found = repeats.remove_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    removed = {row.doc_id: row.n_removed for row in found if row.doc_id}
    assert removed == dict.fromkeys(range(1, 12), 0) | {2: 70, 3: 70, 8: 30_000}
    assert all(row.n_removed == 0 for row in found if row.doc_id is None)
    assert repeats.remove_repeats(no_docs).count() == 0


PAGES = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark):
    same = "<p>é" + "long page " * 200
    rows = [(1, "http://a/1", same), (2, None, same), (3, "http://a/3\r\n", same), (4, "u", "short"), (5, "u", "short")]
    rows += [(6, "u", None), (7, "u", ""), (None, "u", same)]
    pages = warc.find_revisits(spark.createDataFrame(rows, PAGES).withColumn("refers_to", F.lit(0)))
    written = warc.write_archives(pages, new_run_folder(spark, "test"))
    found = {row.page_id: row for row in warc.read_archives(written).collect()}
    assert {key: row.refers_to for key, row in found.items()} == dict.fromkeys([None, 3, 4, 5, 6, 7]) | {1: 3, 2: 3}
    assert {row.payload_digest for key, row in found.items() if key in (1, 2, 3, None)} == {found[3].payload_digest}
    assert all(found[key].html == (None if found[key].refers_to else html or "") for key, _, html in rows)
    assert found[1].payload_bytes == len(same.encode()) and found[3].url == "http://a/3%0D%0A"
    empty = warc.write_archives(pages.limit(0), new_run_folder(spark, "test"))
    assert warc.read_archives(empty).count() == 0


@pytest.mark.parametrize(("pages", "words"), [(300, 300), (5, 50_000), (1, 250_000)])
def test_archives_start_with_their_dictionary(spark, tmp_path, pages, words):
    chance = random.Random(2)
    record = lambda k: warc.record(k, "http://example.com/", " ".join(chance.choices(["alpha", "beta", "gamma"], k=words)), None, "2020-01-01T00:00:00Z")
    path, count, _ = warc.write_archive(str(tmp_path), iter([record(k) for k in range(pages)]))
    with open(path, "rb") as file:
        assert int.from_bytes(file.read(4), "little") == warc.DICTIONARY_FRAME
    assert count == pages == len(list(warc.read_archive(path)))


ARTICLE = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
<div class="cookie-notice">Accept</div><article><h1>A &amp; B</h1><p>One <b>bo</b>ld<p class="ad">Buy<p>Two&nbsp;
three<br>four<script>var x = "</p>";</script><form>Mail</form><section id="comments">Nice!</section></article>
<aside>More</aside><footer>&copy;</footer>"""


def test_every_stage_takes_odd_and_empty_documents(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, docs, "").cache()
            assert after.count() <= 3 * docs.count()
            assert name == "token ids" or after.columns == docs.columns


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None, "s", 10), (2, "12 !", None, "s", 4), (3, None, None, "s", None), (4, "more", None, "s", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    after = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((row.doc_id, row.lang) for row in after) == [(1, None), (4, None)]


def test_a_document_without_an_id_links_its_neighbours(spark):
    words = [f"w{k}" for k in range(220)]
    rows = [(1, " ".join(words[:200])), (None, " ".join(words[10:210])), (None, " ".join(words[10:210])), (3, " ".join(words[20:220]))]
    found = similar.group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (0, 1), (1, 1), (3, 1)]


def test_near_copies_give_few_links(spark):
    """2,000 texts that differ in one word each need 1,999 links; tiles must not multiply them."""
    words = [f"w{k}" for k in range(120)]
    rows = [(k, " ".join([*words[: k % 120], f"x{k}", *words[k % 120 :]])) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    described = similar.describe(docs, "doc_id", "text", 5, similar.count_shingles(docs, "text", 5))
    links = similar.candidate_links(similar.tiles_of(described), described)
    assert 1999 <= links.count() < 2 * 1999
    assert {r.component_id for r in similar.group_similar(docs).collect()} == {0}


def test_archive_keeps_its_whole_first_sample(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    chance = random.Random(1)
    records = iter([warc.record(k, None, " ".join(chance.choices("abcdefg", k=400_000)), None, "2020-01-01T00:00:00Z") for k in range(5)])
    found = []
    for _ in range(5):
        path, count, _ = warc.write_archive(str(tmp_path), records)
        found += [row[0] for row in warc.read_archive(path)]
    assert found == list(range(5))
