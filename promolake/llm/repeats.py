"""Removal of passages that repeat across documents.

A window is so many consecutive words. A word goes if a window that covers it also
starts in a document with a smaller id.

Comparing every text with every other would not scale, so passages are routed first.
Each window is named after the lowest hash among its eight-word runs; equal windows have
equal names, and neighbouring windows mostly share theirs. Such a stretch of windows is a
segment, one row. A segment whose words another document has just so is settled by a
minimum. The others that share a name form a reference shard: its suffix automaton is fed
with one document after another, and the matching statistics of the next one against it
show which of its windows have been there before.

Where so many segments share a name that a shard could outgrow its task, they are first
compared with the segment of the smallest id. Windows that both have are settled. The rest
lies left or right of where the two part, and gets a new name from the words up to there,
so that only segments that go on alike meet again. A passage that repeats the same words over
and over, such as a line printed many times, has few different windows: they take one row,
however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm.arrow import add_columns, slices, utf8
from promolake.llm.automaton import SuffixAutomaton
from promolake.llm.groups import each_group, gathered
from promolake.llm.hashing import find_words, hash_words, spans
from promolake.llm.tables import documents, saved

#: Words in the runs that name windows.
RUN = 8
#: Texts of so many bytes are hashed at once.
TOGETHER = 1 << 19
#: A name shared by more different segments is divided before its segments go to a shard.
CROWDED = 500

SEGMENT = "doc_id long, text_id long, name long, words_id long, start int, windows int"
#: ``further``: the same windows come again and again, without a gap, up to so many words later.
PART = f"{SEGMENT}, anchor int, further int, words binary, known boolean"
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
PART_SCHEMA = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (column.split() for column in PART.split(", "))])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - width + have], values[width - have :]) if width > have else values


def find_segments(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_id, name, words_id, start, windows) for all stretches of windows of one name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in slices(offsets, TOGETHER):
                hashes, first = hash_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                if len(hashes) < window:
                    continue
                at = np.arange(len(hashes) - RUN + 1)
                names = lowest(spans(hashes, at, at + RUN), window - RUN + 1)
                doc = np.repeat(np.arange(b - a), np.diff(first))[: len(names)]
                whole = np.arange(len(names)) + window <= first[1:][doc]
                change = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])
                starts = np.concatenate([[0], np.flatnonzero(change) + 1])
                counts = np.diff(np.append(starts, len(names)))
                starts, counts = starts[whole[starts]], counts[whole[starts]]
                rows = doc[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows + a)),
                        batch.column("text_id").take(pa.array(rows + a)),
                        pa.array(names[starts].view(np.int64)),
                        pa.array(spans(hashes, starts, starts + counts + window - 1).view(np.int64)),
                        pa.array((starts - first[rows]).astype(np.int32)),
                        pa.array(counts.astype(np.int32)),
                    ],
                    ["doc_id", "text_id", "name", "words_id", "start", "windows"],
                )

    return docs.mapInArrow(run, SEGMENT)


def sort_out(segments: DataFrame) -> DataFrame:
    """Segments of names that several documents have, with ``seen`` and ``rivals``.

    ``seen``: a document with a smaller id has the very same segment. ``rivals``: how many
    different segments share the name.
    """
    shared = segments.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    inside = saved(segments.join(shared.select("name"), "name"), "segments")
    firsts = inside.groupBy("name", "words_id").agg(F.min("doc_id").alias("first"))
    rivals = firsts.groupBy("name").agg(F.count(F.lit(1)).alias("rivals"))
    return inside.join(firsts.join(rivals, "name"), ["name", "words_id"]).withColumn("seen", F.col("doc_id") > F.col("first")).drop("first")


def cut_passages(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(name, doc_id, text_id, start, rivals, words) for the wanted segments, words as hashes."""
    cuts = wanted.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("name", "start", "windows", "rivals")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                hashes, _ = hash_words(*utf8(one.column("text")))
                found = one.column("cuts")[0].as_py()
                words = [hashes[cut["start"] : cut["start"] + cut["windows"] + window - 1].tobytes() for cut in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "name": pa.array([cut["name"] for cut in found], pa.int64()),
                        "doc_id": pa.array(one.column("doc_id").to_pylist() * len(found), pa.int64()),
                        "text_id": pa.array(one.column("text_id").to_pylist() * len(found), pa.int64()),
                        "start": pa.array([cut["start"] for cut in found], pa.int32()),
                        "rivals": pa.array([cut["rivals"] for cut in found], pa.int64()),
                        "words": pa.array(words, pa.binary()),
                    }
                )

    return docs.join(cuts, ["doc_id", "text_id"]).mapInArrow(
        run, "name long, doc_id long, text_id long, start int, rivals long, words binary"
    )


def span_id(values: np.ndarray, start: int, end: int) -> int:
    """The hash of one span as a signed number."""
    return int(spans(values[start:end], np.array([0]), np.array([end - start])).view(np.int64)[0])


def part_of(row: dict, name: int, words: np.ndarray, first: int, end: int, anchor: int, window: int, known: bool = False) -> dict:
    """The windows from ``first`` to before ``end`` of a segment as a segment of its own."""
    kept = words[first : end - 1 + window]
    return {
        "doc_id": row["doc_id"],
        "text_id": row["text_id"],
        "name": name,
        "words_id": span_id(kept, 0, len(kept)),
        "start": row["start"] + first,
        "windows": end - first,
        "anchor": anchor - first,
        "further": row["further"],
        "words": kept.tobytes(),
        "known": known,
    }


def same(own: np.ndarray, other: np.ndarray) -> int:
    """How many leading values are equal."""
    size = min(len(own), len(other))
    differ = np.flatnonzero(own[:size] != other[:size])
    return int(differ[0]) if len(differ) else size


def choose_anchors(words: np.ndarray, anchors: np.ndarray, window: int) -> np.ndarray:
    """For each window one of the places in it where the given run starts.

    It is the first, or the last if the window starts amid words that repeat up to the second.
    So all windows that reach into such a repetition from one side have the same anchor. Equal
    windows have theirs at the same word.
    """
    starts = np.arange(len(words) - window + 1)
    first = np.searchsorted(anchors, starts)
    last = np.searchsorted(anchors, starts + window - RUN, "right") - 1
    amid = np.full(len(anchors), -1)
    for k in np.unique(first[first < last]).tolist():
        here, after = anchors[k], anchors[k + 1]
        amid[k] = same(words[max(0, here - window) : here][::-1], words[max(0, after - window) : after][::-1])
    return anchors[np.where((first < last) & (anchors[first] - starts <= amid[first]), last, first)]


def anchor_segments(passages: DataFrame, window: int) -> DataFrame:
    """Cut passages so that all windows of a row have the run that names them at ``anchor``.

    Neighbouring rows of the same words are one, with ``further``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.uint64)
                at = np.arange(len(words) - RUN + 1)
                anchors = np.flatnonzero(spans(words, at, at + RUN).view(np.int64) == row["name"])
                chosen = choose_anchors(words, anchors, window)
                starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
                ends = np.append(starts[1:], len(chosen))
                looks = np.stack([spans(words, starts, ends - 1 + window).view(np.int64), ends - starts, chosen[starts] - starts])
                heads = np.flatnonzero(np.append(True, (looks[:, 1:] != looks[:, :-1]).any(axis=0)))
                further = starts[np.append(heads[1:], len(starts)) - 1] - starts[heads]
                for first, end, more in zip(starts[heads].tolist(), ends[heads].tolist(), further.tolist(), strict=True):
                    found.append(part_of(row | {"further": more}, row["name"], words, first, end, int(chosen[first]), window))
            yield pa.RecordBatch.from_pylist(found, PART_SCHEMA)

    return passages.mapInArrow(run, PART).drop("known")


def divide_crowd(crowd: DataFrame, window: int) -> DataFrame:
    """Compare anchored segments with the one of their name that has the smallest id.

    Returns their parts, with ``known`` for windows that this smallest id has too. The other
    parts are named after the words from the anchor to the first that differs. Equal windows
    differ from the first segment at the same word, so they get equal names again. That name
    takes one word more than all its segments shared before, so dividing comes to an end.
    """
    first = F.min(F.struct("doc_id", "words_id", "anchor", "words")).alias("first")
    firsts = saved(crowd.groupBy("name").agg(first), "firsts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                words, anchor, first = np.frombuffer(row["words"], np.uint64), row["anchor"], row["first"]
                other = np.frombuffer(first["words"], np.uint64)
                left = same(words[:anchor][::-1], other[: first["anchor"]][::-1])
                right = same(words[anchor:], other[first["anchor"] :])
                # Windows before ``begin`` hold the word that differs on the left, those from ``end`` the one on the right.
                begin, end = min(row["windows"], max(0, anchor - left)), min(row["windows"], anchor + right - window + 1)
                if begin > 0:
                    name = ~span_id(words, anchor - left - 1, anchor + RUN)
                    found.append(part_of(row, name, words, 0, begin, anchor, window))
                if begin < end and row["doc_id"] > first["doc_id"]:
                    found.append(part_of(row, row["name"], words, begin, end, anchor, window, known=True))
                if max(begin, end) < row["windows"]:
                    name = span_id(words, anchor, anchor + right + 1)
                    found.append(part_of(row, name, words, max(begin, end), row["windows"], anchor, window))
            yield pa.RecordBatch.from_pylist(found, PART_SCHEMA)

    return crowd.join(firsts, "name").mapInArrow(run, PART)


def match_shards(passages: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_id, start, end) of words in windows that an earlier document of the shard has."""
    columns = ["name", "doc_id", "text_id", "start", "further", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in each_group(batches, "name"):
            known, found = SuffixAutomaton(), []
            rows = zip(*(shard.column(name).to_pylist() for name in columns[1:]), strict=True)
            for _, same in groupby(rows, key=lambda row: row[0]):
                fresh = []
                for doc_id, text_id, start, further, words in same:
                    symbols = np.frombuffer(words, np.int64).tolist()
                    ends = [at + 1 for at, size in enumerate(known.matches(symbols)) if size >= window]
                    found += [(doc_id, text_id, start + end - window, start + end + further) for end in ends]
                    if len(ends) < len(symbols) - window + 1:
                        fresh.append(symbols)
                for number, symbols in enumerate(fresh):
                    # A symbol that no text has keeps passages apart.
                    known.feed([*symbols, (doc_id, number)])
            if found:
                doc_ids, text_ids, starts, ends = zip(*found, strict=True)
                arrays = [pa.array(doc_ids, pa.int64()), pa.array(text_ids, pa.int64()), pa.array(starts, pa.int32())]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(ends, pa.int32())], ["doc_id", "text_id", "start", "end"])

    sorted_rows = gathered(passages.select(*columns), "name", ["doc_id", "text_id", "start"])
    return sorted_rows.mapInArrow(run, "doc_id long, text_id long, start int, end int")


def repeated_words(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_id, start, end) of words in windows that a document with a smaller id has."""

    def covered(segments: DataFrame) -> DataFrame:
        end = F.col("start") + F.col("further") + F.col("windows") + window - 1
        return segments.select("doc_id", "text_id", "start", end.alias("end"))

    segments = saved(sort_out(saved(find_segments(texts, window), "windows")), "repeats")
    gone = covered(segments.where("seen").withColumn("further", F.lit(0)))
    passages = cut_passages(texts, segments.where("not seen and rivals > 1"), window).withColumn("further", F.lit(0))
    if segments.where(~F.col("seen") & (F.col("rivals") > CROWDED)).isEmpty():
        return gone.unionByName(match_shards(passages, window))
    passages = saved(passages, "passages")
    gone = gone.unionByName(match_shards(passages.where(F.col("rivals") <= CROWDED), window))
    crowd = saved(anchor_segments(passages.where(F.col("rivals") > CROWDED), window), "crowd")
    while not crowd.isEmpty():
        parts = saved(divide_crowd(crowd, window), "parts")
        segments = saved(sort_out(parts.where("not known").drop("known")), "repeats")
        few = segments.where(~F.col("seen") & F.col("rivals").between(2, CROWDED))
        gone = gone.unionByName(covered(parts.where("known"))).unionByName(covered(segments.where("seen")))
        gone = gone.unionByName(match_shards(few, window))
        crowd = segments.where(~F.col("seen") & (F.col("rivals") > CROWDED)).drop("seen", "rivals")
    return gone


def remove_repeats(df: DataFrame, window: int = 50) -> DataFrame:
    """Add ``kept`` (the words that stay, with single spaces), ``n_words`` and ``n_removed``.

    Needs a long ``doc_id`` and ``text``. Repeats within a document stay, and so do those
    of rows that share an id. A null text has no words. Rows without an id keep all words
    and count as no source. Texts of fewer words than a window are never touched. Columns
    named like the new ones are replaced.
    """
    docs = df.withColumn("text_id", F.xxhash64("text"))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text_id", "text")
    gone = repeated_words(texts, window).groupBy("doc_id", "text_id")
    marked = docs.join(gone.agg(F.collect_set(F.struct("start", "end")).alias("gone")), ["doc_id", "text_id"], "left")

    def compute(batch: pa.RecordBatch) -> list:
        kept, totals, removed = [], [], []
        for text, spans_gone in zip(batch.column("text"), batch.column("gone"), strict=True):
            raw = (text.as_py() or "").encode()
            starts, ends, _ = find_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
            change = np.zeros(len(starts) + 1, np.int64)
            for span in spans_gone.as_py() or ():
                change[span["start"]] += 1
                change[span["end"]] -= 1
            stays = np.cumsum(change[:-1]) == 0
            words = zip(starts[stays].tolist(), ends[stays].tolist(), strict=True)
            kept.append(b" ".join([raw[a:b] for a, b in words]).decode())
            totals.append(len(starts))
            removed.append(len(starts) - int(stays.sum()))
        return [pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]

    return add_columns(marked, "kept string, n_words long, n_removed long", compute).drop("text_id", "gone")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words or more from all documents that come after their first."""
    found = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
