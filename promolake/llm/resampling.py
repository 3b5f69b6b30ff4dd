"""Drawing documents that look like a target collection.

Texts are described by hashed word n-grams. An n-gram bucket that is more common in the
target than in the corpus is a gain. A document's weight is the mean gain of its n-grams,
and a seeded noise turns the highest scores into a draw by importance, without repeats.

A batch of texts is hashed at once: the texts are joined with a separator, one regular
expression finds all words, and an n-gram whose words lie in different texts is left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.llm.arrow import slices, utf8
from promolake.llm.tables import documents, saved

#: Words are runs of digits, lower-case letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Texts of so many bytes are hashed at once.
TOGETHER = 1 << 19


def hash_texts(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and the bucket and the text of every n-gram up to ``longest`` words.

    The n-grams come in the order of their texts.
    """
    ends = np.cumsum([len(text) + 1 for text in texts])
    # Lower-casing bytes changes A-Z alone.
    found = list(WORD.finditer(b"\n".join(texts).lower()))
    words = [match[0] for match in found]
    owners = np.searchsorted(ends, [match.start() for match in found], "right")
    hashes, at, of = [crc32(word) for word in words], [], []
    for size in range(1, longest + 1):
        if size > 1:
            hashes = [crc32(b" " + word, before) for before, word in zip(hashes, words[size - 1 :], strict=False)]
        within = owners[: len(hashes)] == owners[size - 1 :][: len(hashes)]
        at.append(np.array(hashes, np.int64)[within] % buckets)
        of.append(owners[: len(hashes)][within])
    order = np.argsort(np.concatenate(of), kind="stable")
    return np.bincount(owners, minlength=len(texts)), np.concatenate(at)[order], np.concatenate(of)[order]


def describe(docs: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """Each row's key, ``n_words``, ``n_features`` and ``found``, the buckets of its n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets, TOGETHER):
                texts = [data[start:end].tobytes() for start, end in zip(offsets[a:b], offsets[a + 1 : b + 1], strict=True)]
                n_words, at, of = hash_texts(texts, longest, buckets)
                sizes = np.bincount(of, minlength=b - a)
                found = np.split(at.astype(np.int32), np.cumsum(sizes)[:-1])
                columns = [pa.array(n_words), pa.array(sizes), pa.array([x.tobytes() for x in found], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *columns], [key, "n_words", "n_features", "found"])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {key_type}, n_words long, n_features long, found binary")


def bucket_counts(described: DataFrame, buckets: int) -> list[int]:
    """How many n-grams of all rows fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                counts += np.bincount(np.frombuffer(found.as_buffer(), np.int32), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int32()), "n": pa.array(counts[at])})

    counted = described.select("found").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    known = {row[0]: row[1] for row in counted.collect()}
    return [known.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in the target, rounded down.

    One n-gram is added to every bucket of both sides.
    """
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus, target, strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(described: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the buckets by ``weight``, their mean gain rounded down; 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column("found")]
            weights = [int(gains[at].sum()) // max(1, len(at)) for at in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], [*batch.schema.names[:3], "weight"])

    kept = described.select(*described.columns[:3])
    return described.mapInArrow(run, kept.withColumn("weight", F.lit(0).cast("long")).schema)


def noise(key: str, seed: int) -> Column:
    """1000 times a Gumbel draw that depends on the seed and the key alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    fewest: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``fewest`` words, those most like ``target`` first.

    Returns every row's key, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``
    (from 1, by score and then by the smaller key; null if not drawn). Both tables need the
    column ``text``; a null text has no words. Rows without a key have no score and are never
    drawn; rows that share one score the same if their texts do. An empty target makes no text
    more likely than the counts of one per bucket do. Only the bucket counts reach the driver.
    """
    described = saved(describe(docs, key, text, longest, buckets), "features")
    wanted = describe(target.withColumn("_row", F.lit(0)), "_row", text, longest, buckets)
    gains = bucket_gains(bucket_counts(described, buckets), bucket_counts(wanted, buckets))
    scored = saved(weigh(described, gains).withColumn("score", F.col("weight") + noise(key, seed)), "scores")
    fits = (F.col("n_words") >= fewest) & F.col("score").isNotNull()
    # Scores are whole numbers of a narrow range, so this table stays small for any corpus.
    sizes = scored.where(fits).groupBy("score").agg(F.count("*").alias("_rows"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("score", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_higher"))
    drawn = scored.where(fits).count() * percent // 100
    turn = Window.partitionBy("score", fits).orderBy(key, "n_features")
    rank = F.col("_higher") + F.row_number().over(turn)
    ranked = scored.join(starts, "score", "left").withColumn("rank", F.when(fits, rank))
    return ranked.select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of all documents that is most like the benchmark texts."""
    found = resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
