"""SimHash fingerprints and the search for fingerprints within a Hamming radius.

Every three-word term of a text votes with the bits of its hash, once per occurrence,
so frequent terms weigh more. The majority of each bit makes the fingerprint. Texts that
share most terms differ in few bits.

Votes are counted four bits to a number: a 64-bit sum holds four 16-bit counters.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.llm.tables import documents, words

BITS = 64
#: A one in each of the four counters.
ONES = 0x0001000100010001
#: So many terms are summed at once, half of what a counter holds.
PART_BITS = 14


def fingerprint_texts(df: DataFrame, text: str, keys: Sequence[str]) -> DataFrame:
    """One row per value of the key columns with ``fingerprint`` (long), from whole texts.

    Texts that share their keys are fingerprinted as one. Null and empty texts all have
    the same fingerprint. Tied votes give a zero bit.
    """
    tokens = df.select(*keys, words(F.col(text)).alias("_words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0)))
    hashes = F.transform(starts, lambda at: F.xxhash64(*(F.get("_words", at + k) for k in range(3))))
    votes = tokens.select(*keys, F.posexplode(hashes).alias("_at", "_hash"))
    packed = votes.groupBy(*keys, F.shiftright("_at", PART_BITS).alias("_part")).agg(
        F.count(F.lit(1)).alias("_terms"),
        *(F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(ONES)).alias(f"_sum{k}") for k in range(16)),
    )
    count = lambda bit: F.shiftrightunsigned(f"_sum{bit % 16}", bit // 16 * 16).bitwiseAND(0xFFFF)
    sums = packed.groupBy(*keys).agg(
        F.sum("_terms").alias("_terms"), *(F.sum(count(bit)).alias(f"_bit{bit}") for bit in range(BITS))
    )
    majority = F.lit(0).cast("long")
    for bit in range(BITS):
        value = 1 << bit if bit < 63 else -(1 << 63)
        majority = majority.bitwiseOR(F.when(2 * F.col(f"_bit{bit}") > F.col("_terms"), F.lit(value)).otherwise(F.lit(0)))
    return sums.select(*keys, majority.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of two texts' terms, from their fingerprints; 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.pi() / BITS))


def within_radius(df: DataFrame, fingerprint: str, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (a, b) of different fingerprints, a < b, that differ in 1 to ``radius`` bits.

    The bits are cut into blocks. Two such fingerprints agree in all blocks but
    ``radius``, so there is a table for each choice of agreeing blocks, and only rows
    equal in a table's blocks are compared. Repeated fingerprints count once, and nulls
    not at all.
    """
    if not 0 < radius < blocks:
        raise ValueError("there must be more blocks than differing bits")
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in chosen)
        masks.append(mask if mask < 1 << 63 else mask - (1 << 64))
    tables = F.array(*(F.struct(F.lit(at).alias("table"), F.lit(mask).alias("mask")) for at, mask in enumerate(masks)))
    rows = df.select(F.col(fingerprint).alias("a")).where("a is not null").distinct().select("a", F.explode(tables).alias("t"))
    left = rows.select("a", "t.table", F.col("a").bitwiseAND(F.col("t.mask")).alias("key"))
    right = left.withColumnRenamed("a", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return left.join(right, ["table", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def with_next(df: DataFrame, key: str, value: str, per_level: int = 64) -> DataFrame:
    """Rows in ranges of descending keys, each range ending with a copy of the next one's first row.

    Adds ``_range``, ``_nth`` (the row's place in it), ``_copy`` (true for that last row)
    and ``_next``, the next row's value; after the last row comes the first. Equal keys
    are ordered by the value's hash, null keys come last. Only the value moves, once.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    steps = per_level * per_level
    cuts = df.select(place.alias("p")).approxQuantile("p", [k / steps for k in range(1, steps)], 1 / (4 * steps))
    cuts = [int(c) for c in cuts] or [0] * (steps - 1)
    coarse = F.lit(cuts[per_level - 1 :: per_level])
    fine = F.lit([cuts[k * per_level : (k + 1) * per_level - 1] for k in range(per_level)])
    reached = lambda found: F.size(F.filter(found, lambda cut: cut <= F.col("_place")))
    ranged = (
        df.withColumns({"_place": place, "_tie": F.xxhash64(value)})
        .withColumn("_coarse", reached(coarse))
        .withColumn("_range", F.col("_coarse") * per_level + reached(F.get(fine, F.col("_coarse"))))
    )
    # At most one row of two numbers per range.
    firsts = sorted(
        ranged.groupBy("_range").agg(F.max(F.struct("_place", "_tie")).alias("first")).collect(), key=lambda r: -r[0]
    )
    copies = [(first["_range"], *first["first"], firsts[at - 1]["_range"]) for at, first in enumerate(firsts)]
    starts = df.sparkSession.createDataFrame(copies, "_range int, _place long, _tie long, _before int")
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("_place"), F.desc("_tie"))
    own = F.struct(F.col("_range"), F.lit(False).alias("_copy"))
    copied = F.struct(F.col("_before").alias("_range"), F.lit(True).alias("_copy"))
    dealt = (
        ranged.join(F.broadcast(starts), ["_range", "_place", "_tie"], "left")
        .withColumn("_to", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copied))))
        .select(*df.columns, "_place", "_tie", "_to._range", "_to._copy")
    )
    return dealt.withColumns({"_nth": F.row_number().over(order), "_next": F.lead(value).over(order)}).drop("_place", "_tie")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and, for each, a text whose last third is the next document's start."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring(F.coalesce("_next", F.lit("")), F.lit(1), third))
    both = with_next(docs, "doc_id", "text").withColumn("_edited", edited)
    keys = ["_range", "_nth", "_copy", "doc_id", "n_chars", "edited_sha256"]
    texts = both.withColumns({"n_chars": n.cast("long"), "edited_sha256": F.sha2("_edited", 256)}).select(
        *keys, F.posexplode(F.array("text", "_edited")).alias("kind", "text")
    )
    prints = fingerprint_texts(texts, "text", [*keys, "kind"])
    pairs = prints.groupBy(*keys).agg(
        F.max(F.when(F.col("kind") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("kind") == 1, F.col("fingerprint"))).alias("edited"),
    )
    following = F.lead("own").over(Window.partitionBy("_range").orderBy("_nth"))
    return (
        pairs.withColumn("following", following)
        .where(~F.col("_copy"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.lpad(F.hex("own"), 16, "0").alias("fingerprint"),
            F.lpad(F.hex("edited"), 16, "0").alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )
