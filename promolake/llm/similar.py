"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

1. Every document's set gets a digest (equal sets are one class), a hashed bitmap and a
   prefix: its rarest n-grams, so many that two similar sets must share one of them.
2. Documents of near sizes that share such an n-gram form a tile. Inside a tile, sets are
   compared by the bits in which their bitmaps differ, which bound the overlap from above.
3. What passes is joined into families. Inside them, exact intersections decide the links.
   A large family is dealt out in blocks: first each block is linked by itself, then all
   sets outside the family's main component meet all others, one pair of blocks at a time.

No step lists all pairs of a group: a document that is linked to a component already is
not compared with the rest of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm.arrow import slices, utf8
from promolake.llm.components import Forest, connected_components
from promolake.llm.groups import each_group, gathered
from promolake.llm.hashing import LOWER, hash_words, mixed, powers
from promolake.llm.tables import documents, saved

#: Texts of so many bytes are hashed at once.
TOGETHER = 1 << 19
#: Counters that tell common n-grams from rare ones, and the parts they are added up in.
COUNTER_BITS = 20
PARTS = 64
#: Similar means: the sets differ in one element in seven of both sizes added up (0.75).
DIFFERENT = 7
#: A tile of more sets is joined into one family without a look at its bitmaps.
TILE_SETS = 5000
#: Marks that tell most unwanted texts before a shuffle; at most so many are broadcast.
MARKS = 1 << 21
#: N-grams whose sets are compared exactly in one place.
BLOCK_SHINGLES = 4 << 20


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's n-gram hashes with repeats; a text of fewer words is one n-gram, an empty one none."""
    data, offsets = utf8(texts)
    factors = powers(0xA0761D6478BD642F, words)[1:]
    for a, b in slices(offsets, TOGETHER):
        hashes, first = hash_words(LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a])
        grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for at, factor in enumerate(factors):
            grams += hashes[at : at + len(grams)] * factor
        grams = mixed(grams)
        for start, end in zip(first[:-1], first[1:], strict=True):
            if end - start >= words:
                yield grams[start : end - words + 1]
            elif end > start:
                yield mixed((hashes[start:end] * factors[: end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                yield hashes[:0]


def count_shingles(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How common the n-grams of all documents are: one level (a logarithm) per counter.

    N-grams share 2 ** 20 counters by hash, so the result has the same size for any corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for grams in shingle_sets(batch.column(0), words):
                np.add.at(counts, grams >> np.uint64(64 - COUNTER_BITS), 1)
        parts = [part.tobytes() for part in np.split(counts.astype(np.int32), PARTS)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        levels = [np.log2(found + 1).astype(np.uint8).tobytes() for found in sums.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.int32()), "levels": pa.array(levels, pa.binary())})

    counted = docs.select(text).mapInArrow(count, "part int, counts binary")
    levels = {r[0]: r[1] for r in counted.repartition("part").mapInArrow(add, "part int, levels binary").collect()}
    empty = bytes((1 << COUNTER_BITS) // PARTS)
    return np.frombuffer(b"".join(bytes(levels.get(part, empty)) for part in range(PARTS)), np.uint8)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per hashed place, flipped by each n-gram: at least as many bits as n-grams."""
    width = 1 << max(6, int(len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.uint64)


def digest(shingles: np.ndarray) -> int:
    """A hash of a set, whatever its order."""
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def describe(docs: DataFrame, key: str, text: str, words: int, levels: np.ndarray) -> DataFrame:
    """For each document: text_id, n_shingles, set_id, bits and prefix (null if its task had that set before)."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows: list[tuple] = []
            for grams in shingle_sets(batch.column(1), words):
                grams = np.unique(grams)
                set_id, prefix, bits = digest(grams), None, None
                if len(grams):
                    if set_id not in seen:
                        seen.add(set_id)
                        level = shared.value[grams >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64)
                        order = (level << np.uint64(56)) | (grams >> np.uint64(8))
                        size = len(grams) - -(-3 * len(grams) // 4) + 1
                        prefix = np.partition(order, size - 1)[:size].view(np.int64)
                    bits = bitmap(grams).tobytes()
                rows.append((len(grams), set_id, bits, prefix))
            sizes, ids, bitmaps, prefixes = zip(*rows, strict=True) if rows else ((), (), (), ())
            arrays = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(bitmaps, pa.binary())]
            names = [key, "text_id", "n_shingles", "set_id", "bits", "prefix"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *arrays, pa.array(prefixes, pa.list_(pa.int64()))], names)

    key_type = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, text_id long, n_shingles long, set_id long, bits binary, prefix array<long>"
    return saved(docs.select(key, text, F.xxhash64(text)).mapInArrow(run, schema), "shingles")


def reachable(
    sizes: np.ndarray, bits: list[np.ndarray], exact: Callable[[int, int], bool] | None = None
) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets: for each set but a component's first, one link.

    Sets are banded by the width of their bitmaps. A set is compared with those not yet
    reached in its own band and the two beside it, folding the wider bitmap. ``exact``
    confirms what the bitmaps let through; without it, that counts as linked.
    """
    bands: dict[int, np.ndarray] = {}
    widths = np.array([len(b) for b in bits])
    tiles = {}
    for width in np.unique(widths):
        bands[width] = np.flatnonzero(widths == width)
        tiles[width] = np.stack([bits[k] for k in bands[width]])
    waiting = np.ones(len(sizes), bool)
    for first in range(len(sizes)):
        if not waiting[first]:
            continue
        waiting[first] = False
        ahead = [first]
        while ahead:
            at = ahead.pop()
            for width in (widths[at] // 2, widths[at], widths[at] * 2):
                if width not in bands:
                    continue
                open_rows = waiting[bands[width]]
                if not open_rows.any():
                    continue
                others, tile, own = bands[width][open_rows], tiles[width][open_rows], bits[at]
                if width < len(own):
                    own = own[:width] ^ own[width:]
                elif width > len(own):
                    tile = tile[:, : len(own)] ^ tile[:, len(own) :]
                differing = np.bitwise_count(tile ^ own).sum(axis=1, dtype=np.int64)
                for other in others[DIFFERENT * differing <= sizes[others] + sizes[at]]:
                    if exact is None or exact(at, other):
                        waiting[other] = False
                        ahead.append(other)
                        yield at, other


def tiles_of(described: DataFrame) -> DataFrame:
    """(tile, set_id, hub) for the sets that share an n-gram of their prefixes; equal tiles count once.

    The sets of an n-gram are in order of size. Where one has more than four thirds of the
    elements of the one before, no set on one side is similar to any on the other, and a new
    tile starts. ``hub`` is one set of the tile if that is large, else null.
    """

    def grouped(tokens: np.ndarray, counts: np.ndarray, sets: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(tokens), bool)
        # A set that several tasks described has each n-gram as often.
        new[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
        tokens, counts, sets = tokens[new], counts[new], sets[new]
        apart = (tokens[1:] != tokens[:-1]) | (3 * counts[1:] > 4 * counts[:-1])
        starts = np.flatnonzero(np.concatenate([[True], apart])[: len(tokens)])
        sizes = np.diff(np.append(starts, len(tokens)))
        names = np.add.reduceat(mixed(sets.view(np.uint64)), starts).view(np.int64) if len(starts) else starts
        hubs = np.minimum.reduceat(sets, starts) if len(starts) else starts
        shared = np.repeat(sizes > 1, sizes)
        hub = pa.array(np.repeat(hubs, sizes)[shared], pa.int64(), mask=np.repeat(sizes <= TILE_SETS, sizes)[shared])
        return pa.RecordBatch.from_pydict({"tile": np.repeat(names, sizes)[shared], "set_id": sets[shared], "hub": hub})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns, strict=True)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            yield grouped(*(column[:last] for column in held))
            held = [column[last:] for column in held]
        yield grouped(*held)

    postings = described.select(F.explode("prefix").alias("token"), "n_shingles", "set_id")
    return gathered(postings, "token", ["n_shingles", "set_id"]).mapInArrow(run, "tile long, set_id long, hub long").distinct()


def candidate_links(tiles: DataFrame, described: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets of a tile whose bitmaps do not rule similarity out.

    They lead to the smallest set of each component, so that tiles of nearly the same sets
    give the same links, and a task repeats none that its earlier tiles imply.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Forest()
        for tile in each_group(batches, "tile"):
            ids = tile.column("set_id").to_numpy()
            bits = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("bits")]
            first = list(range(len(ids)))
            links = []
            for a, b in reachable(tile.column("n_shingles").to_numpy(), bits):
                first[b] = first[a]
                link = int(ids[first[a]]), int(ids[b])
                if known.joins(*link):
                    links.append(link)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], ["a", "b"])

    sets = described.where("prefix is not null").select("set_id", "n_shingles", "bits").dropDuplicates(["set_id"])
    tiles = saved(tiles, "tiles")
    small = tiles.where("hub is null").select("tile", "set_id").join(sets, "set_id")
    large = tiles.where("hub is not null").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return gathered(small, "tile", ["set_id"]).mapInArrow(run, "a long, b long").union(large).distinct()


def exact_links(texts: DataFrame, words: int) -> DataFrame:
    """Links (a, b) that join all similar sets of a block, from text, set_id and block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_group(batches, "block"):
            found = (grams for chunk in block.column("text").chunks for grams in shingle_sets(chunk, words))
            sets = {}
            for set_id, grams in zip(block.column("set_id").to_pylist(), found, strict=True):
                grams = np.unique(grams)
                if digest(grams) == set_id:
                    sets[set_id] = grams
            ids, grams = list(sets), list(sets.values())

            def similar(a: int, b: int, grams: list[np.ndarray] = grams) -> bool:
                both = len(np.intersect1d(grams[a], grams[b], assume_unique=True))
                return 100 * both >= 75 * (len(grams[a]) + len(grams[b]) - both)

            links = [(ids[a], ids[b]) for a, b in reachable(np.array([len(g) for g in grams]), [bitmap(g) for g in grams], similar)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], ["a", "b"])

    return gathered(texts, "block", ["set_id"]).mapInArrow(run, "a long, b long")


def single_blocks(members: DataFrame, large: DataFrame) -> DataFrame:
    """Add ``block``: one for each set, but all of a large family's for the set that names it."""
    dealt = members.join(F.broadcast(large), "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.array(F.pmod(F.xxhash64("set_id"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = dealt.withColumn("part", F.explode(F.when(F.col("set_id") == F.col("family"), every).otherwise(own)))
    return dealt.withColumn("block", F.xxhash64("family", "part"))


def paired_blocks(members: DataFrame, large: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks of large families in which each set outside the main component meets all others."""
    known = components.withColumnRenamed("node", "set_id")
    parts = members.join(F.broadcast(large.select("family")), "family").join(known, "set_id", "left")
    parts = parts.withColumn("component", F.coalesce("component", "set_id"))
    sizes = parts.groupBy("family", "component").agg(F.sum("n_shingles").alias("size"))
    main = sizes.groupBy("family").agg(
        F.max_by("component", "size").alias("main"),
        F.ceil(2 * (F.sum("size") - F.max("size")) / BLOCK_SHINGLES).alias("loose"),
        F.ceil(2 * F.max("size") / BLOCK_SHINGLES).alias("firm"),
    )
    dealt = parts.join(F.broadcast(main.where("loose > 0")), "family")
    is_loose, place = F.col("component") != F.col("main"), F.xxhash64("set_id")
    own = F.when(is_loose, F.pmod(place, "loose")).otherwise(F.col("loose") + F.pmod(place, "firm"))
    last = F.when(is_loose, F.col("loose") + F.col("firm") - 1).otherwise(F.col("loose") - 1)
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.withColumn("block", F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")))


def group_similar(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """For each row its key, ``n_shingles`` and ``component_id``, the smallest key it is linked to.

    Rows are linked if the Jaccard similarity of their sets of lower-case word n-grams
    (A-Z only) is 0.75 or more; links chain. Texts without words, or null, have no n-grams
    and only themselves. Rows with a null key join groups but never name one; a group of
    such rows alone has a null component.
    """
    levels = count_shingles(df, text, words)
    described = describe(df, key, text, words, levels)
    # Each set's row with the smallest key, or any row if none has a key.
    lead = F.min(F.struct(F.col(key).isNull(), F.col(key).alias("first"), "text_id")).alias("lead")
    found_sets = described.where("n_shingles > 0").groupBy("set_id").agg(lead, F.first("n_shingles").alias("n_shingles"))
    classes = saved(found_sets.select("set_id", "lead.first", "lead.text_id", "n_shingles"), "classes")
    families = connected_components(candidate_links(tiles_of(described), described))
    members = saved(families.withColumnsRenamed({"node": "set_id", "component": "family"}).join(classes, "set_id"), "families")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")
    large = members.groupBy("family").agg(blocks).where("blocks > 1")

    texts = df.select(F.col(key).alias("first"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    keyed, unkeyed = texts.where("first is not null"), texts.where("first is null").dropDuplicates(["text_id"])

    def confirmed(dealt: DataFrame) -> DataFrame:
        # Saved, so that Spark knows its size when it decides whether all texts must be shuffled.
        wanted = saved(dealt.select("block", "set_id", "first", "text_id"), "wanted")
        # Without this, too many ids for a broadcast would mean a shuffle of all texts.
        mark = F.pmod("text_id", F.lit(MARKS)).alias("mark")
        marked = keyed.select("*", mark).join(F.broadcast(wanted.select(mark).distinct()), "mark", "left_semi")
        fetched = marked.drop("mark").join(wanted, ["first", "text_id"]).unionByName(
            unkeyed.join(wanted.where("first is null").drop("first"), "text_id"), allowMissingColumns=True
        )
        return saved(exact_links(fetched.select("block", "set_id", "text"), words), "similar")

    links = confirmed(single_blocks(members, large))
    components = connected_components(links)
    if not large.isEmpty():
        components = connected_components(links.union(confirmed(paired_blocks(members, large, components))))
    leaders = components.withColumnsRenamed({"node": "set_id", "component": "leader"})
    named = leaders.join(classes, "set_id").groupBy("leader").agg(F.min("first").alias("component_id"))
    groups = classes.join(leaders.join(named, "leader").select("set_id", "component_id"), "set_id", "left")
    groups = groups.select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    found = described.select(key, "n_shingles", "set_id").join(groups, "set_id", "left")
    own = F.when(F.col("n_shingles") == 0, F.col(key)).otherwise(F.col("component_id"))
    return found.select(key, "n_shingles", own.alias("component_id"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return group_similar(documents(spark, folder))
