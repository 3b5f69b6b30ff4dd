"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of all words, but at most ``max_epochs`` times
its own size; what capped sources cannot use goes to the others by weight, until no
source is above its cap. A document is then taken as many whole times as its source's
rate says, and once more if it falls into the seeded draw for the fraction.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.llm.tables import documents, saved, words

#: Each source's rows are drawn in this many hashed bins, so that no task orders a whole source.
BINS = 1024


def water_fill(sizes: Mapping, weights: Mapping, max_epochs: float) -> dict:
    """Target size of every source. Weights must be positive; the targets add up to all sizes."""
    targets = dict.fromkeys(sizes, 0.0)
    left, open_sources = float(sum(sizes.values())), [s for s in sizes if sizes[s] > 0]
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        capped = [s for s in open_sources if unit * weights[s] > max_epochs * sizes[s]]
        if not capped:
            targets.update({s: unit * weights[s] for s in open_sources})
            break
        for source in capped:
            targets[source] = float(max_epochs * sizes[source])
            left -= targets[source]
            open_sources.remove(source)
    return targets


def cyclic_weights(sources: list) -> dict:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: 1 + at % 3 for at, source in enumerate(ordered)}


def mix_sources(
    rows: DataFrame, key: str, source: str, size: str, weights: Mapping | None = None, max_epochs: float = 3, seed: int = 7
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    A source's taken size misses its target by half of one document at most. Rows of
    size null or 0 weigh nothing and are taken as often as the whole part of the rate
    says. A null source is a source like any other. Equal rows may be drawn in either
    order, which leaves the result the same. An empty table gives an empty table. Columns
    named like the new ones are replaced. Only one total per source reaches the driver.
    The rows are saved first: pass ids and sizes, not whole texts.
    """
    rows = rows.drop("source_size", "target", "copies")
    turn = F.xxhash64(F.lit(seed), F.col(key))
    held = saved(
        rows.withColumns({"_size": F.coalesce(size, F.lit(0)).cast("long"), "_turn": turn}).withColumn(
            "_bin", F.pmod(F.shiftrightunsigned("_turn", 20), F.lit(BINS)).cast("int")
        ),
        "mixing",
    )
    bins = saved(held.groupBy(source, "_bin").agg(F.sum("_size").alias("_bin_size")), "mixing-bins")
    sizes = {r[0]: r[1] for r in bins.groupBy(source).agg(F.sum("_bin_size")).collect()}
    targets = water_fill(sizes, weights or cyclic_weights(list(sizes)), max_epochs)
    rates = rows.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], int(targets[s] / sizes[s]) if sizes[s] else 0) for s in sizes],
        f"_source {rows.schema[source].dataType.simpleString()}, source_size long, target double, _whole int",
    )
    before = Window.partitionBy(source).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bins.withColumn("_start", F.coalesce(F.sum("_bin_size").over(before), F.lit(0)))
        .join(F.broadcast(rates), F.col(source).eqNullSafe(F.col("_source")))
        .select("_source", F.col("_bin").alias("_its_bin"), "_start", "source_size", "target", "_whole")
    )
    within = Window.partitionBy(source, "_bin").orderBy("_turn", key, "_size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_start") + F.col("_run") - F.col("_size") / 2
    extra = (F.col("_size") > 0) & (reached <= F.col("target") - F.col("_whole") * F.col("source_size"))
    return (
        held.withColumn("_run", F.sum("_size").over(within))
        .join(starts, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_its_bin")))
        .withColumn("copies", F.col("_whole") + extra.cast("int"))
        .drop("_size", "_turn", "_bin", "_run", "_source", "_its_bin", "_start", "_whole")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by their sources' weights and report the words taken of each."""
    rows = documents(spark, folder).select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    mixed = mix_sources(rows, "doc_id", "source", "size")
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
