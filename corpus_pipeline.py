"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

``run`` applies the stages one after another. Each stage's result is written as Parquet
to the cluster's shared folder, and the next stage reads it from there. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm.language import held_out, identify, train
from promolake.llm.mixing import mix_sources
from promolake.llm.pieces import PieceModel, default_model, round_trip
from promolake.llm.repeats import remove_repeats
from promolake.llm.similar import group_similar
from promolake.llm.tables import documents, saved, words


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters; fill in missing languages.

    They stay null if no labelled document is there to learn from.
    """
    found = identify(docs, "text", train(docs.where(~held_out("doc_id")), "text", "lang"))
    guess = F.when(F.col("lang_pred") != "und", F.col("lang_pred"))
    return found.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", guess)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Documents without an id cannot name a group and stay; rows that share an id stay or go
    together.
    """
    firsts = group_similar(docs).where("doc_id = component_id").select("doc_id").distinct()
    first = docs.join(firsts, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return first.select(docs.columns).union(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has; drop what is left empty."""
    found = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    Equal rows are drawn together.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    sizes = keyed.select("_row", "source", F.size(words(F.col("text"))).alias("_words")).dropDuplicates(["_row"])
    drawn = mix_sources(sizes, "_row", "source", "_words").where("copies > 0").select("_row", "copies")
    repeated = keyed.join(drawn, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    decoded = round_trip(docs, "text", PieceModel(default_model()))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
