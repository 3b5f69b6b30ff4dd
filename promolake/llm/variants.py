"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Near words share most of their grams (short strings at nearly the same place), so a gram
index finds them:

1. The gram dictionary holds grams of variable length. A gram that many words have is
   pruned and replaced by its longer versions, so that no list of words is needlessly long.
2. A word is decomposed into one gram for each place where one starts. A changed character
   affects the grams that cover it and no others; the largest number of them is the word's
   bound. One more gram than that, and at least one is shared with every near word.
3. So only the lists of a word's rarest grams are merged, as many as its bound and one more.
   What they hold is verified.

Grams and words grow with the texts, and there are many more grams than the size of the words
lets Spark expect. So their joins ask for a merge: none of them is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.tables import saved

#: Lengths of grams. Words of fewer characters than the longest gram may share none with a near word.
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
#: A gram that more words have is replaced by longer ones.
COMMON = 50
#: Mark a word's start and end, so that grams there differ from those within.
START, END = "\x02", "\x03"


def letter_runs(docs: DataFrame, text: str, shortest: int = 6) -> DataFrame:
    """One row for each run of Latin letters of a text in ``word``, with A-Z in lower case.

    Runs of fewer than ``shortest`` letters are left out. A null text has none. The other
    columns stay, without the text.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}+"), F.lit(0))
    found = docs.withColumn("word", F.explode(runs)).drop(text)
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Few words have capitals, and translating takes longer than looking for them.
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def decompose(size: int, grams: list[tuple[int, int, int]]) -> list[tuple[int, int, bool]]:
    """The grams of a word of ``size`` characters, marks included: (start, length, wanted).

    ``grams`` lists (start, length, words that have it) for all grams of all lengths. At each
    place the shortest gram that is not common is taken, or the longest there is. Those
    ``wanted`` are the rarest, one more than a single change can affect.
    """
    chosen: dict[int, tuple[int, int]] = {}
    for start, length, words in sorted(grams):
        if start not in chosen or chosen[start][1] > COMMON:
            chosen[start] = length, words
    covered = [0] * size
    for start, (length, _) in chosen.items():
        for at in range(start, start + length):
            covered[at] += 1
    bound = max(covered[1:-1], default=0)
    rarest = sorted(chosen, key=lambda start: (chosen[start][1], start))[: bound + 1]
    return [(start, length, start in rarest) for start, (length, _) in chosen.items()]


def gram_index(words: DataFrame) -> DataFrame:
    """(gram, start, size, word, n, wanted) for the grams that the words (word, n) are decomposed into."""
    marked = words.withColumn("marked", F.concat(F.lit(START), "word", F.lit(END)))
    lengths = F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.lit(LONGEST_GRAM))).alias("length")
    starts = F.explode(F.sequence(F.lit(0), F.length("marked") - F.col("length"))).alias("start")
    placed = marked.select("word", "n", "marked", lengths).where("length <= length(marked)").select("*", starts)
    placed = placed.withColumn("gram", F.substring("marked", F.col("start") + 1, F.col("length")))
    frequency = placed.groupBy("gram").agg(F.count_distinct("word").alias("words"))
    all_grams = F.collect_list(F.struct("start", "length", "words")).alias("grams")
    listed = placed.join(frequency.hint("merge"), "gram").groupBy("word", "n").agg(all_grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n, grams in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = START + word + END
                found = decompose(len(text), [(g["start"], g["length"], g["words"]) for g in grams])
                rows += [(text[at : at + length], at, len(word), word, n, wanted) for at, length, wanted in found]
            names = ["gram", "start", "size", "word", "n", "wanted"]
            types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.bool_()]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return listed.mapInArrow(run, "gram string, start int, size int, word string, n long, wanted boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of near words among the distinct words (word, n), both ways."""
    index = saved(gram_index(words), "grams")
    # A shared gram lies before or after the change, which may move it by one.
    moves = [(0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)]
    places = [F.struct((F.col("start") + by).alias("start"), (F.col("size") + more).alias("size")) for by, more in moves]
    wanted = index.where("wanted").select(F.col("word").alias("to"), "gram", F.explode(F.array(*places)).alias("place"))
    wanted = wanted.select("to", "gram", "place.start", "place.size")
    found = wanted.join(index.drop("wanted").hint("merge"), ["gram", "start", "size"])
    # Beyond the limit the distance is -1.
    verified = found.where(F.levenshtein("to", "word", 1) == 1)
    return verified.select(F.col("to").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that following (word, form) leads to.

    Every round doubles the steps taken. Forms must not lead in a circle.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def group_variants(words: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """Lead the rare spellings of words to their common forms.

    Takes one row for each occurrence in ``word``; nulls do not count. Returns a row for each
    distinct word of at least ``shortest`` characters (5 or more) and ``fewest`` occurrences:
    ``n`` counts these, ``n_near`` its near words. ``form`` is the most frequent of them, the
    first in code point order of equals, if it occurs at least ``times`` as often as the word,
    else null; ``form_n`` counts its occurrences. ``root`` is where the forms lead in the end, the word
    itself if it has none.
    """
    if shortest < LONGEST_GRAM or times < 2:
        raise ValueError(f"words need {LONGEST_GRAM} characters, forms twice the occurrences")
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted = saved(counted.where(F.col("n") >= fewest), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = F.col("best.form_n") >= times * F.col("n")
    found = counted.join(near.hint("merge"), "word", "left").select(
        "word",
        F.when(leads, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.form_n")).alias("form_n"),
    )
    found = saved(found, "forms")
    rooted = found.join(last_forms(found.where("form is not null")).hint("merge"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
