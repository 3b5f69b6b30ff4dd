"""Quality rules learned as a decision list.

Sequential covering grows one rule after another: a conjunction of thresholds on text
statistics that singles out poor documents, then prunes it on rows it was not grown on.
The finished list is one ordered CASE expression, so applying it costs nothing beyond
the statistics, which are Spark expressions too.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm.tables import BLANKS, documents, words

SYMBOLS = "#*$%&|<>"
#: What the rules look at: shares and means that do not depend on a text's length.
RATES = ("symbols_per_word", "repeated_share", "dup_line_share", "mean_word_chars")


class Threshold(NamedTuple):
    """A test of one statistic: at least the value, or at most."""

    statistic: str
    at_least: bool
    value: float

    def holds(self, row: Sequence[float], names: Sequence[str]) -> bool:
        found = row[names.index(self.statistic)]
        return found >= self.value if self.at_least else found <= self.value

    def column(self) -> Column:
        return F.col(self.statistic) >= self.value if self.at_least else F.col(self.statistic) <= self.value


Rule = tuple[Threshold, ...]


def text_statistics(df: DataFrame, text: str) -> DataFrame:
    """Add counts over the whole text, and the ``RATES`` made of them.

    n_words; word_chars (characters in words); n_symbols (characters of ``SYMBOLS``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words (words in
    three-word windows that occur twice or more in the text). A null text counts as
    empty; all its counts and rates are 0. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    split = df.withColumns({"_words": words(whole), "_lines": lines}).withColumn("_n", F.size("_words"))

    # Each window becomes one number, its hash above and its position below, so that
    # equal windows are neighbours once the numbers are sorted.
    shift = lambda name, value: F.call_function(name, value, F.col("_bits"))
    window = lambda at: F.xxhash64(*(F.get("_words", at + k) for k in range(3)))
    starts = F.when(F.col("_n") >= 3, F.sequence(F.lit(0), F.col("_n") - 3)).otherwise(F.array().cast("array<int>"))
    hashed = split.withColumn("_bits", F.length(F.bin("_n"))).withColumn(
        "_windows", F.sort_array(F.transform(starts, lambda at: shift("shiftleft", window(at)).bitwiseOR(at.cast("long"))))
    )
    near = lambda value, at: shift("shiftright", value) == shift("shiftright", F.get("_windows", at))
    twice = F.filter("_windows", lambda value, at: near(value, at - 1) | near(value, at + 1))
    position = lambda value: value - shift("shiftleft", shift("shiftright", value))
    marked = hashed.withColumn("_marked", F.sort_array(F.transform(twice, position)))
    # A marked window covers three words, or fewer if the next one starts among them.
    covered = F.aggregate(
        F.transform("_marked", lambda at, k: F.least(F.lit(3).cast("long"), F.get("_marked", k + 1) - at)),
        F.lit(0).cast("long"),
        lambda total, more: total + more,
    )
    counted = marked.withColumns(
        {
            "n_words": F.col("_n").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": covered,
        }
    )
    share = lambda part, of: F.when(of > 0, part / of).otherwise(0.0)
    return counted.withColumns(
        {
            "symbols_per_word": share(F.col("n_symbols"), F.col("n_words")),
            "repeated_share": share(F.col("n_repeat_words"), F.col("n_words")),
            "dup_line_share": share(F.col("n_dup_lines"), F.size("_lines")),
            "mean_word_chars": share(F.col("word_chars"), F.col("n_words")),
        }
    ).drop("_words", "_lines", "_n", "_bits", "_windows", "_marked")


def best_threshold(rows: list[tuple], names: Sequence[str]) -> tuple[float, Threshold | None]:
    """The test that leaves the purest set of poor rows, by Laplace precision.

    Rows are statistics in the order of ``names`` and, last, whether the row is poor.
    Equal precisions go to the test that covers more poor rows, then to the first name.
    """
    best: tuple[float, int, Threshold | None] = (0.0, 0, None)
    for at, name in enumerate(names):
        for at_least in (True, False):
            ordered = sorted(rows, key=lambda row: row[at], reverse=at_least)
            poor = 0
            for seen, (row, after) in enumerate(zip(ordered, [*ordered[1:], None], strict=True), 1):
                poor += row[-1]
                if after is not None and after[at] != row[at]:
                    precision = (poor + 1) / (seen + 2)
                    if (precision, poor) > best[:2]:
                        best = (precision, poor, Threshold(name, at_least, (row[at] + after[at]) / 2))
    return best[0], best[2]


def covers(rule: Rule, row: tuple, names: Sequence[str]) -> bool:
    return all(test.holds(row, names) for test in rule)


def learn(rows: Sequence[tuple], names: Sequence[str], longest: int = 3, least_precision: float = 0.8) -> list[Rule]:
    """Rules that each single out poor rows, the first found first.

    Two thirds of the rows grow a rule, the others prune it and decide whether it is
    precise enough to keep. No rows, or rows of one class, give no rules.
    """
    grow = [row for at, row in enumerate(rows) if at % 3]
    prune = [row for at, row in enumerate(rows) if not at % 3]
    rules: list[Rule] = []

    def precision(rule: Rule) -> float:
        hit = [row[-1] for row in prune if covers(rule, row, names)]
        return (sum(hit) + 1) / (len(hit) + 2)

    while any(row[-1] for row in grow):
        rule: Rule = ()
        inside, purity = grow, (sum(row[-1] for row in grow) + 1) / (len(grow) + 2)
        while len(rule) < longest and not all(row[-1] for row in inside):
            better, test = best_threshold(inside, names)
            if test is None or better <= purity:
                break
            rule, purity = (*rule, test), better
            inside = [row for row in inside if test.holds(row, names)]
        while len(rule) > 1 and precision(rule[:-1]) >= precision(rule):
            rule = rule[:-1]
        if not rule or precision(rule) < least_precision:
            break
        rules.append(rule)
        grow = [row for row in grow if not covers(rule, row, names)]
        prune = [row for row in prune if not covers(rule, row, names)]
    return rules


def first_rule(rules: Sequence[Rule]) -> Column:
    """The number, from 1, of the first rule that a row meets; null if it meets none."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for test in rule:
            met = met & test.column()
        found = F.when(met, F.lit(number)).otherwise(found)
    return found


def learn_from_labels(docs: DataFrame, labels: DataFrame, most: int = 3000) -> list[Rule]:
    """Learn from at most ``most`` labelled documents, those whose ids have the lowest hashes.

    ``labels`` has doc_id and quality (0 poor, 1 good); null labels are left out.
    """
    chosen = labels.where("doc_id is not null and quality is not null").orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    held = docs.join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    rows = text_statistics(held, "text").select("doc_id", *RATES, (F.col("quality") == 0).cast("int").alias("poor")).collect()
    return learn([tuple(row)[1:] for row in sorted(rows)], RATES)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count statistics of all documents and keep those that no basic or learned rule rejects."""
    docs = documents(spark, folder).select("doc_id", "text")
    rules = learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_statistics(docs, "text")
        .withColumns({"base_failed": failed, "rule": first_rule(rules)})
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
        )
    )
