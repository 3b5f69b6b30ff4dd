"""Language identification by cross-parsing entropy.

A text is cut, from left to right, into the longest phrases that occur in a language's
labelled text. The closer the languages, the longer the phrases and the fewer of them.
The phrase count times the logarithm of the labelled text's length, per byte, estimates
the cross entropy; the language with the lowest one wins.

The phrases are found with a suffix automaton per language. Its states and transitions
are laid out as one table, so that thousands of pieces of text advance together.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.llm.arrow import add_columns, slices, utf8
from promolake.llm.automaton import SuffixAutomaton
from promolake.llm.tables import documents

#: Texts are parsed in pieces of so many bytes, each from a fresh phrase.
PIECE = 512
#: Bytes of text that advance together.
TOGETHER = 4 << 20


class LanguageModel:
    """Phrase tables of the languages and the byte classes they share."""

    def __init__(self, samples: Mapping[str, str]):
        letters = {ord(c) for c in "abcdefghijklmnopqrstuvwxyz"}
        used = sorted({b for text in samples.values() for b in text.lower().encode() if b in letters or b >= 128})
        # Class 0: anything in ASCII that is no letter. The last class: bytes in no sample.
        self.width = len(used) + 2
        self.classes = np.full(256, self.width - 1, np.uint8)
        self.classes[:128] = 0
        self.classes[list(letters)] = self.width - 1
        self.classes[used] = np.arange(1, len(used) + 1)
        self.languages = sorted(samples)
        self.tables, self.costs = [], []
        for language in self.languages:
            symbols = self.classes[np.frombuffer(samples[language].lower().encode(), np.uint8)].astype(np.uint8)
            self.tables.append(self._table(SuffixAutomaton(symbols.tolist()).moves))
            self.costs.append(math.log2(len(symbols) + 2))

    def _table(self, moves: list[dict[int, int]]) -> np.ndarray:
        """Entry (state, class): twice the next state's offset, plus 1 if a phrase ended before it."""
        start = np.ones(self.width, np.int32)
        for symbol, state in moves[0].items():
            start[symbol] = 2 * self.width * state + 1
        table = np.tile(start, (len(moves), 1))
        for state, out in enumerate(moves):
            for symbol, target in out.items():
                table[state, symbol] = 2 * self.width * target
        return table.ravel()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each text needs in each language: an array (texts, languages)."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = offsets[owner] + nth * PIECE
        lengths = np.minimum(PIECE, offsets[owner + 1] - starts)
        # The longest pieces come first. Each one's predecessor is looked up by its old place.
        order = np.argsort(-lengths, kind="stable")
        place = np.argsort(order)
        before = np.where(nth > 0, np.roll(place, 1), -1)[order]
        starts, lengths = starts[order], lengths[order]
        symbols = self.classes[data]
        entry = np.zeros((len(self.languages), len(order)), np.int32)
        count, end = np.zeros_like(entry), np.zeros_like(entry)
        todo = np.arange(len(order))
        while len(todo):
            count[:, todo], end[:, todo] = self._walk(symbols, starts[todo], lengths[todo], entry[:, todo])
            # A phrase goes on in the next piece. Where that was begun in another state, it is walked again.
            carried = np.where(before >= 0, end[:, before], 0)
            todo = np.flatnonzero((carried != entry).any(axis=0))
            entry = carried
        owner = owner[order]
        found = [np.bincount(owner, of_language, len(sizes)) for of_language in count]
        return np.stack(found, axis=1) + (sizes > 0)[:, None]

    def _walk(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, state: np.ndarray) -> tuple:
        """Phrases that end in each piece, and the state after it, for all languages."""
        active = np.searchsorted(-lengths, -np.arange(PIECE), "left")
        state, count = state.copy(), np.zeros_like(state)
        for at in range(int(lengths.max(initial=0))):
            now = active[at]
            symbol = symbols[starts[:now] + at]
            for k, table in enumerate(self.tables):
                step = table[state[k, :now] + symbol]
                count[k, :now] += step & 1
                np.right_shift(step, 1, out=state[k, :now])
        return count, state

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each lower-case text and its share of the evidence."""
        data, offsets = utf8(column)
        counts = [
            self.phrases(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets, TOGETHER)
        ]
        entropy = np.maximum(np.concatenate(counts), 1) * np.array(self.costs)
        evidence = entropy.min(axis=1, keepdims=True) / entropy
        return [self.languages[k] for k in entropy.argmin(axis=1)], 1 / evidence.sum(axis=1)


def train(labelled: DataFrame, text: str, language: str, per_language: int = 200, sample_bytes: int = 24_000) -> LanguageModel:
    """Learn from a bounded sample of labelled rows: ``per_language`` texts each at most.

    The texts with the lowest hashes are taken, equally long pieces of each, until a
    language has ``sample_bytes`` characters. Rows without a text or a label are left out.
    """
    piece = max(1, 4 * sample_bytes // per_language)
    turn = Window.partitionBy(language).orderBy(F.xxhash64(text), text)
    rows = (
        labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(F.col(language).alias("language"), F.substring(text, 1, piece).alias("text"), F.row_number().over(turn).alias("n"))
        .where(F.col("n") <= per_language)
        .orderBy("language", "n")
    )
    samples: dict[str, str] = {}
    for row in rows.collect():
        samples[row.language] = f"{samples.get(row.language, '')} {row.text}"[:sample_bytes]
    return LanguageModel(samples)


def identify(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (over 0 to 1: how clearly it won), from whole texts.

    A null text, one without any letter, or a model without languages gives ``und`` and
    score 0. Ties go to the language first in the alphabet. Columns named like the new
    ones are replaced.
    """
    spoken = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return df.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        return list(shared.value.predict(batch.column("_lower"))) if batch.num_rows else [[], []]

    guessed = add_columns(df.withColumn("_lower", F.lower(text)), "lang_pred string, score double", compute)
    return guessed.withColumns(
        {
            "lang_pred": F.when(spoken, F.col("lang_pred")).otherwise("und"),
            "score": F.when(spoken, F.col("score")).otherwise(0.0),
        }
    ).drop("_lower")


def held_out(key: str) -> Column:
    """True for the third of the rows that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, learning from two thirds of them."""
    docs = documents(spark, folder)
    model = train(docs.where(~held_out("doc_id")), "text", "lang")
    return identify(docs.select("doc_id", "text", held_out("doc_id").alias("held_out")), "text", model).drop("text")
