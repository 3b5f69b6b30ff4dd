"""Counting tokens without encoding every word.

Most words of a text are tokens of their own. Which vocabulary strings encode alone as one
token is settled once, before any text is read. The parts that a tokenizer splits a text
into are then looked up among them, and only the others are merged.

Texts are first cut before the white space that follows other characters. No part of a text
reaches over such a place, and most of these units repeat, so each is counted once.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolake.llm.arrow import add_columns
from promolake.llm.tables import documents, utf8_bytes

#: White space, then anything else. Python counts the separators 1C to 1F as white space, tokenizers do not.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Units of more characters are counted each time; so many shorter ones are remembered.
REMEMBERED_LENGTH = 64
REMEMBERED = 200_000


class TokenCounter(dict):
    """Numbers of tokens of the units seen so far; others are counted when asked for.

    Takes the path of a byte-level BPE tokenizer file. Raises ValueError for tokenizers that
    change the text first or whose added tokens take the white space beside them.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Counts are of whole texts, whatever the file says.
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self.tokenizer.normalizer or any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError(f"{path} does more than splitting and merging")
        names = sorted((t.content for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        model = self.tokenizer.model
        self.whole = frozenset(t for t in self.tokenizer.get_vocab(False) if len(model.tokenize(t)) == 1)

    def __reduce__(self) -> tuple:
        state = {name: self.__dict__[name] for name in ("tokenizer", "added", "whole")}
        return TokenCounter.__new__, (TokenCounter,), state

    def __missing__(self, unit: str) -> int:
        model, whole = self.tokenizer.model, self.whole
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(unit)
        count = sum(1 if part in whole else len(model.tokenize(part)) for part, _ in parts)
        if len(unit) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text. An added token's own string is one token, and splits the text."""
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, UNIT.findall(part))) for part in parts)


def count_tokens(df: DataFrame, text: str, counter: TokenCounter) -> DataFrame:
    """Add ``n_tokens``: the tokens of a text as the counter's tokenizer gives them, 0 for null.

    A column of that name is replaced.
    """

    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array([counter.count(x.as_py() or "") for x in batch.column(text)], pa.int64())]

    return add_columns(df, "n_tokens long", compute)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def size_documents(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a model's limit."""
    texts = documents(spark, folder).select("doc_id", utf8_bytes(F.col("text")).alias("n_bytes"), "text")
    counted = count_tokens(texts, "text", TokenCounter(default_tokenizer()))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
