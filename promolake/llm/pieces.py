"""Exact encoding and decoding with SentencePiece models of the merge (BPE) type.

Instead of merging symbol by symbol, the encoder walks a word from left to right with
the longest matching pieces. A piece is accepted if merging it together with its left
neighbour would leave both as they are. If no piece fits, the walk goes one piece back;
a bit per position remembers dead ends. The result is the same as merging's.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm.arrow import add_columns
from promolake.llm.tables import documents

#: Encoded words that a worker remembers before it starts afresh. Longer ones, such as texts
#: without spaces, are encoded each time, so that the memory needed has a bound.
REMEMBERED = 200_000
REMEMBERED_LENGTH = 64


class Encoded(dict):
    """Ids of the parts of texts seen so far; others are encoded when asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(unit)
        if len(unit) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = ids
        return ids


class PieceModel:
    """The pieces of a model and what encoding derives from them.

    Raises ValueError for models that need more than merging: other types than BPE with
    byte fallback, text normalisation, or pieces that reach over a space.
    """

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, int] = {}
        self.byte_ids: list[int] = [0] * 256
        self.ranks: dict[str, float] = {}
        for at in range(library.get_piece_size()):
            piece = library.id_to_piece(at)
            if library.is_byte(at):
                self.byte_ids[int(piece[3:5], 16)] = at
            elif not library.is_control(at) and not library.is_unknown(at):
                self.pieces[piece.replace("▁", " ")] = at
                self.ranks[piece.replace("▁", " ")] = -library.get_score(at)
        probe = " Ａ  é ① "
        if not any(self.byte_ids) or library.decode(library.encode(probe)) != probe:
            raise ValueError(f"{path} is no merge-type model with byte fallback and plain text")
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError(f"{path} has pieces that reach over a space")

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("pieces", "byte_ids", "ranks")}

    @cached_property
    def halves(self) -> dict[str, tuple[str, str]]:
        """For each longer piece that merging can make, the two parts of its last merge."""
        out = {}
        for piece in self.pieces:
            if len(piece) > 1:
                *_, before, after = [list(piece), *self.merges(piece)]
                if after == [piece]:
                    out[piece] = tuple(before)
        return out

    @cached_property
    def whole(self) -> dict[str, bytes]:
        """The pieces that merging can make, with their ids as bytes."""
        return {p: array("i", [at]).tobytes() for p, at in self.pieces.items() if len(p) == 1 or p in self.halves}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.whole))

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.whole:
            matcher.add_word(piece)
        matcher.make_automaton()
        return matcher

    @cached_property
    def unit(self) -> re.Pattern:
        """Parts of a text that no piece reaches over: words with the spaces before them."""
        if any("\n" in piece for piece in self.pieces):
            return re.compile(r" *[^ ]+| +")
        return re.compile(r" *[^ \n]+| +|\n")

    @cached_property
    def known(self) -> Encoded:
        return Encoded(self.encode_unit)

    @cached_property
    def edges(self) -> dict[tuple[str, int], list[tuple[str, float, float]]]:
        return {}

    @cached_property
    def neighbours(self) -> dict[tuple[str, str] | None, bool]:
        return {}

    @cached_property
    def shorter(self) -> dict[str, str | None]:
        """For each piece asked for, the longest piece that it starts with."""
        return {}

    def merges(self, text: str) -> Iterator[list[str]]:
        """The text's parts after each merge: always the best-scored pair, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(self.ranks.get(a + b, math.inf), at) for at, (a, b) in enumerate(pairwise(parts))]
            rank, at = min(pairs, default=(math.inf, 0))
            if rank == math.inf:
                return
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
            yield parts

    def edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The parts that stand at one end of a piece while it is merged, the last first.

        Each comes with the ranks of the merges that make it and that use it up.
        """
        key = (piece, side)
        if key not in self.edges:
            out, used = [], math.inf
            while piece:
                made = self.ranks[piece] if len(piece) > 1 else -1.0
                out.append((piece, made, used))
                piece, used = self.halves.get(piece, ("", ""))[side], made
            self.edges[key] = out
        return self.edges[key]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two together leaves both as they are.

        Undoes their merges, the latest first, and looks at each pair of parts that met
        at the border: would it have merged before either part was used up?
        """
        ranks, lefts, rights = self.ranks, self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_made, a_used), (b, b_made, b_used) = lefts[i], rights[j]
            rank = ranks.get(a + b)
            if rank is not None and rank < a_used and rank <= b_used:
                return False
            if a_made > b_made:
                i += 1
            elif b_made >= 0:
                j += 1
            else:
                return True

    def next_shorter(self, piece: str) -> str | None:
        if piece not in self.shorter:
            ends = range(len(piece) - 1, 0, -1)
            self.shorter[piece] = next((piece[:end] for end in ends if piece[:end] in self.whole), None)
        return self.shorter[piece]

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters that the model lacks stand alone.

        An empty string in ``out`` marks a border that no merge crosses.
        """
        if word in self.whole:
            return [word]
        reach, whole = self.matcher.longest_prefix, self.whole
        neighbours = self.neighbours
        if len(neighbours) > REMEMBERED:
            neighbours.clear()
        out: list[str] = [""]
        dead = bytearray(len(word) + 1)
        at = 0
        while at < len(word):
            piece = word[at : at + reach(word[at : at + self.longest])]
            if piece not in whole:
                piece = self.next_shorter(piece)
                if piece is None:
                    out += [word[at], ""]
                    at += 1
                    continue
            while True:
                while piece is not None:
                    if not dead[at + len(piece)]:
                        left = out[-1]
                        fits = not left or neighbours.get((left, piece))
                        if fits is None:
                            fits = neighbours[left, piece] = self.compatible(left, piece)
                        if fits:
                            break
                    piece = self.next_shorter(piece)
                if piece is not None:
                    break
                dead[at] = 1
                piece = out.pop()
                at -= len(piece)
            out.append(piece)
            at += len(piece)
        return [piece for piece in out if piece]

    def encode_unit(self, unit: str) -> bytes:
        """The ids of a part of a text, as 32-bit integers end to end."""
        whole = self.whole
        return b"".join([whole[p] if p in whole else self.spelled(p) for p in self.split(unit)])

    def spelled(self, character: str) -> bytes:
        """The ids of the bytes of a character that the model lacks."""
        return array("i", [self.byte_ids[b] for b in character.encode()]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, as the library's own encoder gives them."""
        if not text:
            return np.zeros(0, np.int32)
        units = self.unit.findall(" " + text.replace("▁", " "))
        return np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32)

    @cached_property
    def strings(self) -> dict[int, bytes]:
        return {at: piece.encode() for piece, at in self.pieces.items()} | {at: bytes([b]) for b, at in enumerate(self.byte_ids)}

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids without the space that encoding puts in front."""
        text = b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def id_lists(found: list[np.ndarray]) -> pa.Array:
    """The ids of several texts as one column."""
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))


def encode_texts(df: DataFrame, text: str, model: PieceModel) -> DataFrame:
    """Add ``ids`` (array of int) for whole texts; a null or empty text has none.

    A column of that name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        return [id_lists([shared.value.encode(x.as_py()) for x in batch.column(text)])]

    return add_columns(df, "ids array<int>", compute)


def round_trip(df: DataFrame, text: str, model: PieceModel) -> DataFrame:
    """Add ``ids`` as ``encode_texts`` does and ``decoded``, the text that the ids give back.

    Encoding and decoding one after another would keep two Python workers and two models
    busy for every task.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        found = [shared.value.encode(x.as_py()) for x in batch.column(text)]
        return [id_lists(found), pa.array(map(shared.value.decode, found), pa.string())]

    return add_columns(df, "ids array<int>, decoded string", compute)


def decode_ids(df: DataFrame, ids: str, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of a column of ids; null counts as no ids."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        found = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in batch.column(ids))
        return [pa.array(map(shared.value.decode, found), pa.string())]

    return add_columns(df, "decoded string", compute)


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode all documents and decode the ids again; one row of digests per document."""
    model = PieceModel(model_path or default_model())
    return round_trip(documents(spark, folder).select("doc_id", "text"), "text", model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
