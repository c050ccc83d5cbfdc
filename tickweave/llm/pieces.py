"""Encoding to and decoding from the pieces of a SentencePiece vocabulary.

An Aho-Corasick automaton over all pieces reads a word once. At every character its
output links name the pieces that end there, and each of them relaxes the best score of
that position, so one pass finds the segmentation with the highest total score. The
score of a piece falls with the logarithm of its rank in the vocabulary. Characters
outside the vocabulary become byte pieces, which makes decoding exact for any text.

No piece continues past the space before a word, so words are encoded on their own, and
each Python worker remembers them.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, StringType, StructField, StructType)

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN = -30.0


class Pieces:
    """The pieces of a vocabulary file with byte fallback."""

    def __init__(self, path: str, remember: int = 500_000) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        raw, self.byte, self.score = [], {}, {}
        self.automaton = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(piece[1:-1], 16)] = i
                raw.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                raw.append(b"")
            else:
                raw.append(piece.replace(SPACE, " ").encode())
                if SPACE not in piece.lstrip(SPACE):
                    self.score[piece] = -math.log(i + 1)
                    self.automaton.add_word(piece, (len(piece), self.score[piece], i))
        self.automaton.make_automaton()
        self.raw = pa.array(raw, pa.large_binary())
        self.remember, self.known = remember, {}

    def best(self, word: str) -> list[int]:
        """The ids of the highest-scoring segmentation of a word."""
        score = [0.0] + [-math.inf] * len(word)
        back: list[tuple[int, int]] = [(0, -1)] * (len(word) + 1)
        settled = 0

        def settle(upto: int) -> None:
            nonlocal settled
            while settled < upto:
                settled += 1
                if score[settled] == -math.inf:  # no piece ends here
                    score[settled], back[settled] = score[settled - 1] + UNKNOWN, (1, -1)

        for last, (length, gain, piece) in self.automaton.iter(word):
            settle(last)
            total = score[last + 1 - length] + gain
            if total > score[last + 1]:
                score[last + 1], back[last + 1] = total, (length, piece)
        settle(len(word))
        ids, at = [], len(word)
        while at:
            length, piece = back[at]
            ids += [piece] if piece >= 0 else [self.byte[b] for b in reversed(word[at - 1].encode())]
            at -= length
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = np.array(self.best(word), np.int32).tobytes()
            if len(word) < 50:
                if len(self.known) > self.remember:
                    self.known.clear()
                self.known[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, which gets a space in front; none for an empty text."""
        if not text:
            return np.zeros(0, np.int32)
        if SPACE in text:  # the sign itself is spelled in bytes
            sign = np.array([self.byte[b] for b in SPACE.encode()], np.int32).tobytes()
            first, *rest = text.split(SPACE)
            parts = [self._plain(SPACE + first), *[sign + self._plain(part) for part in rest]]
            return np.frombuffer(b"".join(parts), np.int32)
        return np.frombuffer(self._plain(SPACE + text), np.int32)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self._word, WORDS.findall(text.replace(" ", SPACE))))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL counts as empty."""
        found = [self.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        values = np.concatenate(found) if found else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    def decode_all(self, rows: pa.ListArray) -> pa.Array:
        """The text of each list of ids that ``encode`` gave; NULL counts as empty."""
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        parts = self.raw.take(rows.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False))])
        ends = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int64)
        data = memoryview(parts.buffers()[2] or b"")  # ``take`` stores the parts one after another
        return pa.array([str(data[a + 1: b], "utf-8", "replace") for a, b in pairwise(ends)], pa.string())


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """One vocabulary per file and Python worker."""
    return Pieces(path)


def encode(text: str | Column, vocabulary: str) -> Column:
    """Piece ids of a text; an empty array for an empty or NULL text."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def run(texts: pa.Array) -> pa.Array:
        return pieces(vocabulary).encode_all(texts)
    return run(text)


def decode(ids: str | Column, vocabulary: str) -> Column:
    """The text of an array of piece ids; empty for an empty or NULL array."""
    @F.arrow_udf(StringType())
    def run(rows: pa.Array) -> pa.Array:
        return pieces(vocabulary).decode_all(rows)
    return run(ids)


def encode_checked(text: str | Column, vocabulary: str) -> Column:
    """``ids`` of a text, and whether they decode to it (``exact``), from one encoding."""
    shape = StructType([StructField("ids", ArrayType(IntegerType())), StructField("exact", BooleanType())])

    @F.arrow_udf(shape)
    def run(texts: pa.Array) -> pa.Array:
        ids = pieces(vocabulary).encode_all(texts)
        exact = pc.equal(pieces(vocabulary).decode_all(ids), pc.fill_null(texts, "").cast(pa.string()))
        return pa.StructArray.from_arrays([ids, exact], names=["ids", "exact"])
    return run(text)
