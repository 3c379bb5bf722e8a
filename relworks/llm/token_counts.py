"""How many pieces texts have, without building the pieces.

An Aho-Corasick automaton enumerates the vocabulary's matches in a word, and dynamic
programming carries only the best score and its number of pieces. The counts equal the number
of ids that ``unigram.encode`` gives.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.llm.unigram import Vocabulary, default_model, load_vocabulary, words_of
from relworks.sources.tables import read_table

#: Words whose counts a worker remembers; the memory is emptied when it is full.
KEPT_WORDS, LONGEST_KEPT = 1_000_000, 64


class Counter(dict):
    """Maps a word (see ``unigram.words_of``) to its number of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores):
            text = piece.decode()
            if score is not None and text and text not in self.matches:
                self.matches.add_word(text, (len(text), score))
        self.matches.make_automaton()
        self.unknown = vocabulary.unknown_score

    def __missing__(self, word: bytes) -> int:
        count = self.count(" " + word.decode("utf-8", "surrogateescape"))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """The number of pieces of the best segmentation. Of equal scores the one whose last
        piece is longest wins, as matches that end together come longest first."""
        best, pieces = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done, single = 0, False  # the text up to ``done`` is settled but for a last unknown character

        def settle(end: int) -> None:
            nonlocal done, single
            while done < end:
                done += 1
                if not single and best[done - 1] + self.unknown > best[done]:
                    best[done] = best[done - 1] + self.unknown
                    pieces[done] = pieces[done - 1] + len(text[done - 1].encode("utf-8", "surrogateescape"))
                single = False

        for last, (length, score) in self.matches.iter(text):
            settle(last)
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], pieces[last + 1] = score, pieces[last + 1 - length] + 1
            single |= length == 1
        settle(len(text))
        return pieces[-1]


@lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def count_pieces(docs: DataFrame, text_col: str = "text", into: str = "pieces", model: str | None = None) -> DataFrame:
    """``docs`` with the number of pieces of ``text_col`` in the column ``into`` (replaced if
    present); 0 for null and empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model or default_model()))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array([sum(map(counter.__getitem__, words_of(t))) if (t := x.as_py()) else 0 for x in texts], pa.int64())

    return docs.withColumn(into, count(docs[text_col].cast("binary")))


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of pieces."""
    return count_pieces(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
