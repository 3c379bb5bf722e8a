"""Encoding text to the pieces of a SentencePiece vocabulary, and decoding it.

The most likely segmentation of a text is found by Viterbi over a double-array trie of the
pieces. A space is the marker that begins a word's first piece, characters without a piece
become one piece for each UTF-8 byte, and one marker is put before the text, as SentencePiece
does; decoding gives back the exact text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.sources.tables import read_table

MARKER = "▁"
#: What a character without a piece costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Texts are encoded in groups of so many bytes; a worker remembers about so many words between groups.
GROUP_BYTES, KEPT_WORDS = 1 << 18, 100_000
#: Bytes of a word that is remembered at most.
LONGEST_KEPT = 64
#: Words whose segmentations are searched side by side.
SIDE_BY_SIDE = 20_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with spaces for markers, and their log probabilities (null: not for text)."""

    pieces: tuple[bytes, ...]
    scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]

    @property
    def unknown_score(self) -> float:
        return min(s for s in self.scores if s is not None) - UNKNOWN_PENALTY


def make_vocabulary(pieces: list[str], scores: list[float | None], byte_ids: list[int]) -> Vocabulary:
    """Scores are rounded to multiples of 2**-20, so that sums are exact and equal ones tie in any order."""
    texts = tuple(p.replace(MARKER, " ").encode() for p in pieces)
    if any(s is not None and re.search(rb"[^ ] ", t) for t, s in zip(texts, scores)):
        raise ValueError("a piece reaches from one word into the next")
    return Vocabulary(texts, tuple(None if s is None else round(s * 2**20) / 2**20 for s in scores), tuple(byte_ids))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, each without the one marker before it.

    No piece reaches from a word into the next, so each can be encoded on its own. Of a run of
    spaces all but the first belong to the word that follows."""
    return text.split(b" ") if b"  " not in text and text[:1] != b" " else re.findall(rb" ( *[^ ]*)", b" " + text)


@lru_cache(maxsize=4)
def load_vocabulary(model: str) -> Vocabulary:
    """The vocabulary in a SentencePiece model file, which must have a piece for every byte.

    A vocabulary made by merging stores each piece's rank (as 0, -1, -2, ...) in place of a log
    probability. Such ranks are turned into log probabilities by Zipf's law: the piece of rank r
    has a probability in proportion to 1 / r.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(sp.vocab_size())
    pieces = [sp.id_to_piece(i) for i in ids]
    byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if any(not sp.is_byte(i) for i in byte_ids):
        raise ValueError(f"{model} has no pieces for single bytes")
    scores: list[float | None] = [None if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
                                  else sp.get_score(i) for i in ids]
    stored = [s for s in scores if s is not None]
    if all(s <= 0 and s == int(s) for s in stored):
        total = sum(1 / (1 - s) for s in stored)
        scores = [None if s is None else -math.log((1 - s) * total) for s in scores]
    return make_vocabulary(pieces, scores, byte_ids)


class Trie:
    """A double-array trie: the child of node s for byte b is base[s] + b, if check there is s."""

    def __init__(self, keys: dict[bytes, int]):
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for b in key:
                node = node.setdefault(b, {})
            node[-1] = value
        self.base, self.check, self.value = [0], [0], [-1]
        free, todo = 1, [(0, tree)]
        while todo:
            at, node = todo.pop()
            self.value[at] = node.pop(-1, -1)
            if not node:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            # A few gaps are tried for the children's slots, then they go to the end.
            low, high = min(node), max(node)
            places = [p - low for p in range(max(free, low), min(free + 40, len(self.check)))]
            base = next((p for p in places if all(p + b >= len(self.check) or self.check[p + b] < 0 for b in node)),
                        max(0, len(self.check) - low))
            more = base + high + 1 - len(self.check)
            if more > 0:
                self.base += [0] * more
                self.check += [-1] * more
                self.value += [-1] * more
            self.base[at] = base
            for b, child in node.items():
                self.check[base + b] = at
                todo.append((base + b, child))
        # Room for any byte after the last node.
        self.check += [-1] * 256


class Encoder:
    """Encodes texts word by word; a word that was seen before is looked up."""

    def __init__(self, vocabulary: Vocabulary):
        trie = Trie({p: i for i, (p, s) in reversed(list(enumerate(zip(vocabulary.pieces, vocabulary.scores))))
                     if s is not None and p})
        self.base, self.check, self.value = (np.array(x, np.int32) for x in (trie.base, trie.check, trie.value))
        self.scores = np.array([-np.inf if s is None else s for s in vocabulary.scores])
        self.byte_ids, self.unknown = np.array(vocabulary.byte_ids, np.int32), vocabulary.unknown_score
        self.known: dict[bytes, bytes] = {}

    def search(self, words: list[bytes]) -> list[bytes]:
        """The piece ids of each word (with its marker), as bytes of 32-bit numbers.

        Viterbi from left to right, for all words at once: of the segmentations with the highest
        summed score the one whose last piece is longest, and so on towards the front.
        ``words`` must be sorted by length, longest first."""
        flat = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
        lengths = np.array([len(w) + 1 for w in words])
        # Position p stands for the text before byte p; a word's end is the next one's start plus one row.
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        row = np.arange(len(words))
        best = np.full(len(flat) + len(words), -np.inf)
        came, piece = np.zeros(len(best), np.int64), np.full(len(best), -1, np.int32)
        best[starts + row] = 0.0
        lead = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)
        for i in range(int(lengths[0]) if len(words) else 0):
            here = row[:np.searchsorted(-lengths, -i)]
            here = here[best[starts[here] + here + i] > -np.inf]
            at = starts[here] + i
            room = lengths[here] - i
            single = np.minimum(lead[flat[at]], room)
            spot, so_far = at + here, best[at + here]
            known = np.zeros(len(here), bool)
            live, node, step = np.arange(len(here)), np.zeros(len(here), np.int32), 0
            while len(live):
                child = self.base[node] + flat[at[live] + step]
                go = self.check[child] == node
                live, node = live[go], child[go]
                step += 1
                found = self.value[node]
                hit = found >= 0
                who, what = live[hit], found[hit]
                known[who[single[who] == step]] = True
                score, to = so_far[who] + self.scores[what], spot[who] + step
                better = score > best[to]
                to = to[better]
                best[to], came[to], piece[to] = score[better], spot[who[better]], what[better]
                more = room[live] > step
                live, node = live[more], node[more]
            score, to = so_far + self.unknown, spot + single
            better = ~known & (score > best[to])
            to = to[better]
            best[to], came[to], piece[to] = score[better], spot[better], -1
        first, end = starts + row, starts + row + lengths
        ids = np.full(len(best), -1, np.int32)
        back, stop = end, first
        while len(back):
            ids[back] = piece[back]
            for k in range(4):  # a character without a piece: one for each of its bytes
                spelled = back[(piece[back] < 0) & (back - came[back] > k)] - k
                ids[spelled] = self.byte_ids[flat[spelled - 1 - np.searchsorted(first, spelled - 1, "right") + 1]]
            back = came[back]
            back, stop = back[back > stop], stop[back > stop]
        taken = ids >= 0
        bounds = np.concatenate([[0], np.cumsum(taken)])[np.append(first, len(best))] * 4
        data = ids[taken].tobytes()
        return [data[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray | None]:
        """Piece ids of UTF-8 texts; null for null, none for an empty text."""
        out: list[np.ndarray | None] = []
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or b"")
            if size >= GROUP_BYTES:
                out += self._encode(group)
                group, size = [], 0
        return out + self._encode(group)

    def _encode(self, texts: list[bytes | None]) -> list[np.ndarray | None]:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        split = [words_of(t) if t else [] for t in texts]
        words = set().union(*split)
        ids = {w: self.known[w] for w in words if w in self.known}
        new = sorted((w for w in words if w not in ids), key=len, reverse=True)
        for k in range(0, len(new), SIDE_BY_SIDE):
            some = new[k:k + SIDE_BY_SIDE]
            ids.update(zip(some, self.search(some)))
        # A text without spaces is one word; such words seldom come again and may be as long as a text.
        self.known.update((w, ids[w]) for w in new if len(w) <= LONGEST_KEPT)
        return [None if t is None else np.frombuffer(b"".join(map(ids.__getitem__, ws)), np.int32) for t, ws in zip(texts, split)]


class Decoder:
    """Maps piece ids back to the UTF-8 text."""

    def __init__(self, vocabulary: Vocabulary):
        self.texts = list(vocabulary.pieces)
        for b, i in enumerate(vocabulary.byte_ids):
            self.texts[i] = bytes([b])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(maxsize=2)
def _decoder(vocabulary: Vocabulary) -> Decoder:
    return Decoder(vocabulary)


def _lists(values: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *(0 if v is None else len(v) for v in values)], dtype=np.int32)
    flat = np.concatenate([v for v in values if v is not None] or [np.empty(0, np.int32)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind), mask=pa.array([v is None for v in values], pa.bool_()))


def _portions(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``GROUP_BYTES``, so that a batch of long ones is never taken apart whole."""
    group = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(bounds, bounds[1:]))


def encode(docs: DataFrame, text_col: str = "text", into: str = "piece_ids", model: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of ``text_col`` in the column ``into`` (replaced if present).

    Null text has null ids, empty text none; repeated rows and an empty table are as any. ``model`` is read on the driver and goes to the
    executors with the function (about 1 MB).
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model or default_model()))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for texts in batches:
            for part in _portions(texts):
                yield _lists(encoder.encode(part.to_pylist()), pa.int32())

    return docs.withColumn(into, ids(docs[text_col].cast("binary")))


def decode(docs: DataFrame, ids_col: str = "piece_ids", into: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with the text of the piece ids in ``ids_col`` in the column ``into``; the inverse of ``encode``."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model or default_model()))

    @F.arrow_udf("binary")
    def text(batch: pa.Array) -> pa.Array:
        decoder = _decoder(shared.value)
        return pa.array([None if not x.is_valid else decoder.decode(x.values.to_numpy(zero_copy_only=False)) for x in batch], pa.binary())

    return docs.withColumn(into, text(docs[ids_col]).cast("string"))


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to the exact text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    both = decode(encode(docs), into="decoded")
    return both.select("doc_id", "piece_ids", F.size("piece_ids").alias("pieces"),
                       F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
