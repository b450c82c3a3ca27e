"""Byte-level BPE: texts to token ids and back, with a merge queue that suits very long words.

A text is cut into pre-tokens by the vocabulary's split pattern. In each, the adjacent pair
with the lowest merge rank is joined until no pair has a rank; of equal ranks the leftmost
goes first. The pairs wait in one bucket for each rank, and two levels of bitmaps over the ranks
find the lowest bucket in use with two find-first-set steps. A merge only touches its two
neighbours, and entries that it outdates are skipped when they come up. So a pre-token of n
bytes takes about n steps, where rescanning it for each merge would take n².

One queue serves all new pre-tokens of a stretch of text, laid end to end. Each task encodes
its own documents. The encoder (about a megabyte, of the vocabulary's fixed size) is sent to each
Python worker once. There it remembers the ids of pieces of text, up to a fixed number.

Token ids are packed as little-endian unsigned 32-bit integers, as token files hold them:
``numpy.frombuffer(ids, "<u4")`` reads them.
"""

import base64
import re
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# The split pattern that the ranks were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Under this pattern a space starts a new pre-token unless white space or the end follows it. Texts
# without such a space can be cut at spaces first, and the pieces are remembered whole.
SPACE_IN_RUN = re.compile(r" (?:\s|\Z)")

# Texts in a memory's recent part before that becomes the older one.
REMEMBERED = 100_000
# Characters of text whose new pre-tokens share a queue.
STRETCH = 1 << 22
# Factor that makes one number of two ids.
PAIR = 1 << 32


class RankQueue:
    """Positions waiting in one bucket for each merge rank.

    A bit of ``top`` says that a word of ``words`` isn't zero, a bit of a word that a rank's
    bucket isn't empty.
    """

    def __init__(self, ranks: int):
        self.width = isqrt(ranks) + 1
        self.words = [0] * self.width
        self.top = 0
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(positions)
        else:
            self.buckets[rank] = [positions]
            word, bit = divmod(rank, self.width)
            self.words[word] |= 1 << bit
            self.top |= 1 << word

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions from left to right, each once; only while ``top`` isn't zero."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word * self.width + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        return rank, np.unique(np.concatenate(self.buckets.pop(rank)))


class Memory:
    """Packed ids of texts that came up lately; what has not been wanted for long is forgotten."""

    def __init__(self):
        self.recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def missing(self, wanted: set[str]) -> list[str]:
        """The texts whose ids aren't known; those of the others are in ``recent`` now."""
        if len(self.recent) > REMEMBERED:
            self.recent, self._older = {}, self.recent
        absent = wanted.difference(self.recent)
        again = absent.intersection(self._older)
        self.recent.update((text, self._older[text]) for text in again)
        return list(absent.difference(again))


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._source = (ranks, pattern)
        self._tokens = {i: t for t, i in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._cut_at_spaces = pattern == SPLIT_PATTERN
        self._stop = max(ranks.values(), default=0) + 1  # stands between pre-tokens and joins with nothing
        pairs = {}  # two ids, as one number, to the id of what they make
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * PAIR + right] = rank
        self._pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self._pair_ranks = np.array([*(pairs[p] for p in sorted(pairs)), -1])
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # Packed ids of pre-tokens, and of what may follow a space, with the space.
        self._words, self._after_space = Memory(), Memory()

    def __reduce__(self):
        return ByteBpe, self._source

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens, -1 where there is none."""
        wanted = left * PAIR + right
        at = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[at] == wanted, self._pair_ranks[at], -1)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token."""
        stop = self._stop
        # All words end to end, with a stop before the first and after each.
        sizes = np.array([*map(len, words)], np.int64)
        tokens = np.full(sizes.sum() + len(words) + 1, stop)
        stops = np.cumsum([0, *(sizes + 1)])
        inside = np.ones(len(tokens), bool)
        inside[stops] = False
        tokens[inside] = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        # The linked list of tokens, and the rank of the pair that starts at each.
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        waiting = np.append(self._rank(tokens[:-1], tokens[1:]), -1)
        queue = RankQueue(stop)

        def push(places: np.ndarray) -> None:
            places = places[waiting[places] >= 0]
            places = places[np.argsort(waiting[places], kind="stable")]
            ranks = waiting[places]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else ranks
            for rank, first, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
                queue.push(rank, places[first:end])

        push(np.arange(len(tokens)))
        while queue.top:
            rank, places = queue.pop()
            places = places[waiting[places] == rank]  # the others were outdated by earlier merges
            if not len(places):
                continue
            overlaps = np.append(False, after[places[:-1]] == places[1:])
            if overlaps.any():  # of overlapping pairs every second one goes, from the left
                order = np.arange(len(places))
                places = places[(order - np.maximum.accumulate(np.where(overlaps, 0, order))) % 2 == 0]
            gone = after[places]
            end = after[gone]
            tokens[places], tokens[gone] = rank, -1
            after[places], before[end] = end, places
            waiting[gone] = -1
            waiting[places] = self._rank(tokens[places], tokens[end])
            left = before[places]
            waiting[left] = self._rank(tokens[left], tokens[places])
            push(np.concatenate([places, left]))
        left_over = tokens[tokens >= 0]
        ends = np.flatnonzero(left_over == stop) * 4
        packed = left_over.astype("<u4").tobytes()
        return [packed[a + 4 : b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [t.split(" ") if self._cut_at_spaces and not SPACE_IN_RUN.search(t) else [t] for t in texts]
        starts = [self._split(pieces[0]) for pieces in cut]
        new = self._after_space.missing(set().union(*[pieces[1:] for pieces in cut]))
        spaced = [self._split(f" {piece}") for piece in new]
        unknown = self._words.missing(set().union(*starts, *spaced))
        word, piece = self._words.recent, self._after_space.recent
        word.update(zip(unknown, self._merge([w.encode("utf-8") for w in unknown])))
        piece.update((p, b"".join(map(word.__getitem__, found))) for p, found in zip(new, spaced))
        return [
            b"".join([*map(word.__getitem__, start), *map(piece.__getitem__, pieces[1:])])
            for start, pieces in zip(starts, cut)
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of whole texts, without special tokens."""
        out: list[bytes] = []
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= STRETCH or i == len(texts) - 1:
                out += self._encode(texts[first : i + 1])
                first, size = i + 1, 0
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _with_column(df: DataFrame, field: StructField, column) -> DataFrame:
    """``df`` with one more column, which ``column`` makes from each Arrow batch."""
    kept = df.drop(field.name)
    order = [c for c in df.columns if c in kept.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in order]
            yield pa.RecordBatch.from_arrays([*arrays, column(batch)], [*order, field.name])

    return df.mapInArrow(run, StructType([*kept.schema.fields, field]))


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the packed token ids of each whole text; a null text counts as empty and gets no ids.

    A column that is already named ``ids`` is replaced.
    """
    bpe = df.sparkSession.sparkContext.broadcast(ByteBpe(load_ranks(ranks_path)))

    def column(batch: pa.RecordBatch) -> pa.Array:
        texts = batch.column(batch.schema.get_field_index(text)).fill_null("").to_pylist()
        return pa.array(bpe.value.encode(texts), pa.binary())

    return _with_column(df, StructField(ids, BinaryType()), column)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that packed token ids stand for; no bytes for null.

    A column that is already named ``decoded`` is replaced. An id outside the vocabulary fails.
    """
    bpe = df.sparkSession.sparkContext.broadcast(ByteBpe(load_ranks(ranks_path)))

    def column(batch: pa.RecordBatch) -> pa.Array:
        packed = batch.column(batch.schema.get_field_index(ids)).fill_null(b"")
        return pa.array([bpe.value.decode(x.as_py()) for x in packed], pa.binary())

    return _with_column(df, StructField(decoded, BinaryType()), column)
