"""Conversations as token sequences, with a mask of the tokens that a model is to learn.

A conversation is rendered as one text: each turn is ``<|im_start|>``, its role, ``<|im_sep|>``, what was
said and ``<|im_end|>``. The whole text is encoded once. A byte-level vocabulary gives each token's place
from the lengths of the tokens before it. Turns and tokens are both in order, so a binary search over the
tokens' places finds those of an assistant's words.

The three control strings are tokens of their own. What was said can hold their texts too: in every ``<|``
a backslash is put before the bar (``<\\|``), and one more where there are some already. Taking one away
gives the words back.

Turns are sorted within partitions and read in a stream. A conversation longer than ``PART_CHARS`` is
returned in several parts, cut between turns. As each turn starts with a control token, its tokens are the
same either way, and no task holds a whole long conversation.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.llm.byte_bpe import ByteBpe, load_ranks

START, SEPARATOR, END = CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED_ROLE = "assistant"
# Characters after which a conversation goes on in another part, and characters encoded at a time.
PART_CHARS = 1 << 22

SCHEMA = "conv_id long, part int, n_turns long, formatted string, token_ids binary, loss_mask binary"
_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
_AT_CONTROLS = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where in its bytes the assistant's words start and end."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        start = at + len(head.encode("utf-8"))
        end = start + len(body.encode("utf-8"))
        if role == LEARNED_ROLE:
            spans.append((start, end))
        pieces += [head, body, END]
        at = end + len(END)
    return "".join(pieces), spans


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class ChatEncoder:
    """Encodes rendered conversations; the control strings follow the vocabulary's last id."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bpe: ByteBpe | None = None  # made when something is encoded
        first = max(ranks.values()) + 1
        self._controls = {c: np.uint32(first + i).tobytes() for i, c in enumerate(CONTROLS)}
        self._tokens = {i: t for t, i in ranks.items()} | {first + i: c.encode() for i, c in enumerate(CONTROLS)}
        self._sizes = np.zeros(first + len(CONTROLS), np.int64)
        self._sizes[list(self._tokens)] = [*map(len, self._tokens.values())]

    def __reduce__(self):
        return ChatEncoder, (self._ranks,)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        self._bpe = self._bpe or ByteBpe(self._ranks)
        cut = [_AT_CONTROLS.split(text) for text in texts]
        plain = iter(self._bpe.encode([piece for pieces in cut for piece in pieces[::2]]))
        out = []
        for pieces in cut:
            ids = [next(plain) if i % 2 == 0 else self._controls[piece] for i, piece in enumerate(pieces)]
            out.append(np.frombuffer(b"".join(ids), "<u4"))
        return out

    def mask(self, ids: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
        """1 for each token that overlaps a span of bytes, 0 for the others."""
        ends = np.cumsum(self._sizes[ids])
        starts = ends - self._sizes[ids]
        out = np.zeros(len(ids), np.uint8)
        firsts = np.searchsorted(ends, [s for s, _ in spans], "right")
        lasts = np.searchsorted(starts, [e for _, e in spans], "left")
        for first, last in zip(firsts.tolist(), lasts.tolist()):
            out[first:last] = 1
        return out

    def learned(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The texts that stand under the mask, one for each run of masked tokens."""
        edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
        runs = zip(edges[::2].tolist(), edges[1::2].tolist())
        return [unescape(b"".join(map(self._tokens.__getitem__, ids[a:b].tolist())).decode("utf-8")) for a, b in runs]


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """``conv_id, part, n_turns, formatted, token_ids, loss_mask`` of each conversation.

    ``token_ids`` are packed as little-endian unsigned 32-bit integers; ``loss_mask`` has one byte for each,
    which is 1 in an assistant's words. Turns come in the order of ``turn``, null first, then of role and text.
    A null text or role is empty. Turns without a conversation make one of their own. The parts of a
    conversation (mostly one) stand in one partition, in order.
    """
    encoder = turns.sparkSession.sparkContext.broadcast(ChatEncoder(load_ranks(ranks_path)))
    rows = turns.select(
        F.col(conversation).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )

    def encoded(parts: list[tuple]) -> pa.RecordBatch:
        rendered = [render(said) for _, _, said in parts]
        ids = encoder.value.encode([formatted for formatted, _ in rendered])
        masks = [encoder.value.mask(i, spans) for i, (_, spans) in zip(ids, rendered)]
        columns = [
            pa.array([key for key, _, _ in parts], pa.int64()),
            pa.array([part for _, part, _ in parts], pa.int32()),
            pa.array([len(said) for _, _, said in parts], pa.int64()),
            pa.array([formatted for formatted, _ in rendered], pa.string()),
            pa.array([i.tobytes() for i in ids], pa.binary()),
            pa.array([m.tobytes() for m in masks], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, _NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        key, part, said = None, 0, []
        size = waiting = 0  # characters of the open part, and of all that isn't encoded yet
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("conv_id", "role", "text")]
            for own, name, words in zip(*columns):
                if said and (own != key or size > PART_CHARS):
                    done.append((key, part, said))
                    part, said, size = (part + 1 if own == key else 0), [], 0
                    if waiting > PART_CHARS:
                        yield encoded(done)
                        done, waiting = [], 0
                key = own
                said.append((name, words))
                size += len(words)
                waiting += len(words)
        if said:
            yield encoded([*done, (key, part, said)])

    order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return order.select("conv_id", "role", "text").mapInArrow(run, SCHEMA)
