"""Packing of tokenised texts into training sequences under several limits at once.

Placing examples under limits on tokens, segments and loss-bearing tokens is
vector bin packing.  A sequence takes, again and again, the piece whose
demands have the largest dot product with what the sequence has left; a
piece that doesn't fit whole is cut, so a sequence ends short only when the
pieces run out or another limit than that on tokens is reached.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import column_bytes, record_batch, run_tasks

END = np.zeros(1, "<u4").tobytes()
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_order() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary files of byte-level BPE."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokenizer:
    """Ids by a byte-level BPE vocabulary file of the ``tokenizers`` library, as with its default settings.

    The vocabulary runs in tiktoken's encoder, which gives the same ids in a
    quarter of the time.  A space never joins what stands before it, so words
    with the space or line feed before them are encoded apart, and every
    distinct one once.  A text with longer runs of white space is encoded in
    one piece.  Texts that hold an added token of the vocabulary, such as
    ``<|endoftext|>``, are left to the library, which gives the token's own id.
    """

    limit = 400_000
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        self.path, self.library = path, None
        self.added = {t["content"] for t in read["added_tokens"]}
        order = byte_order()
        ranks = {bytes(map(order.__getitem__, piece)): k for piece, k in read["model"]["vocab"].items() if piece not in self.added}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for piece, k in ranks.items():
            self.width[k] = len(piece)
        self.known: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def _by_library(self, text: str) -> bytes:
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.path)
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call and cut the ids where the bytes of each word end."""
        if len(self.known) > self.limit:
            self.known.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        apart = [w for w in new if (bare := w.removeprefix("\n")) and bare == bare.strip()]
        spaced = [w if w[0] == "\n" else " " + w for w in apart]
        self.known.update(dict.fromkeys(new))
        ids = np.array(self.encoding.encode_ordinary("".join(spaced)), "<u4")
        cuts = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(w.encode()) for w in spaced])) + 1
        start, raw = 0, ids.tobytes()
        for word, end in zip(apart, cuts.tolist(), strict=True):
            self.known[word] = raw[4 * start:4 * end]
            start = end

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if any(token in text for token in self.added):
            return self._by_library(text)
        first, *words = text.replace("\n", " \n").split(" ")
        if first != first.rstrip():
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn(words)
        except TypeError:
            return self.whole(text)
        if None in map(self.known.__getitem__, words):
            return self.whole(text)
        return self.whole(first) + b"".join(map(self.known.__getitem__, words))


@dataclass
class Limits:
    """Most tokens, segments and loss-bearing tokens of a sequence."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


class Packer:
    """Places pieces in sequences, at most ``pool`` of them waiting at a time.

    ``loss`` is the share of each text's tokens that bear loss.
    """

    def __init__(self, limits: Limits, first_sequence: int, pool: int = 2048):
        self.limits, self.pool = limits, pool
        self.sequence = first_sequence
        self.items: list[tuple[int, int, int]] = []  # text, start, length
        self.needs: list[tuple[float, float, float]] = []

    def add(self, text: int, length: int, loss: float = 1.0) -> Iterator[tuple[int, int, int, int, int]]:
        """Take one text; yields finished (text, start, length, sequence, offset)."""
        whole = self.limits.tokens if loss * self.limits.tokens <= self.limits.loss_tokens else int(self.limits.loss_tokens / loss)
        start = 0
        while length - start >= whole and whole == self.limits.tokens:
            yield text, start, whole, self.sequence, 0
            self.sequence += 1
            start += whole
        while start < length:
            size = min(whole, length - start)
            self.items.append((text, start, size))
            self.needs.append((size, 1, size * loss))
            start += size
        if len(self.items) >= self.pool:
            yield from self.fill(self.pool // 2)

    def fill(self, leave: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        """Fill sequences until ``leave`` pieces wait."""
        most = self.limits.vector()
        needs, items = np.array(self.needs, float).reshape(-1, 3), list(self.items)
        waiting = np.ones(len(items), bool)
        while waiting.sum() > leave:
            left, offset = most.copy(), 0
            while left[0] >= 1 and left[1] >= 1 and waiting.any():
                fits = waiting & (needs <= left).all(axis=1)
                if fits.any():
                    k = int(np.argmax(np.where(fits, (needs / most) @ (left / most), -1.0)))
                    size = int(needs[k, 0])
                else:  # cut what fills the rest
                    k = int(np.argmax(np.where(waiting, needs[:, 0], -1.0)))
                    share = needs[k, 2] / needs[k, 0]
                    size = int(min(left[0], needs[k, 0], left[2] / share if share else left[0]))
                    if size < 1:
                        break
                text, start, length = items[k]
                yield text, start, size, self.sequence, offset
                used = needs[k] * (size / needs[k, 0])
                used[1] = 1
                left, offset = left - used, offset + size
                if size == length:
                    waiting[k] = False
                else:
                    items[k] = (text, start + size, length - size)
                    needs[k] = (length - size, 1, needs[k, 2] - used[2])
            self.sequence += 1
        self.items = [items[k] for k in np.flatnonzero(waiting)]
        self.needs = [tuple(needs[k]) for k in np.flatnonzero(waiting)]


def pack(docs: DataFrame, tokenizer: str, text: str = "text", ident: str = "doc_id", limits: Limits | None = None) -> DataFrame:
    """One row per piece of a text: its ids as little-endian 32-bit numbers, and its place in a sequence.

    Every text gets id 0 at its end, so a null or empty text is one token.
    Each task packs its own rows, so a sequence never waits for another task;
    only a task's last sequence can end short.  ``offset`` has no gaps from 0.
    Equal rows are packed each.  Other columns are ignored.  An empty table gives no rows.
    """
    limits = limits or Limits()
    kind = docs.schema[ident].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokenizer(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        held: dict[int, list] = {}  # number: id, token ids, tokens not yet placed
        number, rows, names = 0, [], [ident, *(c.split()[0] for c in PIECES.split(", "))]

        def place(pieces: Iterator[tuple[int, int, int, int, int]]) -> None:
            for k, start, length, sequence, offset in pieces:
                owner, ids, left = held[k]
                rows.append((owner, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset))
                held[k][2] = left - length
                if left == length:
                    del held[k]

        def out(type_: pa.DataType) -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), [type_, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3], strict=True)
            batch = record_batch([pa.array(x, t) for x, t in columns], names)
            rows.clear()
            return batch

        type_ = None
        for batch in batches:
            type_ = batch.column(0).type
            for owner, raw in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1)), strict=True):
                ids = encoder.encode(raw.decode()) + END
                held[number] = [owner, ids, len(ids) // 4]
                place(packer.add(number, len(ids) // 4))
                number += 1
            if rows:
                yield out(type_)
        place(packer.fill())
        if rows:
            yield out(type_)

    return run_tasks(docs.select(F.col(ident).alias("ident"), F.col(text).alias("text")), work, f"`{ident}` {kind}, {PIECES}")
