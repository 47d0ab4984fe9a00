"""Encoding and decoding by a BPE model of the sentencepiece library, without running its merge loop on texts.

A split into pieces is the one that merging would give exactly when every
two neighbours, merged anew by themselves, come out as they are.  So the
encoder walks over a word and takes the longest piece that fits its left
neighbour, tries shorter ones, and steps back where none does.  A bitfield
keeps the positions from which no way leads on, so none is tried twice.

The model must leave texts as they are (identity normalisation, a space in
front, runs of spaces kept) and fall back to bytes, as byte-fallback BPE
models do; others are refused.
"""

from __future__ import annotations

import itertools
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import column_bytes, record_batch, run_tasks

SPACE = "▁"
NEVER = float("-inf")
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Remembered(dict):
    """Results of a function, each found when it is first asked for."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, key: int | str) -> int | bool | bytes:
        found = self[key] = self.find(key)
        return found


class PieceCodec:
    """Ids of texts and texts of ids."""

    limit = 600_000

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        if model.decode(model.encode(" a  b ")) != " a  b ":
            raise ValueError("the model changes white space")
        self.bytes = {int(names[k][3:5], 16): k for k in range(len(names)) if model.is_byte(k)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte pieces")
        plain = [k for k in range(len(names)) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.names, self.ids = names, {names[k]: k for k in plain}
        self.scores = {names[k]: model.get_score(k) for k in plain}
        byte_of = {k: bytes([b]) for b, k in self.bytes.items()}
        self.written = [b"" if model.is_control(k) else byte_of.get(k, names[k].replace(SPACE, " ").encode()) for k in range(len(names))]
        self.automaton = ahocorasick.Automaton()
        for k in plain:
            self.automaton.add_word(names[k], k)
        self.automaton.make_automaton()
        self.lengths = [len(name) for name in names]
        self.shorter_of = Remembered(self.shorter)
        self.line_feeds = any("\n" in name for name in self.ids)
        self.characters = {name for name in self.ids if len(name) == 1}
        self.grown: dict[tuple[int, bool], list[tuple[float, str]] | None] = {}
        self.fits = Remembered(lambda pair: self.neighbours(pair >> 20, pair & (1 << 20) - 1))
        self.known = Remembered(self.word_ids)

    def edges(self, piece: int, last: bool) -> list[tuple[float, str]] | None:
        """How a piece's outer part grows while the piece is merged from characters.

        For each state, the score of the merge that ends it and the part at
        the edge; None if merging doesn't give the piece.
        """
        key = (piece, last)
        if key not in self.grown:
            parts, states = list(self.names[piece]), []
            while True:
                best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores), default=None)
                states.append((best[0] if best else NEVER, parts[-1 if last else 0]))
                if not best:
                    break
                parts[-best[1]:2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]
            self.grown[key] = states if len(parts) == 1 else None
        return self.grown[key]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether merging keeps the two pieces apart and whole; ``left`` is -1 at the start.

        Both are merged anew side by side.  They would join if, at some
        time, the parts at the border were the best pair; of equal scores the
        leftmost pair is merged first.
        """
        after = self.edges(right, False)
        before = self.edges(left, True) if left >= 0 else [(NEVER, "")]
        if after is None or before is None:
            return False
        i = j = 0
        while left >= 0:
            (next_left, a), (next_right, b) = before[i], after[j]
            joined = self.scores.get(a + b, NEVER)
            if joined > next_left and joined >= next_right and joined > NEVER:
                return False
            if next_left == next_right == NEVER:
                break
            if next_left >= next_right:
                i += 1
            else:
                j += 1
        return True

    def shorter(self, piece: int) -> int:
        """The longest piece that this one begins with; -1 if there is none."""
        name = self.names[piece]
        return next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), -1)

    def split(self, text: str) -> list[int]:
        """Pieces of a text whose characters are all pieces."""
        lengths, fits, shorter_of, longest = self.lengths, self.fits, self.shorter_of, self.automaton.iter_long
        open_, pieces, at, last, size = -1, [], 0, -1, len(text)  # all bits of -1 are set
        ahead = longest(text)  # the longest piece at the start, then the longest after it, and so on
        _, piece = next(ahead)
        while True:
            tried = piece
            while piece >= 0:
                end = at + lengths[piece]
                if open_ >> end & 1 and fits[last << 20 | piece]:
                    break
                piece = shorter_of[piece]
            if piece >= 0:
                pieces.append(piece)
                if end == size:
                    return pieces
                at, last = end, piece
                if piece != tried:
                    ahead = longest(text, at)
                _, piece = next(ahead)
            else:
                open_ &= ~(1 << at)
                piece = pieces.pop()
                at -= lengths[piece]
                last = pieces[-1] if pieces else -1
                ahead = iter(())

    def unit_ids(self, unit: str) -> list[int]:
        """Ids of a word; characters without a piece become bytes and part what stands beside them."""
        if self.characters.issuperset(unit):
            return self.split(unit)
        ids: list[int] = []
        for known, run in itertools.groupby(unit, self.characters.__contains__):
            ids += self.split("".join(run)) if known else [self.bytes[b] for b in "".join(run).encode()]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids without the space in front."""
        return b"".join(map(self.written.__getitem__, ids)).decode(errors="replace").removeprefix(" ")

    def word_ids(self, word: str) -> bytes:
        """Ids of a word with the space in front; a line feed at its start stands for the space."""
        return array("i", self.unit_ids(word if word[:1] == "\n" else SPACE + word)).tobytes()

    def encode(self, text: str) -> tuple[bytes, str]:
        """Little-endian 32-bit ids of a text, and the text that they decode to.

        No piece has a space after another character, and none has a line
        feed, so words are encoded apart, and every distinct one once.
        """
        if not text:
            return b"", ""
        text = text.replace(" ", SPACE)
        cut = text.replace("\n", SPACE + "\n")
        if self.line_feeds or SPACE * 2 in cut or cut[0] == SPACE or cut[-1] == SPACE:
            ids = list(itertools.chain.from_iterable(map(self.unit_ids, UNITS.findall(SPACE + text))))
            return array("i", ids).tobytes(), self.decode(ids)
        if len(self.known) > self.limit:
            self.known.clear()
        ids = b"".join(map(self.known.__getitem__, cut.split(SPACE)))
        return ids, self.decode(array("i", ids))


def encode_texts(docs: DataFrame, model: str, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """``ident``, ``ids`` and ``decoded``: the ids of each whole text, and what they decode to.

    A null or empty text has no ids.  Equal rows give equal results, an empty
    table none; other columns are ignored.
    """
    kind = docs.schema[ident].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                found = [codec.encode(raw.decode()) for raw in column_bytes(part.column(1))]
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)], dtype=np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids for ids, _ in found))])
                yield record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values), pa.array([t for _, t in found], pa.string())],
                                   [ident, "ids", "decoded"])

    return run_tasks(docs.select(F.col(ident).alias("ident"), F.col(text).alias("text")), work, f"`{ident}` {kind}, ids array<int>, decoded string")
