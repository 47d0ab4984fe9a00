"""Scoring of texts by context-tree weighting over bytes.

Every byte is eight binary decisions, each with its own tree of contexts: the
bytes before it.  A node estimates the next bit after Krichevsky and
Trofimov; weighting mixes the estimates of all depths, by how well each
would have coded the corpus.

Everything comes from one table, how often each run of ``depth`` + 1 bytes
occurs in the training texts.  Tasks count runs in bulk and a shuffle adds
the counts.  The table also lists the runs of the texts to be scored, so each
lookup hits.  The root is always split: no corpus is better coded without any
context.

Trees are cut at ``NEAR`` bytes of context.  What lies deeper is worked out in
parts, each with all runs that share those bytes.  The levels above have few
nodes, however long the corpus is, and every part gets them whole.

Texts are scored in blocks.  A block's distinct runs meet their probabilities
in a join and then the block's texts, so no task holds the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import WordHashes, add_columns, column_bytes, record_batch, run_tasks, save
from thermoflow.session import ship_library

LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
#: Bytes that one numpy pass takes at most, unless a single text has more.
CHUNK = 1 << 20
#: Bytes of text that are scored together, unless a single text has more.
BLOCK = 16 << 20
#: Bytes of context that the runs of a part share.
NEAR = 3
#: Runs that are weighed in one go, unless a single part has more.
WEIGHED = 400_000
EMPTY = np.uint64(2 ** 64 - 1)


def modelled(text: bytes) -> bytes:
    """What is scored: words in lower case, a space between them and a line feed at the end."""
    return b" ".join(text.translate(LOWER).split()) + b"\n"


def runs(texts: list[bytes], depth: int) -> np.ndarray:
    """For each byte of each text, its code: the ``depth`` bytes before it, nearest first, then itself.

    Line feeds stand before a text's first byte.
    """
    lead = b"\n" * depth
    joined = np.frombuffer(lead + lead.join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    starts = depth + np.cumsum([0, *(lengths[:-1] + depth)])
    inside = np.repeat(starts - np.cumsum([0, *lengths[:-1]]), lengths) + np.arange(lengths.sum())
    code = np.zeros(len(joined), np.uint64)
    for back in range(1, depth + 1):
        code[back:] |= joined[:-back].astype(np.uint64) << np.uint64(8 * (depth + 1 - back))
    return (code | joined)[inside]


def pieces(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in order, at most ``CHUNK`` bytes at a time, each list with the index of its first."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield first, texts[first:k]
            first, size = k, 0
        size += len(text)
    if texts:
        yield first, texts[first:]


def counts(docs: DataFrame, depth: int) -> DataFrame:
    """``kind, key, n``: of runs (kind 0) and words (kind 1), how often they occur in rows with ``train``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {0: ([], []), 1: ([], [])}
        hashes = WordHashes()

        def add(kind: int, keys: np.ndarray, n: np.ndarray) -> None:
            """Add counts of different keys, and bring them together when they are many."""
            held, sums = tables[kind]
            held.append(keys)
            sums.append(n)
            if sum(map(len, held)) > 3_000_000:
                keys, of = np.unique(np.concatenate(held), return_inverse=True)
                held[:], sums[:] = [keys], [np.bincount(of, np.concatenate(sums), len(keys)).astype(np.int64)]

        for batch in batches:
            texts = [modelled(t) for t in column_bytes(batch.column(0))]
            train = batch.column(1).to_numpy(zero_copy_only=False)
            for first, part in pieces(texts):
                for seen in (True, False):
                    chosen = [t for k, t in enumerate(part, first) if train[k] == seen]
                    if chosen:
                        every, n = np.unique(runs(chosen, depth), return_counts=True)
                        add(0, every, n if seen else np.zeros(len(n), np.int64))
                    if seen and chosen:
                        add(1, *np.unique(hashes.of(chosen)[0], return_counts=True))
        for kind, (held, sums) in tables.items():
            for keys, n in zip(held, sums, strict=True):
                for k in range(0, len(keys), 100_000):
                    part = keys[k:k + 100_000]
                    yield record_batch([np.full(len(part), kind, np.int32), part.view(np.int64), n[k:k + 100_000]], ["kind", "key", "n"])

    return (run_tasks(docs.select("text", "train"), work, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for x of a half and more."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4) + np.log(x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def parent(node: np.ndarray) -> np.ndarray:
    """The node with one byte of context less, the deepest."""
    return node >> np.uint64(16) << np.uint64(8) | node & np.uint64(255)


class Branches:
    """Some levels of the trees, deepest first, over rows that each belong to one ``node`` of the deepest level.

    A node is its context and, in the last byte, the bits already known of the
    next byte after a leading one.  ``below`` has the log weights of the rows'
    own trees; without it, the trees end here.
    """

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, levels: int):
        self.levels = []
        for level in range(levels):
            node, of = np.unique(parent(node) if level else node, return_inverse=True)
            zeros, ones = np.bincount(of, zeros, len(node)), np.bincount(of, ones, len(node))
            own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)
            if below is None:
                below, share = own, np.ones(len(node))
            else:
                below = np.logaddexp(own, np.bincount(of, below, len(node))) - np.log(2)
                share = np.exp(own - np.log(2) - below)
            self.levels.append((of, zeros, ones, share))
        self.node, self.zeros, self.ones, self.weight = node, zeros, ones, below

    def mix(self, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the probability of its bit by these levels, and its node at the top."""
        row, p = np.arange(len(one)), np.zeros(len(one))
        for of, a, b, share in self.levels:
            row = of[row]
            p = share[row] * (np.where(one, b[row], a[row]) + 0.5) / (a[row] + b[row] + 1) + (1 - share[row]) * p
        return p, row


def bits(code: np.ndarray, n: np.ndarray, levels: int) -> Iterator[tuple[np.ndarray, Branches]]:
    """For each bit of the last byte, whether it is one and the deepest ``levels`` of its trees."""
    byte = code & np.uint64(255)
    for bit in range(7, -1, -1):
        opening = byte >> np.uint64(bit + 1) | np.uint64(1 << 7 - bit)
        one = (byte >> np.uint64(bit) & np.uint64(1)).astype(bool)
        node = code >> np.uint64(8) << np.uint64(8) | opening
        yield one, Branches(node, np.where(one, 0, n), np.where(one, n, 0), None, levels)


def whole_parts(batches: Iterator[pa.RecordBatch], shift: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and counts in order, many parts at a time and none of them cut."""
    held, size, enough = [], 0, WEIGHED
    for batch in batches:
        held.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
        size += batch.num_rows
        if size >= enough:
            code, n = map(np.concatenate, zip(*held, strict=True))
            others = np.flatnonzero(code >> np.uint64(shift) != code[-1] >> np.uint64(shift))
            cut = others[-1] + 1 if len(others) else 0
            if cut:
                yield code[:cut], n[:cut]
            held, size = [(code[cut:], n[cut:])], len(code) - cut
            enough = max(WEIGHED, 2 * size)
    if size:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def probabilities(table: DataFrame, depth: int) -> DataFrame:
    """``key, logp`` (base 10) for every run in ``key, n``: its last byte's probability after the bytes before it."""
    near = min(NEAR, depth)
    shift = 8 * (depth + 1 - near)
    parts = table.select("key", "n").repartition(F.shiftrightunsigned("key", shift)).sortWithinPartitions("key")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, n in whole_parts(batches, shift):
            for _, deep in bits(code, n, depth - near + 1):
                # Multiples of a power of two have the same sum in any order.
                weight = np.round(deep.weight * 2 ** 24) / 2 ** 24
                yield record_batch([parent(deep.node).view(np.int64), deep.zeros, deep.ones, weight], ["node", "zeros", "ones", "below"])

    def upper(rows: pd.DataFrame) -> pd.DataFrame:
        node = rows["node"].to_numpy().view(np.uint64)
        high = Branches(node, *(rows[c].to_numpy() for c in ("zeros", "ones", "below")), near - 1)
        return pd.DataFrame({"node": rows["node"], **{name: high.mix(np.full(len(node), name == "one"))[0] for name in ("zero", "one")}})

    nodes = (run_tasks(parts, weigh, "node long, zeros double, ones double, below double")
             .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))))
    top = (nodes.groupBy(F.shiftrightunsigned("node", 8 * max(near - 1, 1)).alias("nearest"))
           .applyInPandas(upper, "node long, zero double, one double").toArrow().sort_by("node"))
    shared = table.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("node", "zero", "one")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above, if_zero, if_one = shared.value
        for code, n in whole_parts(batches, shift):
            total = np.zeros(len(code))
            for one, deep in bits(code, n, depth - near + 1):
                p, row = deep.mix(one)
                at = np.searchsorted(above, parent(deep.node).view(np.int64))[row]
                total += np.log(np.where(one, if_one[at], if_zero[at]) + (1 - if_zero[at] - if_one[at]) * p)
            yield record_batch([code.view(np.int64), total / np.log(10)], ["key", "logp"])

    return run_tasks(parts, finish, "key long, logp double")


class Lookup:
    """Values of 64-bit keys in a table with open addresses, for whole arrays at once; 0 for keys that it lacks."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(len(keys) * 2 + 1))))
        self.keys, self.values = np.full(1 << self.bits, EMPTY), np.zeros(1 << self.bits, np.float32)
        left, slot = np.arange(len(keys)), self.slots(keys)
        while len(left):
            free = self.keys[slot[left]] == EMPTY
            trying = left[free]
            self.keys[slot[trying]] = keys[trying]
            placed = trying[self.keys[slot[trying]] == keys[trying]]
            self.values[slot[placed]] = values[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            slot[left] = slot[left] + 1 & (1 << self.bits) - 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        slot = self.slots(keys)
        out = self.values[slot]
        left = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != EMPTY))
        while len(left):
            slot[left] = slot[left] + 1 & (1 << self.bits) - 1
            out[left] = self.values[slot[left]]
            left = left[(self.keys[slot[left]] != keys[left]) & (self.keys[slot[left]] != EMPTY)]
        return out


def block_runs(texts: DataFrame, depth: int) -> DataFrame:
    """``block, key``: the distinct runs of each block in ``block, text``; some come twice where tasks share a block."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []

        def flush() -> Iterator[pa.RecordBatch]:
            keys = np.unique(np.concatenate(held)).view(np.int64)
            for k in range(0, len(keys), 100_000):
                part = keys[k:k + 100_000]
                yield record_batch([np.full(len(part), block), part], ["block", "key"])
            held.clear()

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            raw = column_bytes(batch.column(1))
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if low == high:
                    continue
                if held and blocks[low] != block:
                    yield from flush()
                block = blocks[low]
                held.extend(np.unique(runs(part, depth)) for _, part in pieces([modelled(t) for t in raw[low:high]]))
        if held:
            yield from flush()

    return run_tasks(texts, work, "block long, key long")


def tree_scores(texts: DataFrame, logp: DataFrame, depth: int) -> DataFrame:
    """``row_id, score`` of each text in ``block, row_id, text``: the sum of its runs' ``logp``."""
    def work(rows: pa.Table, known: pa.Table) -> pa.Table:
        found = Lookup(known["key"].to_numpy().view(np.uint64), known["logp"].to_numpy())
        score = []
        for _, part in pieces([modelled(t) for t in column_bytes(rows["text"].combine_chunks())]):
            score.append(np.add.reduceat(found.of(runs(part, depth)).astype(np.float64), np.cumsum([0, *map(len, part[:-1])])))
        return pa.table({"row_id": rows["row_id"], "score": np.concatenate(score)})

    ship_library(texts.sparkSession)
    # Runs take far more room than the text that Spark estimates them by, so neither side may be broadcast.
    known = block_runs(texts.select("block", "text"), depth).join(logp.withColumn("logp", F.col("logp").cast("float")).hint("merge"), "key").select("block", "key", "logp")
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(work, "row_id long, score double")


SCORES = ("row_id long, block long, n_tokens long, frequent_known long, frequent_logs double, "
          "rare array<long>, rare_counts array<int>")


def score_texts(docs: DataFrame, train: str, text: str = "text", depth: int = 5, frequent: int = 1_000_000) -> DataFrame:
    """``docs`` packed in ``row``, beside the scores of the whole text in lower case.

    ``train`` is a condition that says which rows to learn from.  ``score`` is
    the log10 probability of words, spaces and the end of text by the context
    tree; ``bytes`` its length, so the code length per byte follows.
    ``base_score`` is that of a word model with add-one counts, ``n_known``
    the tokens that occur in training texts, ``train_tokens`` all of those.

    Null counts as empty, and an empty text has its end to score.  Without
    training rows every bit has probability one half.  Equal rows get equal
    scores; an empty table gives no rows.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    counted = save(counts(chosen, depth), "context-tree/counts")
    table, words = counted.where("kind = 0").select("key", "n"), counted.where("kind = 1").select("key", "n")
    ends = chosen.where("train").count()
    seen = words.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    total, distinct = (seen["n"] or 0) + ends, seen["v"] + (ends > 0)

    least = _threshold(words, frequent)
    often = words.where(F.col("n") >= least).toArrow()
    shared = spark.sparkContext.broadcast((often["key"].to_numpy().view(np.uint64), often["n"].to_numpy().astype(np.float32)))
    scored = save(add_columns(docs, SCORES + ", bytes long", scorer(shared, text, ends)), "context-tree/words")
    texts = scored.select("block", "row_id", F.col("row").getField(text).cast("string").alias("text"))
    scores = save(tree_scores(texts, probabilities(table, depth), depth), "context-tree/scores")
    rare = (scored.select("row_id", F.explode(F.arrays_zip("rare", "rare_counts")).alias("word"))
            .select("row_id", F.col("word.rare").alias("key"), F.col("word.rare_counts").alias("times"))
            .join(words.where(F.col("n") < least), "key")
            .groupBy("row_id").agg(F.sum("times").alias("rare_known"), F.sum(F.expr("times * log10(n + 1)")).alias("rare_logs")))
    logs = F.expr("frequent_logs + coalesce(rare_logs, 0)") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.join(scores, "row_id").join(rare, "row_id", "left").select(
        "row", "n_tokens", F.expr("frequent_known + coalesce(rare_known, 0)").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        logs.alias("base_score"), "score", "bytes")


def _threshold(words: DataFrame, most: int) -> int:
    """The least count that at most ``most`` words have or exceed."""
    kept, least = 0, 2 ** 62
    for n, many in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if kept + many > most:
            break
        kept, least = kept + many, n
    return least


def scorer(shared, text: str, ends: int) -> Callable[[pa.StructArray, int], list]:
    """Block and word scores of each row of a batch; words that aren't frequent are listed for a join."""
    ready: list = []
    block, filled = 0, BLOCK

    def work(row: pa.StructArray, start: int) -> list:
        nonlocal block, filled
        if not ready:
            ready.extend((Lookup(*shared.value), WordHashes()))
        count_of, hashes = ready
        texts = [modelled(t) for t in column_bytes(pc.struct_field(row, text))]
        blocks, n_tokens, known, logs, rare, times = [], [], [], [], [], []
        for k, one in enumerate(texts, start):
            if filled + len(one) > BLOCK:
                block, filled = k, 0
            filled += len(one)
            blocks.append(block)
        for _, part in pieces(texts):
            every, cuts = hashes.of(part)
            counted = count_of.of(every).astype(np.float64)
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                words, n = every[low:high], counted[low:high]
                often = n > 0
                key, many = np.unique(words[~often], return_counts=True)
                n_tokens.append(len(words) + 1)
                known.append(int(often.sum()) + (ends > 0))
                logs.append(float(np.log10(n[often] + 1.0).sum() + np.log10(ends + 1)))
                rare.append(key.view(np.int64))
                times.append(many.astype(np.int32))
        return [np.arange(start, start + len(texts)), np.array(blocks), np.array(n_tokens), np.array(known, np.int64), np.array(logs),
                pa.array(rare, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32())), np.array([len(t) for t in texts])]

    return work
