"""Removal of passages that occur more than once in a corpus, found with an FM-index for each shard.

A window of ``window`` words is a repeat if the same words start anywhere
else.  Equal windows have the same anchor: the smallest hash among the short
word groups inside.  So anchors that occur once rule out nearly all text
before any of it is moved, and the rest is cut into passages that are dealt
out by anchor: each shard holds everything that its windows can match.

A shard indexes its passages and streams them through the index by backward
search, which reports all stretches that occur twice.  An anchor that occurs
very often has its windows dealt out one by one, each by its own hash, so
that a common passage with different text around it doesn't gather in a
shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.fm_index import FMIndex
from thermoflow.llm.tasks import WordHashes, add_columns, broadcast_if_small, column_bytes, record_batch, run_tasks, save, window_hashes, word_chunks

#: Words of an anchor; most windows of a passage; words of a shard's index, unless one anchor has more.
GROUP, RUN, INDEX_WORDS = 8, 28, 1_000_000


def rolling(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``size`` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def window_anchors(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window from each word on, and which windows lie within one text."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, bool)
    least = rolling(window_hashes(words, GROUP), window - GROUP + 1, np.minimum)
    start = np.arange(len(least))
    return least, start + window <= ends[1:][np.searchsorted(ends[1:], start, side="right")]


def anchors(keyed: DataFrame, window: int) -> DataFrame:
    """``key, anchor, n``: each place where an anchor stands, times the copies of the text in its batch."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            copies = Counter(batch.column(0).to_pylist())
            texts = dict(zip(batch.column(0).to_pylist(), column_bytes(batch.column(1)), strict=True))
            keys, many = np.array(list(texts), np.int64), np.array([copies[k] for k in texts], np.int64)
            for first, words, ends in word_chunks(list(texts.values()), hashes):
                least, inside = window_anchors(words, ends, window)
                if not inside.any():
                    continue
                # A word group is an anchor if some window around it has no smaller one.
                margin = np.zeros(window - GROUP, np.uint64)
                most = rolling(np.concatenate([margin, np.where(inside, least, 0), margin]), window - GROUP + 1, np.maximum)
                at = np.flatnonzero(most == window_hashes(words, GROUP))
                text = first + np.searchsorted(ends[1:], at, side="right")
                yield record_batch([keys[text], most[at].view(np.int64), many[text]], ["key", "anchor", "n"])

    return run_tasks(keyed.select("key", "text"), work, "key long, anchor long, n long")


def passages(texts: DataFrame, window: int) -> DataFrame:
    """``shard, passage, words, n, key, start``: runs of windows with one repeated anchor, of texts with ``wanted`` and ``common`` anchors."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        names = ["shard", "passage", "words", "n", "key", "start"]
        for batch in batches:
            at = dict(zip(batch.schema.names, batch.columns, strict=True))
            copies = Counter(at["key"].to_pylist())
            chosen = {key: (text, k) for k, (key, text) in enumerate(zip(at["key"].to_pylist(), column_bytes(at["text"]), strict=True))}
            keys, texts = list(chosen), [text for text, _ in chosen.values()]
            lists = [at[name].take(pa.array([k for _, k in chosen.values()])) for name in ("wanted", "common")]
            rows: list[tuple] = []
            for first, hashed, ends in word_chunks(texts, hashes):
                least, _ = window_anchors(hashed, ends, window)
                for k, (low, high) in enumerate(zip(ends[:-1], ends[1:], strict=True), first):
                    if high - low < window:
                        continue
                    own = least[low:high - window + 1]
                    wanted, split = (x[k].values.to_numpy().view(np.uint64) for x in lists)
                    alone = np.isin(own, split) if len(split) else np.zeros(len(own), bool)
                    good = np.isin(own, wanted) | alone
                    starts = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | alone[1:]]))
                    stops = np.append(starts[1:], len(own))
                    words = texts[k].split()
                    for start, stop in zip(starts[good[starts]].tolist(), stops[good[starts]].tolist(), strict=True):
                        for at_word in range(start, stop, RUN):
                            said = b" ".join(words[at_word:min(at_word + RUN, stop) + window - 1])
                            passage = xxhash.xxh3_64_intdigest(said) - 2 ** 63
                            shard = passage if alone[start] else int(own[start]) - 2 ** 63
                            rows.append((shard, passage, said, copies[keys[k]], keys[k], at_word))
                if len(rows) > 50_000:
                    yield record_batch(list(map(pa.array, zip(*rows, strict=True))), names)
                    rows = []
            if rows:
                yield record_batch(list(map(pa.array, zip(*rows, strict=True))), names)

    return run_tasks(texts, work, "shard long, passage long, words binary, n long, key long, start long")


def repeated(found: DataFrame, window: int) -> DataFrame:
    """``passage, low, high``: stretches of each different passage that occur twice or more, by the shards' indexes."""
    def search(names: list[int], texts: list[list[bytes]], n: list[int]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        tokens = np.array([x for words in texts for x in (*(numbers.setdefault(w, len(numbers) + 1) for w in words), 0)], np.int64)
        sizes = np.array([len(words) for words in texts])
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        index = FMIndex(tokens, np.repeat(np.array(n, np.int64), sizes + 1))
        which, low, high = index.repeats(tokens, starts, ends, window)
        return record_batch([np.array(names, np.int64)[which], low - starts[which], high - starts[which]], ["passage", "low", "high"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, n, size, last = [], [], [], 0, None
        for batch in batches:
            for shard, name, words, many in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= INDEX_WORDS and shard != last:
                    yield search(names, texts, n)
                    names, texts, n, size = [], [], [], 0
                last = shard
                names.append(name)
                texts.append(words.split())
                n.append(many)
                size += len(texts[-1])
        if names:
            yield search(names, texts, n)

    different = found.groupBy("shard", "passage").agg(F.first("words").alias("words"), F.sum("n").alias("n"))
    return run_tasks(different.repartition("shard").sortWithinPartitions("shard").select("shard", "passage", "words", "n"), work,
                     "passage long, low long, high long")


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35, common: int = 5000) -> DataFrame:
    """``docs`` packed in ``row``, beside ``n_words``, ``n_removed`` and ``kept_text``.

    Every word goes that lies in a window of ``window`` words whose words also
    start anywhere else, in another text or the same; windows are judged on
    the input, so all copies of a passage go.  ``kept_text`` has the words
    that stay, joined by one space.

    Null and empty texts have no words.  Repeated rows are repeats of each
    other.  An empty table gives no rows.
    """
    keyed = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).select(F.xxhash64("text").alias("key"), "text")
    placed = save(anchors(keyed, window), "substring/anchors")
    often = placed.groupBy("anchor").agg(F.sum("n").alias("places")).where("places > 1")
    hits = save(placed.select("key", "anchor").distinct().join(often, "anchor").groupBy("key").agg(
        F.collect_list(F.expr(f"if(places <= {common}, anchor, null)")).alias("wanted"),
        F.collect_list(F.expr(f"if(places > {common}, anchor, null)")).alias("common")), "substring/hits")
    found = save(passages(keyed.join(broadcast_if_small(hits, 100_000), "key"), window), "substring/passages")
    covers = save(found.select("passage", "key", "start").distinct().join(repeated(found, window), "passage")
                  .groupBy("key").agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("covers")),
                  "substring/covers")

    def cut(row: pa.StructArray, _: int) -> list:
        n_words, n_removed, kept = [], [], []
        for raw, covered in zip(field_bytes_of(row, text), pc.struct_field(row, "covers"), strict=True):
            words = raw.split()
            n_words.append(len(words))
            gone = np.zeros(len(words) + 1, np.int64)
            for span in covered.as_py() or ():
                gone[span["low"]] += 1
                gone[span["high"]] -= 1
            stays = np.cumsum(gone)[:-1] == 0
            n_removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words if stays.all() else [words[k] for k in np.flatnonzero(stays)]).decode())
        return [np.array(n_words, np.int64), np.array(n_removed, np.int64), pa.array(kept, pa.string())]

    joined = (docs.select(F.struct("*").alias("doc")).withColumn("key", F.xxhash64(F.coalesce(F.col("doc").getField(text), F.lit(""))))
              .join(broadcast_if_small(covers, 100_000), "key", "left").select("doc", "covers"))
    return add_columns(joined, "n_words long, n_removed long, kept_text string", cut).select(F.col("row.doc").alias("row"), "n_words", "n_removed", "kept_text")


def field_bytes_of(row: pa.StructArray, text: str) -> list[bytes]:
    return column_bytes(pc.struct_field(row, ["doc", text]))


def drop_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """``docs`` with what stays of each text; texts without repeats are unchanged, and rows that lose all their words go."""
    cut = remove_repeats(docs, text, window).where("n_removed < n_words OR n_words = 0")
    return cut.select(*[F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
