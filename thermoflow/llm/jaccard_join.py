"""Documents linked by the exact Jaccard similarity of their word shingles.

The universe of shingles is cut into segments by hash.  Two sets of similar
sizes that differ in at most ``h`` shingles are the same in one of ``h`` + 1
segments, or differ by one shingle in a segment that counts for two.  So each
set is indexed under its segments and, for the double ones, under what is
left when one shingle is deleted.  How many segments are double, and how
many are added so that those with few shingles need no entry, is chosen for
each band of sizes by estimated cost.

Sets that share an entry are candidates; their true similarity decides.  An
entry's sets are not all compared with each other: they are compared with a
few leaders, and only as long as they are in different components.  Parity
bits of both sets rule out most unlike pairs before any set is moved: first a
fixed number of bits, then as many as suit the sets' sizes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import components
from thermoflow.llm.tasks import WordHashes, add_columns, broadcast_if_small, column_bytes, mixed, record_batch, run_tasks, save, window_hashes, word_chunks

#: How many index entries a comparison of two sets costs.
COMPARISON = 500
#: 64-bit words of parity bits that outline a set.
OUTLINE = 8
#: Entries with more sets are not searched for sets without a partner.
SEARCHED = 8192
#: With how many leaders of an entry its sets are compared at first.
LEADERS = 16


def shingle_sets(texts: list[bytes], size: int, hashes: WordHashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct ``size``-word shingles of each text, hashed and sorted; all words as one if there are fewer.

    Comes in chunks: the first text's index, the shingles of its texts, and
    where each one's start and the last's end.
    """
    for first, words, ends in word_chunks(texts, hashes):
        count = np.diff(ends)
        found = np.zeros(len(words), np.uint64)
        found[:max(0, len(words) - size + 1)] = window_hashes(words, size)
        keep = np.zeros(len(words), bool)
        for k in range(len(count)):
            start, n = ends[k], count[k]
            if n == 0:
                continue
            if n < size:
                found[start] = window_hashes(words[start:start + n], n)[0]
            own = found[start:start + max(1, n - size + 1)]
            own.sort()
            keep[start] = True
            np.not_equal(own[1:], own[:-1], out=keep[start + 1:start + len(own)])
        yield first, found[keep], np.concatenate([[0], np.cumsum(keep)])[ends]


def set_keys(found: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found))])[ends]
    return mixed(np.diff(sums) + np.diff(ends).astype(np.uint64)).view(np.int64)


def parities(found: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``OUTLINE`` words of bits for each set: whether the number of its shingles that fall on a bit is odd.

    Every bit in which two sets differ takes a shingle that only one of them has.
    """
    out = np.zeros((len(ends) - 1, OUTLINE), np.uint64)
    filled = np.diff(ends) > 0
    if filled.any():
        bit = np.uint64(1) << (found & np.uint64(63))
        word = (found >> np.uint64(6)) % np.uint64(OUTLINE)
        for k in range(OUTLINE):
            out[filled, k] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), ends[:-1][filled])
    return out


def fine_parities(found: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity bits like those of :func:`parities`, two to four for each shingle: all words, and where each set's start and the last's end.

    The number of words is a power of two.  Its halves, one XOR the other, are
    the bits of half that number, so sets of different sizes can be compared.
    """
    size = np.diff(ends)
    width = 1 << np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(width)])
    bit = np.repeat(64 * start[:-1], size) + (found & np.repeat(64 * width - 1, size).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(bit, minlength=64 * start[-1]) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64), start


@dataclass(frozen=True)
class Segments:
    """Segments of a band: ``single`` and ``double`` ones.

    Every set leaves its ``spare`` weakest single segments out of the index:
    those with the fewest uncommon shingles, by content where they have as many.
    Similar sets agree in more than ``spare`` segments, and the strongest of
    those is among the left-out ones of neither.
    """

    single: int
    double: int
    spare: int


class Bands:
    """Bands of set sizes so wide that similar sets are in one band or in neighbours, with their segments."""

    def __init__(self, percent: int, largest: int, sets: int, common: np.ndarray):
        self.common = np.sort(common)
        self.tops = [1]
        while self.tops[-1] < largest:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // percent))
        self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // percent))
        self.segments = [self.allocate((100 - percent) * 2 * top // (100 + percent), top, max(sets // 20, 1)) for top in self.tops]

    @staticmethod
    def allocate(differ: int, size: int, sets: int) -> Segments:
        """The cheapest segments that find all pairs that differ in at most ``differ`` shingles.

        Cost is index entries, plus comparisons of sets that agree in a
        segment by chance.
        """
        def share(mean: float, n: int) -> float:
            return math.exp(-mean + n * math.log(mean) - math.lgamma(n + 1))

        def cost(found: Segments, few: int) -> float:
            mean = size / (found.single + 2 * found.double)
            # Unlike texts have n shingles in common less and less often; common phrases make it likelier than chance.
            agree = lambda m, least: sum(share(m, n) ** 2 * (10.0 ** -(2 + n) if n else 1) for n in range(least, 12))
            chance = found.single * agree(mean, few + 1) + found.double * agree(2 * mean, 0) * (1 + 4 * mean)
            return sets * (found.single + found.double * (1 + 2 * mean)) + COMPARISON * sets * sets / 2 * chance

        options = []
        for few in range(-1, 4):
            spare = 0
            for _ in range(3):  # more segments have fewer shingles each
                parts = differ + 1 + spare
                expected = parts * sum(share(size / parts, n) for n in range(few + 1))
                spare = math.ceil(expected + 2 * math.sqrt(expected))
            parts = differ + 1 + spare
            for double in {0, parts // 4, parts // 2}:
                if parts - 2 * double >= spare:
                    found = Segments(parts - 2 * double, double, spare)
                    options.append((cost(found, few), double, spare, found))
        return min(options)[-1]

    def entries(self, found: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index entries of many sets: in each one's own band, and as the smaller partner of sets in the next one.

        Gives entries and the numbers of their sets.
        """
        size = np.diff(ends)
        owner, values = np.repeat(np.arange(len(size)), size), mixed(found)
        band = np.searchsorted(self.tops, size)
        for k in np.unique(band[size > 0]):
            chosen = np.flatnonzero((band == k) & (size > 0))
            row = np.full(len(size), -1)
            row[chosen] = np.arange(len(chosen))
            inside = row[owner] >= 0
            for scheme in (k, k + 1):
                yield from self._entries(scheme, found[inside], values[inside], row[owner[inside]], chosen)

    def _entries(self, scheme: int, found: np.ndarray, values: np.ndarray, row: np.ndarray, sets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        plan = self.segments[scheme]
        parts, width = plan.single + 2 * plan.double, plan.single + plan.double
        segment = ((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        if plan.double:
            segment = np.where(segment < plan.single, segment, plan.single + (segment - plan.single) // 2)
        cell = row * width + segment
        # Sums of halves stay below 2 ** 53, where floats are exact.
        low, high = (np.bincount(cell, part.astype(float), len(sets) * width).astype(np.uint64) for part in (values & np.uint64(2 ** 32 - 1), values >> np.uint64(32)))
        total = low + (high << np.uint64(32))
        salt = mixed(np.arange(width, dtype=np.uint64) + np.uint64(int(scheme) << 32))
        entry = mixed(total.reshape(-1, width) + salt)
        wanted = np.ones(entry.shape, bool)
        if plan.spare:
            uncommon = ~np.isin(found, self.common)
            filled = np.bincount(cell, uncommon, len(sets) * width).reshape(-1, width).astype(np.uint64)
            strength = (filled << np.uint64(40) | entry >> np.uint64(24))[:, :plan.single]
            weakest = np.argpartition(strength, plan.spare - 1, axis=1)[:, :plan.spare]
            np.put_along_axis(wanted, weakest, False, axis=1)
        yield entry[wanted], sets[np.nonzero(wanted)[0]]
        if plan.double:
            double = segment >= plan.single
            yield mixed(total[cell[double]] - values[double] + salt[segment[double]]), sets[row[double]]


def common_shingles(docs: DataFrame, text: str, size: int, rows: int, share: float = 0.002) -> np.ndarray:
    """Shingles that stand in at least ``share`` of all texts, counted where they are as common among a chunk's texts.

    There are at most an average set's size divided by ``share``.  They only
    decide which segments are weak, so a missed one costs time, not links.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(lower=True)
        for batch in batches:
            for _, found, ends in shingle_sets(column_bytes(batch.column(0)), size, hashes):
                every, n = np.unique(found, return_counts=True)
                often = n >= max(2, share * (len(ends) - 1))
                yield record_batch([every[often].view(np.int64), n[often]], ["shingle", "n"])

    found = run_tasks(docs.select(text), work, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= max(3, share * rows)).select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64)


def indexed(docs: DataFrame, text: str, size: int, bands: Bands) -> DataFrame:
    """``entry, key``: every set under its entries, equal sets of a chunk once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(lower=True)
        for batch in batches:
            for _, found, ends in shingle_sets(list(dict.fromkeys(column_bytes(batch.column(0)))), size, hashes):
                keys = set_keys(found, ends)
                for entry, which in bands.entries(found, ends):
                    yield record_batch([entry.view(np.int64), keys[which]], ["entry", "key"])

    return run_tasks(docs.select(text), work, "entry long, key long")


def shared_entries(index: DataFrame) -> DataFrame:
    """``entry, key, place, leader``: entries with two different sets or more, each set's place there, and the first set."""
    names = ["entry", "key", "place", "leader"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))  # the last row, whose entry may go on
        leader = np.empty(0, np.int64)  # of that entry
        place = 0
        for batch in batches:
            entry = np.concatenate([held[0], batch.column(0).to_numpy()])
            key = np.concatenate([held[1], batch.column(1).to_numpy()])
            if not len(entry):
                continue
            new = np.concatenate([[True], (entry[1:] != entry[:-1]) | (key[1:] != key[:-1])])
            entry, key = entry[new], key[new]
            first = np.concatenate([[True], entry[1:] != entry[:-1]])
            start = np.flatnonzero(first)
            count = np.diff([*start, len(entry)])
            places = np.arange(len(entry)) - np.repeat(start, count)
            places[:count[0]] += place
            leaders = np.repeat(np.concatenate([leader, key[start[len(leader):]]]), count)
            # A row is shared if the row before or after has its entry; the last one waits for the next batch.
            shared = ~first | (places > 0)
            shared[:-1] |= ~first[1:]
            held, place, leader = (entry[-1:], key[-1:]), int(places[-1]), leaders[-1:]
            keep = shared[:-1]
            if keep.any():
                yield record_batch([x[:-1][keep] for x in (entry, key, places, leaders)], names)
        if place > 0:
            yield record_batch([held[0], held[1], np.array([place]), leader], names)

    return run_tasks(index.repartition("entry").sortWithinPartitions("entry", "key"), work, "entry long, key long, place long, leader long")


def described(docs: DataFrame, text: str, ident: str, size: int, with_sets: bool = False) -> DataFrame:
    """``ident, key, n_shingles`` of each row, and the ``shingles`` themselves with their ``parity`` and ``fine_parity`` bits if asked for."""
    kind = docs.schema[ident].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(lower=True)
        names = [ident, "key", "n_shingles", *["shingles", "parity", "fine_parity"] * with_sets]
        for batch in batches:
            for first, found, ends in shingle_sets(column_bytes(batch.column(1)), size, hashes):
                columns = [batch.column(0).slice(first, len(ends) - 1), set_keys(found, ends), np.diff(ends)]
                if with_sets:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int64))))
                    bits = parities(found, ends).view(np.int64)
                    columns.append(pa.ListArray.from_arrays(pa.array(np.arange(len(ends)) * OUTLINE, pa.int32()), pa.array(bits.ravel())))
                    bits, starts = fine_parities(found, ends)
                    columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(bits)))
                yield record_batch(columns, names)

    return run_tasks(docs.select(F.col(ident).alias("ident"), F.col(text).alias("text")), work,
                     f"`{ident}` {kind}, key long, n_shingles long" + ", shingles array<long>, parity array<long>, fine_parity array<long>" * with_sets)


def outlines(sets: DataFrame, side: str) -> DataFrame:
    """Key, size and parity bits of each set, named for one ``side`` of a pair."""
    return sets.select(F.col("key").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))


def may_be_similar(percent: int) -> Column:
    """False for pairs ``a, b`` that sizes or parity bits prove to be less similar than asked."""
    differ = sum(F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(OUTLINE))
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & ((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))


def possible(a: np.ndarray, b: np.ndarray, root: np.ndarray, size: np.ndarray, parity: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs of rows ``a, b`` with different roots that sizes and parity bits do not rule out."""
    def those(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return a[keep], b[keep]

    a, b = those(root[a] != root[b])
    a, b = those(100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
    differ = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
    return those((100 + percent) * differ <= (100 - percent) * (size[a] + size[b]))


def partnered(entry: np.ndarray, root: np.ndarray, size: np.ndarray, parity: np.ndarray, percent: int) -> np.ndarray:
    """Which rows, sorted by ``entry``, may be similar to another row of their entry that has another ``root``."""
    keep = np.zeros(len(entry), bool)
    rows = np.arange(len(entry))
    after = np.searchsorted(entry, entry, "right") - rows - 1
    for step in range(1, int(after.max(initial=0)) + 1):
        rows = rows[after[rows] >= step]
        a = rows[~(keep[rows] & keep[rows + step])]
        a, b = possible(a, a + step, root, size, parity, percent)
        keep[a] = keep[b] = True
    return keep


def possible_leaders(place: np.ndarray, entry: np.ndarray, root: np.ndarray, size: np.ndarray, parity: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows ``a, b``, in order of ``a``, that may be similar, where ``b`` is one of the first ``LEADERS`` of the entry and before ``a``."""
    start, rows, pairs = np.searchsorted(entry, entry), np.arange(len(entry)), []
    for rank in range(LEADERS):
        rows = rows[place[rows] > rank]
        pairs.append(possible(rows, start[rows] + rank, root, size, parity, percent))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    order = np.argsort(a, kind="stable")
    return a[order], b[order]


def with_partners(rows: DataFrame, percent: int, searched: int = SEARCHED) -> DataFrame:
    """``entry, key, place, leaders`` of those ``rows`` that may be similar to a set of their entry in another component.

    ``rows`` have ``entry, key, root`` and the set's ``n_shingles`` and
    ``parity``.  Entries of more than ``searched`` sets stay whole.
    ``leaders`` are those of the entry's first sets that the row may be similar to.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the last entry, which may go on
        large, place = None, 0  # the last entry that was too large, and how many of its sets are through
        first_rows: list[np.ndarray] = []  # of that entry
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = [batch.column(k).to_numpy() for k in range(4)] + [batch.column(4).flatten().to_numpy().view(np.uint64).reshape(-1, OUTLINE)]
                held = [np.concatenate(pair) for pair in zip(held, new, strict=True)] if held else new
            if not held or not len(held[0]):
                continue
            entry = held[0]
            last = np.searchsorted(entry, entry[-1])
            ready = len(entry) if batch is None or entry[-1] == large or len(entry) - last > searched else last
            (entry, key, root, size, parity), held = [x[:ready] for x in held], [x[ready:] for x in held]
            if not ready:
                continue
            first = np.searchsorted(entry, entry)
            whole = (np.searchsorted(entry, entry, "right") - first > searched) | (entry == large)
            keep = whole.copy()
            keep[~whole] = partnered(entry[~whole], root[~whole], size[~whole], parity[~whole], percent)
            past = place * (entry == large)
            large, place = (entry[-1], int(past[-1] + ready - first[-1])) if whole[-1] else (None, 0)
            past, rows = past[keep], [x[keep] for x in (entry, key, root, size, parity)]
            places = np.arange(len(past)) - np.searchsorted(rows[0], rows[0]) + past
            before = len(first_rows[0]) if first_rows else 0
            if before:
                rows, places = [np.concatenate(pair) for pair in zip(first_rows, rows, strict=True)], np.concatenate([np.arange(before), places])
            entry, key, root, size, parity = rows
            a, b = possible_leaders(places, entry, root, size, parity, percent)
            ends = np.searchsorted(a, np.arange(before, len(entry) + 1))
            leaders = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[b]))
            yield record_batch([entry[before:], key[before:], places[before:], leaders], ["entry", "key", "place", "leaders"])
            start = np.searchsorted(entry, large) if large is not None else len(entry)
            first_rows = [x[start:start + LEADERS].copy() for x in rows]

    rows = rows.select("entry", "key", "root", "n_shingles", "parity").repartition("entry").sortWithinPartitions("entry")
    return run_tasks(rows, work, "entry long, key long, place long, leaders array<long>")


def differing_bits(a: str, b: str) -> Column:
    """In how many bits two columns of fine parities differ, the longer one folded to the length of the other."""
    width = F.least(F.size(a), F.size(b))

    def word(bits: str, k: Column) -> Column:
        return F.aggregate(F.sequence(k, F.size(bits), width), F.lit(0).cast("long"), lambda x, at: x.bitwiseXOR(F.element_at(bits, at)))

    return F.aggregate(F.sequence(F.lit(1), width), F.lit(0), lambda n, k: n + F.bit_count(word(a, k).bitwiseXOR(word(b, k))))


def of_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Saved ``pairs`` with that column of both sets as ``of_a, of_b``; only sets that are in a pair are moved."""
    pairs = broadcast_if_small(pairs)

    def side(name: str) -> DataFrame:
        needed = pairs.select(F.col(name).alias("key"))
        return sets.join(needed, "key", "left_semi").select(F.col("key").alias(name), F.col(column).alias(f"of_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b")


def close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of those saved ``pairs`` that fine parities do not prove to be less similar than asked, each once."""
    sizes = sets.select("key", F.struct("n_shingles", "fine_parity").alias("outline"))
    both = of_both(pairs, sizes, "outline").select("a", "b", "of_a.*", F.col("of_b.n_shingles").alias("n_b"), F.col("of_b.fine_parity").alias("parity_b"))
    return both.where((100 + percent) * differing_bits("fine_parity", "parity_b") <= (100 - percent) * (F.col("n_shingles") + F.col("n_b"))).select("a", "b").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of those ``pairs`` whose sets are as similar as asked, by their true intersection.

    Whole sets are moved only for pairs that are still possible by their fine parities.
    """
    close = save(close_pairs(save(pairs, "jaccard/pairs"), sets, percent), "jaccard/close")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (of_both(close, sets, "shingles")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def with_roots(index: DataFrame, roots: DataFrame) -> DataFrame:
    """``entry, key, place, root`` of the entries whose sets are in two components or more."""
    named = (index.join(broadcast_if_small(roots), F.col("key") == F.col("node"), "left")
             .select("entry", "key", "place", F.coalesce("root", "key").alias("root")))
    unlike = named.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("entry")
    return named.join(unlike, "entry", "left_semi")


def link_sets(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, root``: components of the sets that share entries and are similar.

    First each set is compared with the one that leads most of its entries,
    which settles most groups.  Sets then leave the entries where nothing
    outside their component may be similar to them.  In each round, every set
    left is compared with the next leaders of its entries that are not in its
    component yet.  Leaders grow sixteenfold from round to round; it ends when
    no entry has two sets left that are neither compared nor in one component.
    """
    pairs = (index.where("place > 0").groupBy(F.col("key").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("shared"))
             .groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b")))
    of_a, of_b = (broadcast_if_small(outlines(sets, k), 250_000) for k in "ab")
    pairs = pairs.join(of_a, "a").join(of_b, "b").where(may_be_similar(percent)).select("a", "b")
    links = save(similar_pairs(pairs, sets, percent), "jaccard/links")
    roots = components(links)
    outlined = with_roots(index, roots).join(broadcast_if_small(sets.select("key", "n_shingles", "parity"), 250_000), "key")
    index = save(with_partners(outlined, percent), "jaccard/partners")
    pairs = index.select(F.col("key").alias("a"), F.explode("leaders").alias("b")).distinct()
    first, many = 0, LEADERS
    while True:
        found = save(similar_pairs(pairs, sets, percent), "jaccard/links")
        if found.limit(1).count():
            links = links.union(found)
            roots = components(links)
        first, many = first + many, many * 16
        ahead = save(with_roots(index.where(F.col("place") >= first), roots), "jaccard/ahead")
        if ahead.limit(1).count() == 0:
            return roots
        leaders = (ahead.where(F.col("place") < first + many)
                   .select("entry", F.col("key").alias("b"), F.col("place").alias("rank"), F.col("root").alias("root_b")).join(of_b, "b"))
        others = ahead.withColumnRenamed("key", "a").join(of_a, "a")
        pairs = (others.join(leaders, (others["entry"] == leaders["entry"]) & (F.col("place") > F.col("rank"))
                             & (F.col("root") != F.col("root_b")) & may_be_similar(percent)).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", ident: str = "doc_id", percent: int = 80, size: int = 5) -> DataFrame:
    """``ident, n_shingles, component_id`` for each row, and the ``key`` of its set.

    Two texts are linked when their sets of ``size``-word shingles in lower
    case have at least ``percent`` per cent of their union in common.  The
    component is named by the smallest id that can be reached over links.

    Null, empty and blank texts have no shingles and are linked with nothing;
    each is a component of its own.  A null id counts only where its component
    has no other.  An empty table gives no rows; other columns are ignored.
    """
    info = save(described(docs, text, ident, size), "jaccard/info")
    total = info.agg(F.max("n_shingles").alias("largest"), F.count("*").alias("rows")).first()
    bands = Bands(percent, total["largest"] or 1, total["rows"], common_shingles(docs, text, size, total["rows"]))
    index = save(shared_entries(indexed(docs, text, size, bands)), "jaccard/index")
    chosen = save(info.join(index.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min(ident).alias("one")), "jaccard/chosen")
    texts = docs.select(ident, text).join(broadcast_if_small(chosen.select("one")), F.col(ident).eqNullSafe(F.col("one")), "left_semi")
    sets = save(described(texts, text, ident, size, with_sets=True).join(broadcast_if_small(chosen.select("key")), "key", "left_semi"), "jaccard/sets")
    roots = link_sets(index, sets, percent)
    named = info.join(broadcast_if_small(roots), F.col("key") == F.col("node"), "left").select(ident, "n_shingles", "key", F.coalesce("root", "key").alias("root"))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min(ident).alias("least"))
    return named.join(least, "root", "left").select(
        ident, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col(ident)).alias("component_id"), "key")


def drop_near_duplicates(docs: DataFrame, text: str = "text", ident: str = "doc_id", percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id, all columns as they were.

    Rows are told apart by a number of their own, so ids may repeat or be
    null.  A null id comes last, and of rows with equal ids one stays.
    """
    rows = save(add_columns(docs, "row_id long", lambda row, start: [np.arange(start, start + len(row))]), "jaccard/rows", "zstd")
    texts = rows.select("row_id", F.col("row").getField(text).alias("text"))
    groups = near_duplicates(texts, "text", "row_id", percent, size)
    others = save(groups.where("row_id <> component_id").select("row_id", "component_id"), "jaccard/others")
    members = others.union(others.select(F.col("component_id").alias("row_id"), "component_id").distinct())
    ranked = members.join(rows.select("row_id", F.col("row").getField(ident).alias("id")), "row_id")
    stay = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_id"))["row_id"].alias("stay"))
    gone = save(members.join(stay, "component_id").where("row_id <> stay").select(F.col("row_id").alias("gone")), "jaccard/gone")
    return rows.join(broadcast_if_small(gone), F.col("row_id") == F.col("gone"), "left_anti").select("row.*")
