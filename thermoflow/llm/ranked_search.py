"""The documents that answer each of a set of queries best, by a term score in whole numbers, exactly.

The documents are searched in shards of bounded size, each inside one task.
In a shard, the posting list of a term (the documents that hold it) is cut
into blocks of similar documents: each posting joins the most similar of some
documents picked evenly from the list.  A block's summary is the greatest
impact of every term in any of its documents, so what a query gets from the
summary is an upper bound of what it gets from any document in the block.

A query takes its lists from the heaviest to the lightest.  Documents that hold
a heavier term were met in that term's list already, so bounds count only the
terms from the current list on.  A block is skipped only if its bound is below
the score that the query's k-th best document has by then, so nothing that
belongs to the result is ever lost.

Queries are taken in groups with a bounded number of different terms, each
group against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.tasks import column_bytes, record_batch, run_tasks, save
from thermoflow.sources.tables import spread

#: Letters, digits and everything beyond ASCII make up terms; other bytes separate them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Most different terms of the queries that are searched together; one query with more is searched alone.
TERMS = 4096
#: Most cells (documents times query terms) of a shard.
CELLS = 1 << 24
#: Documents of a block, about.
BLOCK = 64
#: Numbers that stand for a document when similar ones are sought.
SKETCH = 32
#: One document in so many is searched first, for a score that each query's results reach at least.
SCOUTS = 100

LAST_ID = np.iinfo(np.int64).max


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order, A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def query_groups(texts: list[bytes], most: int = TERMS) -> Iterator[list[tuple[int, set[bytes]]]]:
    """Numbers and terms of the queries, in groups that have at most ``most`` different terms (or one query)."""
    group, held = [], set()
    for number, text in enumerate(texts):
        terms = set(terms_of(text))
        if group and len(held | terms) > most:
            yield group
            group, held = [], set()
        group.append((number, terms))
        held |= terms
    if group:
        yield group


def term_counts(docs: DataFrame, vocabulary: list[bytes], text: str, ident: str) -> DataFrame:
    """``id, length, terms, counts`` of each document with a term: its number of terms, and those of ``vocabulary`` in it."""
    place = {t: k for k, t in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc, body in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1)), strict=True):
                found = Counter(terms_of(body))
                if found:
                    known = [(place[t], n) for t, n in found.items() if t in place]
                    ids.append(doc)
                    lengths.append(found.total())
                    terms.append([t for t, _ in known])
                    counts.append([n for _, n in known])
            yield record_batch([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                pa.array(counts, pa.list_(pa.int64()))], ["id", "length", "terms", "counts"])

    texts = spread(docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("text")), "id")
    return run_tasks(texts, count,
                     "id long, length long, terms array<int>, counts array<long>")


def documents_with(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; each task adds up its own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(held)
        yield record_batch([at.astype(np.int32), held[at]], ["term", "n"])

    found = run_tasks(counted.select("terms"), add, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(n_terms, np.int64)
    held[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return held


class Shard:
    """Impacts of the query terms in some documents, with posting lists that are cut into blocks when first needed."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, weights: np.ndarray, beside: list[np.ndarray]):
        self.ids, self.impacts, self.beside = ids, impacts, beside
        self.most = impacts.max(axis=0, initial=0).astype(np.float64) * weights
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (len(weights), SKETCH)).astype(np.float32)
        sketch = impacts @ (signs * weights[:, None].astype(np.float32))
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of ``term`` in the order of their blocks, where each block starts, and the blocks' summaries.

        A summary has the terms that queries can still count when they come to this list.
        """
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            centres = docs[::BLOCK]
            nearest = np.argmax(self.sketch[docs] @ self.sketch[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            starts = np.flatnonzero(np.r_[True, nearest[1:] != nearest[:-1]])
            self.lists[term] = docs, starts, np.maximum.reduceat(self.impacts[np.ix_(docs, self.beside[term])], starts, axis=0)
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Put the documents that score highest for ``terms`` into ``best``."""
        left = np.cumsum(self.most[terms][::-1])[::-1]  # what the terms from each one on can add up to
        met = np.zeros(len(self.ids), bool)
        for k, term in enumerate(terms):
            if left[k] < best.least or left[k] == 0:
                return
            if not self.most[term]:
                continue
            docs, starts, summary = self.blocks(term)
            bounds = summary[:, np.searchsorted(self.beside[term], terms[k:])] @ weights[k:]
            ends = np.r_[starts[1:], len(docs)]
            keep = np.flatnonzero(bounds >= best.least)
            for at in np.array_split(keep[np.argsort(-bounds[keep], kind="stable")], max(1, len(keep) // 16)):
                at = at[bounds[at] >= best.least]
                if len(at):
                    found = np.concatenate([docs[starts[b]:ends[b]] for b in at])
                    found = found[~met[found]]
                    met[found] = True
                    best.add(self.impacts[np.ix_(found, terms)] @ weights, self.ids[found])


class Best:
    """The ``k`` highest scores above 0 and their documents; equal scores by ascending id."""

    def __init__(self, k: int, least: float):
        self.k, self.least = k, max(least, 1.0)
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= self.least
        scores, ids = np.r_[self.scores, scores[keep]], np.r_[self.ids, ids[keep]]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(self.least, self.scores[-1])


@dataclass(frozen=True)
class Asked:
    """A group of queries with what their scores depend on; terms are numbered from the heaviest to the lightest."""

    queries: list[tuple[int, np.ndarray]]
    weights: np.ndarray
    numbers: np.ndarray  # of the terms as they were counted
    n_docs: int
    n_terms: int
    k: int

    def beside(self) -> list[np.ndarray]:
        """For each term, itself and the terms that follow it in any query."""
        beside = [{t} for t in range(len(self.weights))]
        for _, terms in self.queries:
            for k, term in enumerate(terms.tolist()):
                beside[term].update(terms[k:].tolist())
        return [np.array(sorted(found)) for found in beside]


def weighed(group: list[tuple[int, set[bytes]]], vocabulary: list[bytes], counted: DataFrame, n_docs: int, n_terms: int, k: int) -> Asked:
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                        for df in documents_with(counted, len(vocabulary))], np.float64)
    order = np.argsort(-weights, kind="stable")
    numbers = np.argsort(order)
    place = dict(zip(vocabulary, numbers.tolist(), strict=True))
    return Asked([(query, np.array(sorted(place[t] for t in terms), np.int64)) for query, terms in group], weights[order], numbers,
                 n_docs, n_terms, k)


def search_shards(counted: DataFrame, asked: Asked, least: dict[int, float]) -> DataFrame:
    """``query, id, score`` of at most ``k`` documents for each query and task, the ``k`` best of all among them.

    ``least`` has scores that the ``k``-th best document of a query is known to reach.
    """
    weights = asked.weights
    size = max(1, CELLS // len(weights))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: Best(asked.k, least.get(query, 0.0)) for query, _ in asked.queries}
        beside = asked.beside()
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                terms = part.column(2)
                doc = np.repeat(np.arange(part.num_rows), np.diff(terms.offsets.to_numpy()))
                # Python's whole numbers, as the product outgrows 64 bits in very large tables
                damping = np.array([50 + 50 * n * asked.n_docs // asked.n_terms for n in part.column(1).to_pylist()], np.int64)
                tf = part.column(3).flatten().to_numpy()
                impacts = np.zeros((part.num_rows, len(weights)), np.float32)  # impacts are below 2 ** 24, so exact
                impacts[doc, asked.numbers[terms.flatten().to_numpy()]] = 1_000_000_000 * tf // (1000 * tf + 20 * damping[doc])
                shard = Shard(part.column(0).fill_null(LAST_ID).to_numpy(), impacts, weights, beside)
                for query, wanted in asked.queries:
                    shard.search(wanted, weights[wanted], best[query])
        ids = np.concatenate([b.ids for b in best.values()])
        yield record_batch([np.repeat(np.array([*best], np.int32), [len(b.ids) for b in best.values()]), pa.array(ids, mask=ids == LAST_ID),
                            np.concatenate([b.scores for b in best.values()]).astype(np.int64)], ["query", "id", "score"])

    return run_tasks(counted.select("id", "length", "terms", "counts"), work, "query int, id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank; Spark cuts every task's rows to ``k`` before it shuffles them."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each row of ``queries``: ``query`` (that row), ``rank, id, score``.

    With N documents that hold a term at all, L terms in them, n in a document
    and tf of one term there: a term that df documents hold weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))), and a document scores the sum of
    w * (10^9 tf div (1000 tf + 20m)) over the query's different terms, with
    m = 50 + 50nN div L.  Only scores above 0 count, so a query may get fewer
    than ``k`` documents, or none.

    Null and empty texts hold no terms.  Repeated query rows are answered one
    by one.  Documents with equal scores follow their id, those without an id
    last; rows with one id are documents of their own.  Other columns of
    ``docs`` are not read.  ``queries`` pass through the driver, as the set of
    queries is what a search states; documents never do.
    """
    spark = docs.sparkSession
    rows = queries.select(F.struct(*[F.col(f"`{c}`") for c in queries.columns]).alias("query"), F.col(text).alias("text"))
    asked = rows.toArrow()
    results = []
    for group in query_groups(column_bytes(asked.column(1).combine_chunks()) if asked.num_rows else []):
        vocabulary = sorted(set().union(*[terms for _, terms in group]))
        counted = save(term_counts(docs, vocabulary, text, ident), "search-terms")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("length")).first()
        if not n_docs or not vocabulary:
            continue
        terms = weighed(group, vocabulary, counted, n_docs, n_terms, k)
        first = ranked(search_shards(counted.where(F.xxhash64("id", "length") % SCOUTS == 0), terms, {}), k)
        least = {r["query"]: float(r["score"]) for r in first.where(F.col("rank") == k).select("query", "score").collect()}
        results.append(ranked(search_shards(counted, terms, least), k))
    schema = "query int, id long, score long, rank int"
    found = results[0] if results else spark.createDataFrame([], schema)
    for more in results[1:]:
        found = found.unionByName(more)
    numbered = spark.createDataFrame(pa.table({"number": pa.array(range(asked.num_rows), pa.int32()), "row": asked.column(0)}))
    return found.join(F.broadcast(numbered), found["query"] == numbered["number"]).select(
        F.col("row").alias("query"), "rank", "id", "score")
