"""Ranked search, spelling variants and address filters against plain Python, on small rows made up for the tests."""

import collections
import math
import os
import random
import re

import duckdb
import pytest

from thermoflow.llm import ranked_search, spelling_variants, url_filter
from thermoflow.llm.queries import RANKED_DOCUMENTS_SQL, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ASCII_LOWER = {k: k + 32 for k in range(65, 91)}
#: Besides text and id, columns with names that the operators use inside.
DDL = "doc_id long, text string, id string, query string, word string, n int"


def made_up_texts():
    pick = random.Random(7)
    stems = ["".join(pick.choices("abcdeé", k=pick.randint(4, 9))) for _ in range(120)]
    texts = [" ".join(pick.choices(stems, weights=range(1, 121), k=pick.randint(1, 120))) for _ in range(300)]
    texts = [t if k % 3 else t.replace("ab", "a", 1).replace("ce", "cde", 1) for k, t in enumerate(texts)]
    odd = [None, "", " .,", "a", "Ünïcode ÀÉ×÷ 日本語 under_score x2y", "word " * 5000, "long" * 20_000, "TITLE Title title tytle titl",
           "abcdefg " * 50 + "abcdefgh " * 20 + "abcdefghi " * 8 + "abcdefghij " * 3]
    rows = [(k, t, "i", "q", "w", 1) for k, t in enumerate([*texts, *texts[:9], *odd])]
    return [*rows, rows[3], rows[3], (None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DDL).repartition(3)


def plain_search(rows, query, k):
    docs = [(r[0], collections.Counter(TERM.findall((r[1] or "").translate(ASCII_LOWER)))) for r in rows]
    docs = [d for d in docs if d[1]]
    total = sum(c.total() for _, c in docs)
    scores = [0] * len(docs)
    for term in set(TERM.findall((query or "").translate(ASCII_LOWER))):
        weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * sum(term in c for _, c in docs) + 1)))
        for at, (_, counts) in enumerate(docs):
            m = 50 + 50 * counts.total() * len(docs) // total
            scores[at] += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
    found = sorted((-s, d[0] is None, d[0] or 0, d[0]) for s, d in zip(scores, docs) if s > 0)[:k]
    return [(rank, f[3], -f[0]) for rank, f in enumerate(found, 1)]


@pytest.mark.parametrize("terms", [ranked_search.TERMS, 20])
def test_search(spark, docs, rows, terms, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", 5000)  # several shards
    monkeypatch.setattr(ranked_search, "TERMS", terms)
    monkeypatch.setattr(ranked_search.query_groups, "__defaults__", (terms,))
    asked = [(1, rows[3][1], 7), (2, rows[50][1], 7), (2, "title word", 8), (None, "TITLE unknownterm", 9), (4, None, 9), (5, "", 9), (6, "nowhere", 9)]
    found = collections.defaultdict(list)
    queries = spark.createDataFrame(asked, "key long, text string, rank int")
    for r in ranked_search.search(docs, queries, k=20).collect():
        found[r.query.key, r.query.text].append((r["rank"], r.id, r.score))
    expected = {(key, text): plain_search(rows, text, 20) for key, text, _ in asked}
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in expected.items() if v}


def test_search_of_nothing(spark, docs):
    none = spark.createDataFrame([], DDL)
    assert ranked_search.search(none, docs.limit(3)).count() == 0
    assert ranked_search.search(docs, none).count() == 0


def test_blocks_are_skipped_but_no_result_is_lost():
    """The bound of a block is never below the score of a document in it, and most blocks are never scored."""
    np = ranked_search.np
    pick = np.random.default_rng(3)
    impacts = (pick.integers(1, 10**6, (4000, 40)) * (pick.random((4000, 40)) < 0.1)).astype(np.float32)
    weights = np.sort(pick.integers(1, 9000, 40).astype(float))[::-1]
    terms = np.arange(0, 40, 3)
    asked = ranked_search.Asked([(0, terms)], weights, np.arange(40), 4000, 10**5, 10)
    shard = ranked_search.Shard(np.arange(4000), impacts, weights, asked.beside())
    docs, starts, summary = shard.blocks(0)
    scores = impacts[docs][:, terms] @ weights[terms]
    bounds = summary[:, np.searchsorted(shard.beside[0], terms)] @ weights[terms]
    assert (np.maximum.reduceat(scores, starts) <= bounds).all()
    best = ranked_search.Best(10, 0)
    seen = []
    add, best.add = best.add, lambda s, i: (seen.append(len(s)), add(s, i))
    shard.search(terms, weights[terms], best)
    everything = impacts[:, terms] @ weights[terms]
    assert best.scores.tolist() == np.sort(everything)[::-1][:10].tolist()
    assert sum(seen) < 0.7 * (everything > 0).sum()


def test_ranked_documents_equal_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    assert sorted(map(tuple, ranked_documents(spark, folder).collect())) == sorted(db.sql(RANKED_DOCUMENTS_SQL).fetchall())


def plain_variants(rows):
    counts = collections.Counter(w for r in rows for w in LETTERS.findall((r[1] or "").translate(ASCII_LOWER)))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found = {}
    for word, n in known.items():
        others = sorted((-known[o], o) for o in known if abs(len(o) - len(word)) < 2 and o != word and near(word, o))
        fits = others and -others[0][0] >= 2 * n
        found[word] = (others[0][1] if fits else None, n, len(others), -others[0][0] if fits else None)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {w: (form, root(w), n, k, form_n) for w, (form, n, k, form_n) in found.items()}


@pytest.mark.parametrize("indexed", [spelling_variants.INDEXED, 3])
def test_spelling_variants(docs, rows, indexed, monkeypatch):
    monkeypatch.setattr(spelling_variants, "INDEXED", indexed)  # 3: nearly every group has several indexes
    found = spelling_variants.spelling_variants(docs).collect()
    expected = plain_variants(rows)
    assert {r.word: tuple(r[1:]) for r in found} == expected
    assert len(found) == len(expected)
    assert any(v[0] and v[1] != v[0] for v in expected.values())  # some forms have forms themselves


def test_spelling_variants_of_nothing(spark):
    none = spelling_variants.spelling_variants(spark.createDataFrame([], DDL))
    assert none.columns == ["word", "form", "root", "n", "n_near", "form_n"] and none.count() == 0


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
#: Made-up addresses with host, path, fitting rule and verdict.
ADDRESSES = [
    ("http://a.example.net/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/", "block"),
    ("http://EXAMPLE.com/de/x?y#z", "example.com", "/de/x", "example.com/de/", "block"),
    ("http://notexample.com/de/x", "notexample.com", "/de/x", None, "allow"),
    ("http://net", "net", "", None, "allow"),
    ("https://www.Listed.org/a/?utm_source=x&b=2&a=1#top", "www.listed.org", "/a/", None, "block"),
    ("http://listed.org:80/a?a=1&b=2", "listed.org:80", "/a", None, "block"),
    ("http://listed.org/a?a=1", "listed.org", "/a", None, "allow"),
    ("http://listed.org/A?a=1&b=2", "listed.org", "/A", None, "allow"),
    ("listed.org/a", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://x.org/" + "a" * 300_000, "x.org", "/" + "a" * 300_000, None, "allow"),
]


@pytest.mark.parametrize("blocks", [url_filter.BLOCKS, 1])
def test_judged_addresses(spark, blocks, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOCKS", blocks)  # 1: an overfull filter, so that the exact join has to decide
    pages = spark.createDataFrame([(a[0], k, "h", "v") for k, a in enumerate([*ADDRESSES, ADDRESSES[5]])],
                                  "url string, host int, verdict string, address string")
    listed = spark.createDataFrame([("http://listed.org/a/?b=2&a=1",), ("http://listed.org/a/?b=2&a=1",), (None,), ("",),
                                    *[(f"http://other{k}.org/",) for k in range(2000)]], "url string")
    found = {r.row.host: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, RULES).collect()}
    assert found == {k: a[1:] for k, a in enumerate([*ADDRESSES, ADDRESSES[5]])}
    verdicts = url_filter.judge_urls(pages, listed.limit(0)).select("verdict").distinct().collect()
    assert [r.verdict for r in verdicts] == ["allow"]


def test_filter_lets_few_others_through(spark):
    listed = spark.range(20_000).selectExpr("concat('listed', id) AS address")
    pages = spark.range(40_000).selectExpr("concat('listed', id) AS address", "id")
    found = url_filter.possible(pages, url_filter.bloom_filter(listed)).where("possible")
    assert found.where("id < 20000").count() == 20_000
    assert found.count() < 20_200
