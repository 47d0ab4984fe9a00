"""Operators on texts against brute force, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import without_near_copies
from thermoflow.llm.exact_dedup import drop_exact_copies, exact_groups
from thermoflow.llm.jaccard_join import LEADERS, OUTLINE, close_pairs, described, drop_near_duplicates, may_be_similar, near_duplicates, outlines, with_partners
from thermoflow.llm.packing import pack
from thermoflow.llm.piece_codec import PieceCodec, encode_texts
from thermoflow.llm.quality_rules import keep_good, measured
from thermoflow.llm.substring_dedup import drop_repeats, remove_repeats
from thermoflow.llm.tasks import BATCH_BYTES, WordHashes, record_batch, run_tasks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Besides text and id, columns with names that operators use inside.
DDL = "doc_id long, text string, key long, row string, n_words string"


def made_up_texts():
    """Random words, copies, near copies, a shared passage, and odd rows."""
    pick = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 160))) for _ in range(60)]
    base = " ".join(pick.choices(words, k=150))
    near = [base.replace(" ", "\n", 1), base.upper(), *(re.sub(r"\S+$", f"end{k}", base) for k in range(6))]
    passage = " ".join(pick.choices(words, k=40))
    shared = [f"{texts[k]} {passage} {texts[k + 1]}" for k in range(8)]
    odd = [None, "", " \n\t", "a", "a", "a b", " a  b ", "for " * 3000, "naïve café 日本 🙂", "x\x0by\x0cz \x1c ", "<|endoftext|> ▁ </s>"]
    rows = [(k, t, 1, "r", "n") for k, t in enumerate([*texts, *texts[:5], *near, *shared, *odd])]
    return [*rows, rows[3], rows[3], (None, "no id here", 1, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DDL).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DDL)


def test_exact_groups(docs, rows, none):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = collections.defaultdict(list)
    for ident, text, *_ in rows:
        groups[plain(text)].append((-len(text or ""), ident is None, ident))
    found = exact_groups(docs, capacity=2000).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in found) == sorted((r[0] is None, r[0]) for r in rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): g for t, g in groups.items()}
    for r in found:
        group = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(group)[2], len(group))
    assert sum(r.kept for r in found) == len(groups)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_groups(none).count() == 0 and drop_exact_copies(none).count() == 0


def test_near_duplicates(docs, rows, none):
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall((text or "").translate(lower))
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if x == old else x for x in root]
    expected = collections.Counter()
    for k, (ident, *_) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[k] and rows[j][0] is not None]
        expected[ident, len(sets[k]), min(ids, default=None)] += 1
    found = near_duplicates(docs, percent=85, size=4).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert near_duplicates(none).count() == 0
    assert drop_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("searched", [100, 8])
def test_sets_without_a_partner_leave_an_entry(spark, searched):
    """Made-up outlines; entries of more than ``searched`` sets stay whole, also where they span batches."""
    pick = random.Random(3)
    rows, key = [], 0
    for entry in range(40):
        for _ in range(pick.choice([1, 2, 5, 9, 30])):
            key += 1
            parity = [pick.choice([0, -1]) for _ in range(OUTLINE)]
            rows.append((entry, key, pick.randint(1, 3), pick.choice([100, 130, 600]), parity))

    def partners(a, b):
        differ = sum(64 * (x != y) for x, y in zip(a[4], b[4], strict=True))
        return a[2] != b[2] and 100 * min(a[3], b[3]) >= 80 * max(a[3], b[3]) and 180 * differ <= 20 * (a[3] + b[3])

    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = {(e, a[1]) for e, g in groups.items() for a in g if len(g) > searched or any(partners(a, b) for b in g)}
    assert 0 < len(expected) < len(rows)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = with_partners(spark.createDataFrame(rows, "entry long, key long, root long, n_shingles long, parity array<long>"), 80, searched).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert len(found) == len(expected) and {(r.entry, r.key) for r in found} == expected
    places = collections.defaultdict(list)
    for r in found:
        places[r.entry].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    by_key, at = {row[1]: row for row in rows}, {r.key: (r.entry, r.place) for r in found}
    for r in found:
        first = [k for k, (entry, place) in at.items() if entry == r.entry and place < min(LEADERS, r.place)]
        assert sorted(r.leaders) == sorted(k for k in first if partners(by_key[r.key], by_key[k]))


def test_long_half_similar_texts_are_told_apart_by_their_bits(spark):
    """Made-up words; a fixed number of bits says nothing about sets of thousands, whose shingles would all be moved."""
    words = lambda first, n: " ".join(f"w{k}" for k in range(first, first + n))
    texts = [words(0, 4000), words(2000, 4000), words(300, 4000), words(0, 4700), words(0, 1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = described(docs, "text", "doc_id", 5, with_sets=True).localCheckpoint()
    key = {r.doc_id: r.key for r in sets.collect()}
    pairs = spark.createDataFrame([(key[0], key[k]) for k in range(1, 5)], "a long, b long")
    coarse = pairs.join(outlines(sets, "a"), "a").join(outlines(sets, "b"), "b").where(may_be_similar(80))
    assert {r.b for r in coarse.collect()} == {key[1], key[2], key[3]}
    assert {r.b for r in close_pairs(pairs, sets, 80).collect()} == {key[2], key[3]}
    assert {r.b for r in close_pairs(pairs, sets, 24).collect()} == set(key.values()) - {key[0]}


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark):
    words = [f"w{k}" for k in range(240)]
    docs = spark.createDataFrame([(1, " ".join(words[:200])), (2, " ".join(words)), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in without_near_copies(spark, docs, "").collect()} == {1, 3}


def test_near_copies_go_by_row(spark):
    """Ids that are null or repeat neither take other rows along nor keep copies."""
    text = lambda name: " ".join(f"{name}{k}" for k in range(50))
    rows = [(1, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")), (2, text("d")), (2, text("d")),
            (3, text("e")), (4, text("e")), (4, text("f")), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = collections.Counter(map(tuple, drop_near_duplicates(docs).collect()))
    assert kept == collections.Counter([rows[k] for k in (0, 2, 3, 5, 7, 9, 10, 11)])


def test_remove_repeats(docs, rows, none):
    words = [WORD.findall(text or "") for _, text, *_ in rows]
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    expected = collections.Counter()
    for (ident, *_), w in zip(rows, words, strict=True):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        expected[ident, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    for common in (5000, 3):  # with 3, windows of repeated passages are dealt out one by one
        found = remove_repeats(docs, common=common).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
        assert collections.Counter(map(tuple, found)) == expected
    assert remove_repeats(none).count() == 0 and drop_repeats(docs).columns == docs.columns


def test_measures(docs, rows, none):
    found = measured(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    expected = collections.Counter()
    for ident, text, *_ in rows:
        text = text or ""
        w = WORD.findall(text)
        seen = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected[ident, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)] += 1
    assert collections.Counter(map(tuple, found)) == expected
    assert measured(none).count() == 0


def test_rules_reject_what_labels_call_poor(spark):
    """Made-up texts: poor ones are full of symbols."""
    pick = random.Random(1)
    text = lambda poor: " ".join(f"word{pick.randint(0, 999)}" + "$$" * poor for _ in range(40))
    docs = spark.createDataFrame([(k, text(k % 4 == 0)) for k in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(200)], "doc_id long, quality int")
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == {k for k in range(400) if k % 4}
    assert keep_good(docs, labels.limit(0)).count() == 400


def test_packing_round_trip(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    assert 50256 in tokenizer.encode("a<|endoftext|>b", add_special_tokens=False).ids
    pieces = pack(docs, path).collect()
    whole = collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 1024
        whole[p.doc_id].append((p.start, ids))
    for ident, text, *_ in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = dict(whole[ident])
        at, ids = 0, []
        while at < len(expected):
            ids += starts[at]
            at += len(starts[at])
        assert ids == expected
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = [0, *(a + b for a, b in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert pack(none, path).count() == 0


def test_piece_ids_equal_the_library(docs, rows, none):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    expected = {text or "": (model.encode(text or ""), model.decode(model.encode(text or ""))) for _, text, *_ in rows}
    texts = {ident: text or "" for ident, text, *_ in rows}
    found = encode_texts(docs, path).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.ids, r.decoded) == expected[texts[r.doc_id]]
    assert encode_texts(none, path).count() == 0


def test_encoder_remembers_half_a_million_words():
    codec = PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for start in range(0, 500_000, 1000):
        codec.encode(" ".join(map(str, range(start, start + 1000))))
    assert "0" in codec.known and "499999" in codec.known


def test_words_of_one_pattern_have_hashes_of_their_own():
    """Two words of 1,024 letters that sums of powers modulo 2 ** 64 can't tell apart."""
    x, y = b"a", b"b"
    for _ in range(10):
        x, y = x + y, y + x
    (one, other, again), _ = WordHashes().of([x, y + b" " + x])
    assert one == again != other


def test_pipeline_on_odd_rows(spark, tmp_path):
    """Nulls, repeated rows, clashing names and a very long text go through all stages; clean documents arrive whole."""
    pick = random.Random(11)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(3000)]
    clean = [" ".join(pick.choices(words, k=200)) for _ in range(30)]
    texts = [*clean, clean[0], clean[1] + " more", None, "", "a", " ".join(pick.choices(words, k=60_000))]
    rows = [(k, t, "en", "s", len(t or ""), "row", 1) for k, t in enumerate(texts)] + [(0, clean[0], "en", "s", 1, "row", 1), (None, clean[2], None, None, None, None, None)]
    ddl = "doc_id long, text string, lang string, source string, n_chars long, row string, key int"
    spark.createDataFrame(rows, ddl).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 30)) for k in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left = collections.Counter(r.text for r in docs.collect())
        assert all(left[t] >= 1 for t in clean[2:]), name  # the first two have copies, of which one stays
        assert k < 1 or max(left.values()) == 1, name
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_long_texts_reach_workers_in_small_batches(spark):
    docs = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield record_batch([[batch.num_rows], [batch.nbytes]], ["n", "bytes"])

    found = run_tasks(docs, sizes, "n long, bytes long").collect()
    assert sum(r.n for r in found) == 2000
    assert max(r.bytes for r in found) <= 2 * BATCH_BYTES
