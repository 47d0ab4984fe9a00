"""Words of a corpus grouped with their rarer spellings.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is its most frequent near word, if that is frequent
enough to be taken for the right spelling.

Near words agree in the first or the last half of the shorter one, so the
vocabulary is dealt out by these halves, and each group is searched by itself.
A group's index holds, for each position and letter, the set of words that have
that letter there, one bit for each word.  A word is looked up letter by letter,
for all words of the group at once: four sets say which of them agree with it so
far, and which do but for one letter that is another, too many or too few.

The bits follow the words' order of frequency, so the first bit of the result is
the most frequent near word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import broadcast_if_small, record_batch, run_tasks, save
from thermoflow.sources.tables import spread

#: Latin-1 letters (and the two signs between them) in lower case (A-Z only); everything else is a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

#: Words that a task counts before it passes the counts on.
COUNTED = 500_000
#: Most words of one index; larger groups have several, and their words are looked up in each.
INDEXED = 1 << 14

FOUND = "word string, n_near long, form string, form_n long"


def words_of(text: str) -> list[bytes]:
    """All runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def vocabulary(docs: DataFrame, text: str, letters: int, count: int) -> DataFrame:
    """``word, n`` of the words with at least so many ``letters`` and occurrences."""
    def rows(counts: Counter) -> pa.RecordBatch:
        known = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= letters]
        return record_batch([pa.array([w for w, _ in known], pa.string()), pa.array([n for _, n in known], pa.int64())], ["word", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(words_of(body.as_py() or ""))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return run_tasks(spread(docs.select(F.col(text).alias("text"))), add, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= count)


def grouped(words: DataFrame, letters: int) -> DataFrame:
    """Each word once for every index in which its near words can be, as a member of the index or only to be looked up.

    A group is for pairs whose shorter word has ``size`` letters: words of that
    length and the next, which share their first or last ``size div 2``.
    """
    length = F.length("word")
    sizes = F.filter(F.array(length - 1, length), lambda s: s >= letters)
    halves = words.select("word", "n", F.explode(sizes).alias("size")).select(
        "word", "n", "size", F.posexplode(F.array(F.expr("left(word, size div 2)"), F.expr("right(word, size div 2)"))).alias("side", "half"))
    key = ["size", "side", "half"]
    split = halves.groupBy(*key).count().where(F.col("count") > INDEXED).select(*key, F.expr(f"int(count div {INDEXED}) + 1").alias("indexes"))
    dealt = halves.join(broadcast_if_small(save(split, "spelling-groups")), key, "left").withColumn("indexes", F.coalesce("indexes", F.lit(1)))
    return dealt.withColumn("index", F.explode(F.sequence(F.lit(0), F.col("indexes") - 1))).select(
        *key, "index", (F.pmod(F.xxhash64("word"), F.col("indexes")) == F.col("index")).alias("member"), "word", "n")


class PositionIndex:
    """For each position and letter, the words with that letter there, as the bits of one number."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.at, self.length = defaultdict(int), defaultdict(int)
        for k, word in enumerate(words):
            self.length[len(word)] |= 1 << k
            for place in enumerate(word):
                self.at[place] |= 1 << k

    def near(self, word: str, size: int, side: int) -> int:
        """The near words of ``word`` that its group answers for: pairs that share both halves count on side 0 only."""
        at = self.at.get
        agree, other, more, fewer, first_half = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            if i == size // 2:
                first_half = agree
            here = at((i, letter), 0)
            other = other & here | agree & ~here
            more = (more | agree) & at((i + 1, letter), 0)
            fewer = fewer & at((i - 1, letter), 0) | agree
            agree &= here
        if len(word) == size:
            found = other & self.length.get(size, 0) | (more | agree) & self.length.get(size + 1, 0)
        else:
            found = fewer & self.length.get(size, 0)
        return found & ~first_half if side else found


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each row's word in its index; rows come sorted, an index's members first, the most frequent in front."""
    rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns], strict=True) for batch in batches)
    found = []
    for (size, side, _, _), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        members, others = [], iter(())
        for row in group:
            if not row[4]:
                others = chain([row], group)
                break
            members.append(row)
        index = None
        for row in chain(members, others):
            if len(members) == 1 and row[4]:
                continue  # the index holds nothing but the word itself
            index = index or PositionIndex([m[5] for m in members])
            if near := index.near(row[5], size, side):
                best = members[(near & -near).bit_length() - 1]
                found.append((row[5], near.bit_count(), best[5], best[6]))
        if len(found) >= 50_000:
            yield record_batch([list(c) for c in zip(*found, strict=True)], ["word", "n_near", "form", "form_n"])
            found = []
    if found:
        yield record_batch([list(c) for c in zip(*found, strict=True)], ["word", "n_near", "form", "form_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word lead in the end.

    Each step at least doubles the frequency and each round the steps, so a few rounds reach every end.
    """
    roots = save(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 5, count: int = 3, times: int = 2) -> DataFrame:
    """Each word with at least ``letters`` letters and ``count`` occurrences: ``word, form, root, n, n_near, form_n``.

    ``n`` counts its occurrences, ``n_near`` its near words.  ``form`` is the
    near word with the most occurrences ``form_n`` (ties: the first in
    code-point order) if that is at least ``times`` times ``n``, which must be
    2 or more; else both are null.  ``root`` is where forms lead in the end,
    or the word itself.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    Null and empty texts have none, repeated rows count again, and an empty
    table gives no rows.  Other columns of ``docs`` are not read.
    """
    words = save(vocabulary(docs, text, letters, count), "vocabulary")
    keys = ["size", "side", "half", "index"]
    dealt = grouped(words, letters).repartition(*keys).sortWithinPartitions(*keys, F.desc("member"), F.desc("n"), "word")
    best = F.min(F.struct((-F.col("form_n")).alias("rest"), "form")).alias("best")
    near = run_tasks(dealt, look_up, FOUND).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    fits = -F.col("best.rest") >= times * F.col("n")
    judged = save(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.rest")).alias("form_n")), "spelling-forms")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
