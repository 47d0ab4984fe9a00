"""Quality rules learned as a decision list and applied as one conditional expression.

Measures of a text are plain counts and shares.  Sequential covering learns
rules from labelled texts: grow a conjunction of thresholds that singles out
poor texts, prune it on rows that growing didn't see, take away what it
covers, go on.  The list becomes an ordered ``CASE WHEN`` that Spark runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import WHITE, WordHashes, add_columns, field_bytes, labelled_sample, mixed, window_hashes, word_chunks

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines", "n_distinct_words"]
MEASURES = ", ".join(f"{name} long" for name in COUNTS)
UPPER, DIGITS, MARKS = (bytes(range(65, 91)), b"0123456789", b"!?")


def measure(row: pa.StructArray, text: str, hashes: WordHashes) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for a batch of texts."""
    texts = field_bytes(row, text)
    chars = pc.fill_null(pc.utf8_length(pc.struct_field(row, text)), 0).to_numpy(zero_copy_only=False)
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    without = lambda t, which: len(t) - len(t.translate(None, which))
    for k, t in enumerate(texts):
        out["word_chars"][k] = chars[k] - without(t, WHITE)
        out["n_symbols"][k], out["n_upper"][k] = without(t, SYMBOLS), without(t, UPPER)
        out["n_digits"][k], out["n_marks"][k] = without(t, DIGITS), without(t, MARKS)
        lines = [x for x in t.split(b"\n") if x.strip(WHITE)]
        out["n_lines"][k], out["n_dup_lines"][k] = len(lines), len(lines) - len(set(lines))
    for first, words, ends in word_chunks(texts, hashes):
        count = np.diff(ends)
        owner = np.repeat(np.arange(len(count)), count)
        rows = slice(first, first + len(count))
        out["n_words"][rows] = count
        own = mixed(words + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        out["n_distinct_words"][rows] = count - np.bincount(owner[later_copies(own)], minlength=len(count))
        windows = window_hashes(own, REPEAT_WINDOW)
        windows = np.where(owner[:len(windows)] == owner[len(owner) - len(windows):], windows, np.arange(len(windows), dtype=np.uint64))
        covered = np.zeros(len(words) + 1, np.int64)
        start = np.flatnonzero(has_copy(windows))
        np.add.at(covered, start, 1)
        np.add.at(covered, start + REPEAT_WINDOW, -1)
        out["n_repeat_words"][rows] = np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=len(count))
    return [out[name] for name in COUNTS]


def has_copy(values: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def later_copies(values: np.ndarray) -> np.ndarray:
    """Positions whose value occurs at an earlier one too."""
    again = np.flatnonzero(has_copy(values))
    _, firsts = np.unique(values[again], return_index=True)
    return np.delete(again, firsts)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed in ``row``, beside the measures of the whole text; null counts as empty."""
    hashes = WordHashes()
    return add_columns(docs, MEASURES, lambda row, _: measure(row, text, hashes))


def _share(a: str, b: str) -> str:
    return f"{a} / greatest({b}, 1)"


#: What rules may test, as SQL over the measures.
FEATURES = {
    "symbols": _share("n_symbols", "n_words"), "upper_case": _share("n_upper", "word_chars"), "digits": _share("n_digits", "word_chars"),
    "marks": _share("n_marks", "n_words"), "word_length": _share("word_chars", "n_words"), "repeated_lines": _share("n_dup_lines", "n_lines"),
    "repeated_words": _share("n_repeat_words", "n_words"), "distinct_words": _share("n_distinct_words", "n_words"), "words": "double(n_words)",
}


@dataclass(frozen=True)
class Rule:
    """Poor if every threshold holds: feature, whether above it, threshold."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(rows), bool)
        for name, above, limit in self.tests:
            hit &= (rows[name] > limit if above else rows[name] <= limit).to_numpy()
        return hit

    def condition(self) -> Column:
        return F.expr(" AND ".join(f"({FEATURES[name]}) {'>' if above else '<='} {limit!r}D" for name, above, limit in self.tests))


def _grow(rows: pd.DataFrame, poor: np.ndarray, longest: int) -> Rule:
    """Add the threshold with the largest information gain until only poor texts are covered."""
    rule, inside = Rule(()), np.ones(len(rows), bool)
    while len(rule.tests) < longest and not poor[inside].all():
        p0, n0 = poor[inside].sum(), (~poor[inside]).sum()
        best, choice = 1e-9, None
        for name in FEATURES:
            values = rows[name].to_numpy()[inside]
            order = np.argsort(values, kind="stable")
            cut = np.flatnonzero(np.diff(values[order]) > 0)
            if not len(cut):
                continue
            limits = (values[order][cut] + values[order][cut + 1]) / 2
            low_p = np.cumsum(poor[inside][order])[cut]
            low_n = cut + 1 - low_p
            for above, p, n in ((False, low_p, low_n), (True, p0 - low_p, n0 - low_n)):
                gain = p * (np.log2(np.maximum(p, 1e-9) / (p + n)) - np.log2(p0 / (p0 + n0)))
                if gain.max() > best:
                    best, choice = gain.max(), (name, above, float(limits[gain.argmax()]))
        if choice is None:
            break
        rule = Rule((*rule.tests, choice))
        inside = rule.covers(rows)
    return rule


def _prune(rule: Rule, rows: pd.DataFrame, poor: np.ndarray) -> tuple[Rule, int, int]:
    """The shortest opening of the rule that is worth most on rows that growing didn't see."""
    def tried(size: int) -> tuple[float, int, int, int]:
        hit = Rule(rule.tests[:size]).covers(rows)
        p, n = int(poor[hit].sum()), int((~poor[hit]).sum())
        return (p - n) / max(p + n, 1), -size, p, n
    _, size, p, n = max(tried(size) for size in range(1, len(rule.tests) + 1))
    return Rule(rule.tests[:-size]), p, n


def learn(rows: pd.DataFrame, poor: np.ndarray, precision: float = 0.95, longest: int = 4, most: int = 20) -> list[Rule]:
    """Ordered rules; learning ends when a pruned rule is less precise than ``precision`` or covers under 3 poor texts.

    Without poor or without good examples there are no rules.
    """
    rules: list[Rule] = []
    held = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while len(rules) < most and (poor & left & ~held).any() and not poor[left].all():
        rule = _grow(rows[left & ~held], poor[left & ~held], longest)
        if not rule.tests:
            break
        rule, _, _ = _prune(rule, rows[left & held], poor[left & held])
        hit = rule.covers(rows) & left
        p, n = poor[hit].sum(), (~poor[hit]).sum()
        if p < 3 or p < precision * (p + n):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, text: str = "text", ident: str = "doc_id", examples: int = 20_000) -> list[Rule]:
    """Rules from ``labels.quality`` (0 is poor), fitted on at most ``examples`` labelled texts."""
    sample = measured(labelled_sample(docs.sparkSession, docs, labels, "quality", examples, text, ident), text)
    seen = sample.selectExpr(f"row.`{ident}` AS ident", "row.label AS label", *(f"{sql} AS {name}" for name, sql in FEATURES.items()))
    rows = seen.toArrow().to_pandas().sort_values("ident", ignore_index=True)
    return learn(rows, rows["label"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a text, from 1; 0 if none does."""
    found = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule.condition(), k).otherwise(found)
    return found


#: Texts that no list of rules can save: hardly any words, or a fifth of them in repeated windows.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def judge(docs: DataFrame, labels: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """``docs`` packed in ``row``, beside measures, ``base_failed``, ``rule`` and ``kept``.

    Null and empty texts have no words and fail the base.  An empty table
    gives no rows; without usable labels only the base decides.
    """
    rules = learn_rules(docs, labels, text, ident)
    return (measured(docs, text).withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("rule", verdict(rules))
            .withColumn("kept", F.expr("NOT base_failed AND rule = 0")))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that pass, all columns as they were."""
    return judge(docs, labels, text, ident).where("kept").select("row.*")
