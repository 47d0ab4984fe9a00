"""Toxicity scores from boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from labelled texts: words and openings of words that
toxic texts have far more often than others.  Features are the densities of
its words, how near they stand to words of address, capitals, punctuation
and disguised spellings.  Features of a training text come from a lexicon
that was learned without it.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import add_columns, field_bytes, labelled_sample, save

#: Words that address the reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".encode().split())
#: Characters that stand for letters in disguised spellings.
DISGUISE = str.maketrans("013457@$!", "oleasta" + "si")
EDGES = b".,;:!?\"'()[]{}|*#%&$<>-_"
NAMES = ["strong", "weak", "most", "total", "near_address", "address", "capitals", "punctuation", "disguised", "length"]
LONGEST_OPENING = 9
STRONG, WEAK = 3.0, 1.5


def terms(word: bytes) -> list[str]:
    """A word as a whole, and its openings of four letters and more."""
    text = word.decode(errors="replace")
    return [f"{text}$", *(text[:n] for n in range(4, min(len(text), LONGEST_OPENING) + 1))]


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without punctuation at their edges."""
    return [w.strip(EDGES) for w in text.decode(errors="replace").lower().encode().split()]


class Scorer:
    """Features of texts by one lexicon of term weights."""

    limit = 400_000

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.known = lexicon, {}

    def weight(self, word: bytes) -> tuple[float, bool]:
        """The largest weight of a word's terms, and whether only a plain spelling of it has one."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= self.limit:
                self.known.clear()
            best = max((self.lexicon.get(t, 0.0) for t in terms(word)), default=0.0)
            disguised = False
            if best < WEAK and re.search(rb"[a-z].*[0-9@$!*.]|[0-9@$!*.].*[a-z]", word):
                spelled = re.sub(r"[^\w]", "", word.decode(errors="replace").translate(DISGUISE)).encode()
                other = max((self.lexicon.get(t, 0.0) for t in terms(spelled)), default=0.0)
                best, disguised = (other, True) if other >= STRONG else (best, False)
            found = self.known[word] = (best, disguised)
        return found

    def features(self, raw: bytes) -> list[float]:
        words = plain_words(raw)
        n = len(words)
        if not n:
            return [0.0] * len(NAMES)
        weights = [self.weight(w) for w in words]
        marked = [k for k, (weight, _) in enumerate(weights) if weight >= WEAK]
        strong = [k for k in marked if weights[k][0] >= STRONG]
        address = {k for k, w in enumerate(words) if w in ADDRESS}
        near = sum(not address.isdisjoint(range(k - 3, k + 4)) for k in strong)
        chars = len(raw)
        upper = chars - len(raw.translate(None, bytes(range(65, 91))))
        points = chars - len(raw.translate(None, b"!?*"))
        return [len(strong) / n, len(marked) / n, max((weights[k][0] for k in marked), default=0.0), math.log1p(len(strong)),
                near / n, len(address) / n, upper / chars, points / chars, sum(weights[k][1] for k in marked) / n, math.log1p(n)]


def with_features(docs: DataFrame, text: str, lexicons: list[dict[str, float]], fold: str | None = None) -> DataFrame:
    """``docs`` packed in ``row``, beside ``features``; the lexicon is the one numbered by column ``fold``, or the first."""
    spread = docs.sparkSession.sparkContext.broadcast(lexicons)
    scorers: list[Scorer] = []

    def work(row: pa.StructArray, _: int) -> list:
        if not scorers:
            scorers.extend(map(Scorer, spread.value))
        which = row.field(fold).to_pylist() if fold else [0] * len(row)
        return [pa.array([scorers[k].features(t) for k, t in zip(which, field_bytes(row, text), strict=True)], pa.list_(pa.float64()))]

    return add_columns(docs, "features array<double>", work)


def learn_lexicons(sample: DataFrame, text: str, least: int = 3, most: int = 30_000) -> list[dict[str, float]]:
    """Term weights from all labelled texts, then from those of fold 2 and of fold 1.

    A weight is the log ratio of the shares of toxic and other texts that have
    the term.  At most ``most`` terms are kept, those in most toxic texts.
    """
    def listed(row: pa.StructArray, _: int) -> list:
        return [pa.array([list({t for w in set(plain_words(raw)) for t in terms(w)}) for raw in field_bytes(row, text)], pa.list_(pa.string()))]

    groups = [(label, fold) for label in (1, 0) for fold in (1, 2)]
    count = [F.sum(((F.col("label") == label) & (F.col("fold") == fold)).cast("int")).alias(f"n{label}{fold}") for label, fold in groups]
    rows = add_columns(sample, "terms array<string>", listed).select("row.label", "row.fold", "terms")
    total = {k: v or 0 for k, v in sample.agg(*count).first().asDict().items()}
    found = (rows.select("label", "fold", F.explode("terms").alias("term")).groupBy("term").agg(*count)
             .where(f"n11 + n12 >= {least}").orderBy(F.desc(F.expr("(n11 + n12) / (n01 + n02 + 1)")), F.desc(F.expr("n11 + n12")), "term").limit(most).collect())

    def weights(folds: tuple[int, ...]) -> dict[str, float]:
        toxic, other = (sum(total[f"n{label}{f}"] for f in folds) for label in (1, 0))
        out = {}
        for r in found:
            a, b = (sum(r[f"n{label}{f}"] for f in folds) for label in (1, 0))
            w = math.log((a + 0.1) / (toxic + 1)) - math.log((b + 0.3) / (other + 1))
            if a >= 2 and w >= WEAK:
                out[r["term"]] = w
        return out

    return [weights((1, 2)), weights((2,)), weights((1,))]


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", ident: str = "doc_id", examples: int = 20_000) -> DataFrame:
    """``docs`` packed in ``row``, beside ``score``, the calibrated probability that the text is toxic.

    ``labels`` holds the rows to learn from, of which at most ``examples`` are
    used.  Null and empty texts have features of 0 and get a score too.  If
    the labels are all alike, every score is their share of toxic texts, 0
    without labels.  An empty table gives no rows.
    """
    sample = save(labelled_sample(docs.sparkSession, docs, labels, "toxic", examples, text, ident)
                  .withColumn("fold", (1 + F.abs(F.xxhash64(text)) % 2).cast("int")), "toxicity/sample")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return with_features(docs, text, [{}]).select("row", F.lit(share).alias("score"))
    lexicons = learn_lexicons(sample, text)
    rows = save(with_features(sample, text, lexicons, "fold").select("row.label", "row.fold", array_to_vector("features").alias("features")), "toxicity/features")
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=7)
    unseen = None
    for fold in (1, 2):
        part, other = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if part.select("label").distinct().count() == 2:
            scored = trees.fit(part).transform(other).select("label", margin())
            unseen = scored if unseen is None else unseen.union(scored)
    model = trees.fit(rows)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(
        unseen if unseen is not None else model.transform(rows).select("label", margin()))
    found = with_features(docs, text, lexicons[:1]).withColumn("features", array_to_vector("features"))
    ranked = calibration.transform(model.transform(found).withColumn("margin", margin()))
    # Calibration makes steps; a thousandth of the margin keeps the order within a step.
    return ranked.select("row", F.expr("0.999 * least(greatest(calibrated, 0), 1) + 0.001 / (1 + exp(-2 * margin))").alias("score"))


def margin() -> Column:
    return vector_to_array("rawPrediction")[1].alias("margin")
