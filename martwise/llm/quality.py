"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength ``w . x``; in a pair of
a good and a poor document the good one wins with probability
``sigmoid(w . (x_good - x_poor))``. The weights minimise the logistic loss of
preference pairs, and a quantile of the strengths of the labelled documents,
their share of poor ones, divides good from poor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwise.llm.storage import stored

SAMPLE_ROWS = 20_000     # labelled documents that a model is fitted on, about
WORD_LIST = 1_000        # words typical of poor documents that a model may hold
WORD_SUPPORT = 0.002     # share of the sample that must contain such a word
PAIRS_PER_POOR = 20
THRESHOLD = 0.3          # documents that score this or more count as good

SYMBOLS = b"#*$%&|<>{}[]\\^~=_@"
PUNCTUATION = bytes(i for i in range(128) if not chr(i).isalnum())
TO_WORDS = bytes.maketrans(
    PUNCTUATION + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(PUNCTUATION) + b"abcdefghijklmnopqrstuvwxyz")
UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"


def features(text: str | None, poor_words: frozenset[bytes]) -> list[float]:
    """What a score may depend on: the text alone. A null text is an empty one."""
    raw = (text or "").encode()
    size = max(1, len(raw))
    words = raw.translate(TO_WORDS).split()
    n = len(words)
    if not n:
        return [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    distinct = set(words)
    share = lambda chars: (size - len(raw.translate(None, chars))) / size
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    found = len(poor_words & distinct)
    return [0.0, share(SYMBOLS), share(UPPER), share(DIGITS), share(b"!?"), repeats,
            1 - len(distinct) / n, min(found, 3) / 3, np.log1p(n) / 10]


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, and the strength that divides good from poor."""

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    cut: float
    poor_words: frozenset[bytes]

    def strengths(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) / self.scale) @ self.weights

    def scores(self, texts) -> np.ndarray:
        x = np.array([features(t, self.poor_words) for t in texts], float).reshape(-1, len(self.weights))
        lift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.strengths(x) - self.cut + lift, -30, 30)))

    def score(self, text: Column) -> Column:
        """Column of scores from 0 to 1; at ``THRESHOLD`` a document stands at the cut."""
        model = self

        @F.pandas_udf("double")
        def quality_score(texts: pd.Series) -> pd.Series:
            return pd.Series(model.scores(texts))

        return quality_score(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the rows kept from training: crc32 of the id's text is divisible by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def bradley_terry(good: np.ndarray, poor: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of least logistic loss on feature differences of pairs, by Newton's method."""
    rng = np.random.default_rng(0)
    pairs = np.repeat(np.arange(len(poor)), PAIRS_PER_POOR)
    x = good[rng.integers(0, len(good), len(pairs))] - poor[pairs]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))  # chance that the poor one wins
        slope = penalty * w - x.T @ p / len(x)
        bend = (x.T * (p * (1 - p))) @ x / len(x) + penalty * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn a model from the labelled documents that are not held out.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (1 good,
    0 poor; null is no label). At most about ``sample_rows`` labelled rows,
    chosen by a hash of their id, are read. With no pair of a good and a poor
    document, every weight is 0 and every document counts as good.
    """
    usable = (labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good"))
              .where(F.col("_good").isin(0, 1) & F.col("_id").isNotNull() & ~held_out(F.col("_id"))))
    share = sample_rows / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's bound makes its ids and labels small enough to broadcast.
    sample = stored(documents.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
                    .join(F.broadcast(usable), "_id").select("_text", "_good"), "labelled")

    words = F.array_distinct(F.split(F.lower("_text"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    least = max(5, int(WORD_SUPPORT * sample.count()))
    typical = (sample.select("_good", F.explode(words).alias("_word")).where(F.col("_word") != "")
               .groupBy("_word").agg(F.sum("_good").alias("_in_good"), F.count("*").alias("_in_all"))
               .where((F.col("_in_all") >= least) & (F.col("_in_good") * 50 <= F.col("_in_all")))
               .orderBy(F.desc("_in_all"), "_word").limit(WORD_LIST))
    poor_words = frozenset(r["_word"].encode() for r in typical.collect())

    def measure(batches):
        for frame in batches:
            rows = [features(t, poor_words) for t in frame["_text"]]
            yield pd.DataFrame({"good": frame["_good"], "x": rows})

    rows = sample.mapInPandas(measure, "good int, x array<double>").toPandas()
    n = len(features("", frozenset()))
    x, y = np.array(rows["x"].tolist(), float).reshape(-1, n), rows["good"].to_numpy()
    if not 0 < y.sum() < len(y):
        return QualityModel(np.zeros(n), np.zeros(n), np.ones(n), 0.0, poor_words)
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    z = (x - centre) / scale
    weights = bradley_terry(z[y == 1], z[y == 0])
    strengths = np.sort(z @ weights)
    poor = int((y == 0).sum())
    return QualityModel(weights, centre, scale, float(strengths[poor - 1:poor + 1].mean()), poor_words)


def quality_scores(spark, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (1 good, 0 poor)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_poor_documents(documents: DataFrame, labels: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text counts as good, unchanged.

    ``labelled`` holds the texts that ``labels`` speaks of.
    """
    model = fit(labelled, labels)
    return documents.where(model.score(F.col("text")) >= THRESHOLD)
