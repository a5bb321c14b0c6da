"""A toxicity classifier that does not react to which group a text mentions.

A logistic regression over the words of a text learns from a bounded sample of labelled documents. For
each sample text that names a group, such as "women", the term is swapped for that of another
group ("men"), and the squared change of the score is added to the loss. Weights of such terms thus move
together, and a neutral mention does not raise the score.

Words are runs of letters, upper and lower case alike; whether a text has a word counts, not how often.
Null and empty texts get the score of a text without known words. Training needs labels of both kinds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import map_texts
from shopsnap.llm.words import hash_words, slices, word_bounds

#: Terms of one line may stand for one another in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "transgender"),
    ("immigrants", "natives"), ("disabled", "healthy"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
#: Labelled documents that training uses at most, of each label.
SAMPLE = 4000
#: Words that the model weighs at most, besides identity terms.
FEATURES = 1000
_BUCKETS = 18
_LETTERS = re.compile(rb"[A-Za-z\x80-\xff]")
_NOT_LETTER = np.array([not _LETTERS.match(bytes([b])) for b in range(256)])


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text as (text, bucket) pairs."""
    pairs = [np.zeros(0, np.int64)]
    for row, data, offsets in slices(texts):
        starts, ends, first = word_bounds(data, offsets, _NOT_LETTER)
        buckets = (hash_words(data, starts, ends) >> np.uint64(64 - _BUCKETS)).astype(np.int64)
        owner = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(first))
        pairs.append(np.unique((owner << _BUCKETS) + buckets))
    pairs = np.concatenate(pairs)
    return pairs >> _BUCKETS, pairs & ((1 << _BUCKETS) - 1)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by word bucket
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        total = np.full(len(texts), self.bias)
        for row, data, offsets in slices(texts):
            starts, ends, first = word_bounds(data, offsets, _NOT_LETTER)
            buckets = (hash_words(data, starts, ends) >> np.uint64(64 - _BUCKETS)).astype(np.int64)
            known = np.flatnonzero(self.weights[buckets])
            owner = np.searchsorted(first, known, "right") - 1 + row
            pairs = np.unique((owner << _BUCKETS) + buckets[known])
            total += np.bincount(pairs >> _BUCKETS, self.weights[pairs & ((1 << _BUCKETS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _choose_words(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The word buckets whose share of toxic texts is least likely due to chance."""
    with_word = np.bincount(buckets, minlength=1 << _BUCKETS)
    toxic_with = np.bincount(buckets, toxic[rows], 1 << _BUCKETS)
    share = toxic.mean()
    z = (toxic_with - share * with_word) / np.sqrt(np.maximum(with_word, 1) * share * (1 - share))
    z[(with_word < 3) | (np.abs(z) < 3)] = 0
    best = np.argsort(-np.abs(z), kind="stable")[:FEATURES]
    return best[z[best] != 0]


def fit_toxicity(texts: list[str], toxic: np.ndarray, ridge: float = 1.0, fairness: float = 10.0) -> ToxicityModel:
    """Fit by Newton's method; ``fairness`` weighs the squared score changes of swapped texts.

    Without examples of both kinds, all texts get one score: near the label that was seen, or one third if none was.
    """
    toxic = np.asarray(toxic, float)
    if not len(toxic) or toxic.min() == toxic.max():
        odds = (toxic.sum() + 0.5) / ((1 - toxic).sum() + 1)
        return ToxicityModel(np.zeros(1 << _BUCKETS, np.float32), float(np.log(odds)))
    rows, buckets = _word_buckets(pa.array(texts, pa.large_string()))
    terms = [[int(_word_buckets(pa.array([term]))[1][0]) for term in group] for group in IDENTITY_TERMS]
    words = np.unique(np.concatenate([_choose_words(rows, buckets, toxic), *terms])).astype(np.int64)
    place = np.full(1 << _BUCKETS, -1)
    place[words] = np.arange(len(words))
    x = np.zeros((len(texts), len(words) + 1), np.float32)
    x[:, -1] = 1
    used = place[buckets] >= 0
    x[rows[used], place[buckets[used]]] = 1
    swapped = [np.zeros((0, x.shape[1]), np.float32)]
    for group in ([place[t] for t in terms_] for terms_ in terms):
        for old, new in zip(group, group[1:] + group[:1]):
            named = x[(x[:, old] > 0) & (x[:, new] == 0)]
            change = np.zeros_like(named)
            change[:, old], change[:, new] = 1, -1
            swapped.append(change)
    change = np.concatenate(swapped)
    penalty = ridge * np.eye(x.shape[1]) + fairness * (change.T @ change)
    penalty[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ w
        bend = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + penalty
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    weights = np.zeros(1 << _BUCKETS, np.float32)
    weights[words] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; unlabelled rows are passed over, and a document with
    several labels counts as toxic if one of them says so.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()
        for label in (0, 1)
    ]
    ids = docs.sparkSession.createDataFrame([tuple(r) for rows in chosen for r in rows], known.schema)
    # The chosen ids are at most twice the sample, so they may go to every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").toArrow()
    return fit_toxicity(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that the whole text is toxic."""
    return map_texts(docs, "score double", lambda texts: [pa.array(model.score(texts))], keep)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of a held-out fifth of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
