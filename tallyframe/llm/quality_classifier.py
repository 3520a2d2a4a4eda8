"""Quality scores learned from trusted good documents and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tallyframe.llm.words import folded_words

# Byte classes: letters, capitals, digits, UTF-8 beyond ASCII, space, line end, and marks by kind.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b" \t", b"\n\r\x0b\f", b".,;:", b"'\"()-", b"!?", b"|/\\", b"#*$%&@^~=+_<>[]{}`"]
_CLASSES = len(_KINDS) + 1
_CLASS_OF = np.full(256, len(_KINDS), np.int64)
for _i, _kind in enumerate(_KINDS):
    _CLASS_OF[list(_kind)] = _i
FEATURES = _CLASSES * _CLASSES + 3
_CHUNK = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Shares of neighbouring byte classes, of words equal to the one before, of
    distinct words, and the (log) length. Empty texts give zeros."""
    out = np.zeros(FEATURES, np.float32)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return out
    pairs = np.zeros(_CLASSES * _CLASSES, np.int64)
    for at in range(0, len(data), _CHUNK):
        kinds = _CLASS_OF[data[at : at + _CHUNK + 1]]
        pairs += np.bincount(kinds[:-1] * _CLASSES + kinds[1:], minlength=len(pairs))
    words = folded_words(text)
    out[:-3] = np.sqrt(pairs / len(data))
    out[-3:] = sum(map(eq, words[1:], words)) / max(1, len(words)), len(set(words)) / max(1, len(words)) ** 0.8, np.log1p(len(words)) / 10
    return out


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    class_prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of being good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip((features - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def fit_positive_unlabelled(positives: np.ndarray, unlabelled: np.ndarray, class_prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Minimises the non-negative unbiased risk with logistic loss.

    The negatives' risk is what the unlabelled rows have beyond the positives'
    share of it. Where that difference falls below zero, the model has begun to
    fit noise, and the step goes the other way.
    """
    both = np.concatenate((positives, unlabelled)).astype(np.float64)
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    good, mixed = (positives - mean) / scale, (unlabelled - mean) / scale
    weights, bias = np.zeros(both.shape[1]), 0.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    chance = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        z_good, z_mixed = good @ weights + bias, mixed @ weights + bias
        p_good, p_mixed = chance(z_good), chance(z_mixed)
        of_good = np.append(good.T @ p_good, p_good.sum()) / len(good)
        of_mixed = np.append(mixed.T @ p_mixed, p_mixed.sum()) / len(mixed)
        negative_risk = np.logaddexp(0, z_mixed).mean() - class_prior * np.logaddexp(0, z_good).mean()
        negative = of_mixed - class_prior * of_good
        positive = class_prior * (of_good - np.append(good.mean(axis=0), 1))
        gradient = positive + negative if negative_risk >= 0 else -negative
        gradient[:-1] += decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(mean, scale, weights, float(bias), class_prior)


@F.pandas_udf(ArrayType(FloatType()))
def features_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([text_features(text) for text in texts])


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 4000, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learns from at most ``sample`` documents labelled 1 and about as many
    unlabelled ones, taken by a hash of their keys.

    Labels other than 1 only serve to estimate the class prior, the share of good
    documents. Without any label 1, all documents score the prior.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label is not null")
    labelled, good = known.agg(F.count("*"), F.count(F.when(F.col("label") == 1, 1))).first()
    prior = min(0.99, max(0.01, good / labelled)) if labelled else 0.5
    trusted = known.where("label = 1").select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(sample)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    share = sample / max(1, docs.count())
    mixed = rows.where(F.pmod(F.xxhash64("key", F.lit("unlabelled")), F.lit(1_000_000)) < share * 1_000_000)
    positives = rows.join(F.broadcast(trusted), "key")  # at most `sample` keys
    take = lambda chosen: np.array(chosen.select(features_of("text").alias("f")).toPandas()["f"].tolist(), np.float64).reshape(-1, FEATURES)
    positives, mixed = take(positives), take(mixed)
    if not len(positives) or not len(mixed):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), float(np.log(prior / (1 - prior))), prior)
    return fit_positive_unlabelled(positives, mixed, prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance that each whole text is good, from 0 to 1; null and empty texts
    get that of a text without features."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_features(text) for text in texts]).reshape(-1, FEATURES)))

    return score(text)
