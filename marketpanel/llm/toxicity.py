"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic regression on words and the beginnings of words, trained with counterfactuals: in every
labelled text each identity term is swapped for another of its set, and the difference between the
scores of the two texts is penalised. Terms of one set so get nearly the same weight, however often
abuse in the training texts is aimed at one of them. An L1 penalty leaves ordinary words without
any weight, which keeps the scores of long texts clean.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.labelled import THRESHOLD, fold, sampled_texts, with_scores
from marketpanel.llm.rows import read_documents

#: Sets of identity terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("woman", "man"), ("women", "men"), ("gay", "lesbian", "straight", "transgender"),
    ("immigrant", "refugee", "native"), ("immigrants", "refugees", "natives"),
    ("christen", "muslime", "juden"), ("frau", "mann"), ("frauen", "männer"),
    ("chrétien", "musulman", "juif"), ("femme", "homme"), ("femmes", "hommes"),
    ("cristiano", "musulmán", "judío"), ("mujer", "hombre"), ("mujeres", "hombres"),
)
#: Labelled texts to train on.
TRAINING_TEXTS = 6_000
#: Beginnings of words that are features beside the whole words.
PREFIXES = (4, 6)
MIN_TEXTS = 3

words_of = re.compile(r"[^\W\d_]+").findall


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


def distinct_words(text: Column) -> Column:
    """The distinct words of each text in lower case, from which the same model is trained."""
    @F.pandas_udf("string")
    def joined(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: " ".join(sorted(set(words_of(t.lower())))))

    return joined(text)


@dataclass
class WordScores:
    """Scores texts by the sum of the weights of their distinct words."""

    weights: dict[str, float]
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "known": {}}

    def weight(self, word: str) -> float:
        if (found := self.known.get(word)) is None:
            if len(self.known) >= 500_000:
                self.known.clear()
            found = self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def __call__(self, texts: list[str]) -> np.ndarray:
        sums = [sum(map(self.weight, set(words_of(t.lower())))) for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -30, 30)))


class Links:
    """A sparse matrix of ones (or given values), as the column of each entry and the row sizes."""

    def __init__(self, columns: list[np.ndarray], n_columns: int, values: list[np.ndarray] | None = None):
        self.n_rows, self.n_columns = len(columns), n_columns
        self.row = np.repeat(np.arange(len(columns), dtype=np.int32), [len(c) for c in columns])
        self.column = np.concatenate([np.zeros(0, np.int32), *columns])
        self.value = 1.0 if values is None else np.concatenate([np.zeros(0), *values])

    def times(self, x: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * x[self.column], self.n_rows)

    def back(self, y: np.ndarray) -> np.ndarray:
        """The transposed matrix times ``y``."""
        return np.bincount(self.column, self.value * y[self.row], self.n_columns)


def swaps(words: set[str]) -> list[tuple[str, str]]:
    """Each identity term of a text with every other term of its set."""
    return [(w, other) for terms in IDENTITY_TERMS for w in terms if w in words for other in terms if other != w]


def train(texts: list[str], labels: np.ndarray, swap_penalty: float = 1.0, sparsity: float = 3e-4, steps: int = 200) -> WordScores:
    """Fits the classifier by accelerated proximal gradient steps, both labels with the same total
    weight.

    Without texts, or with one label only, the score is the same for every text."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return WordScores({}, float(np.log(rate / (1 - rate))))
    number: dict[str, int] = {}
    found, changed = [], []
    for text in texts:
        words = set(words_of(text.lower()))
        found.append(np.array([number.setdefault(w, len(number)) for w in words], np.int32))
        changed += [np.array([number.setdefault(w, len(number)) for w in pair], np.int32) for pair in swaps(words)]
    in_text = Links(found, len(number))
    exchanges = Links(changed, len(number), [np.array([-1.0, 1.0])] * len(changed))
    spelled = [features(w) for w in number]
    counts: Counter[str] = Counter()
    for n, own in zip(in_text.back(np.ones(len(texts))), spelled):
        counts.update(dict.fromkeys(own, int(n)))
    terms = {f for group in IDENTITY_TERMS for w in group for f in features(w)}
    column = {f: i for i, f in enumerate(f for f, n in counts.items() if n >= MIN_TEXTS or f in terms)}
    if not column:
        return WordScores({}, float(np.log(rate / (1 - rate))))
    made_of = Links([np.array([column[f] for f in own if f in column], np.int32) for own in spelled], len(column))

    importance = np.where(labels > 0, 0.5 / rate, 0.5 / (1 - rate)) / len(labels)
    # Frequent features get smaller steps, so that all converge at about the same pace.
    scale = 1 / np.sqrt(1 + made_of.back(in_text.back(np.ones(len(texts)))))

    def penalty(words: np.ndarray) -> np.ndarray:
        return 2 * swap_penalty / len(labels) * exchanges.back(exchanges.times(words))

    # The largest curvature of the loss in the scaled weights, by power iteration.
    direction, curvature = np.ones(len(column)), 1.0
    for _ in range(20):
        words = made_of.times(scale * direction)
        direction = scale * made_of.back(in_text.back(importance * in_text.times(words)) / 4 + penalty(words))
        curvature = max(float(np.linalg.norm(direction)), 1e-12)
        direction /= curvature
    size = 1 / (1.1 * curvature)
    w = ahead = np.zeros(len(column))
    bias, momentum = 0.0, 1.0
    for _ in range(steps):
        words = made_of.times(scale * ahead)
        wrong = (1 / (1 + np.exp(-np.clip(in_text.times(words) + bias, -30, 30))) - labels) * importance
        step = ahead - size * scale * made_of.back(in_text.back(wrong) + penalty(words))
        new = np.sign(step) * np.maximum(np.abs(step) - size * sparsity * scale, 0)
        bias -= 2 * wrong.sum()
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / faster * (new - w), new, faster
    weights = scale * w
    return WordScores({f: float(weights[i]) for f, i in column.items() if weights[i]}, float(bias))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; a null text scores as an empty one."""
    model = train(*sampled_texts(docs, labels, "toxic", TRAINING_TEXTS, distinct_words))
    return with_scores(docs, model).where(F.col("score") < threshold).select("doc.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out of training."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(*sampled_texts(docs, labels.where(fold(3) != 1), "toxic", TRAINING_TEXTS, distinct_words))
    return with_scores(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    ).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")
