"""A quality classifier that reads the bytes of a text.

A small convolutional network in numpy. A text is cut into chunks that overlap by more than a
filter's width, so that every window of the whole text is seen. Learned filters slide over the
chunks, and their largest response in each chunk is kept. A second layer reads the responses of a
whole chunk together, so it also notices what a chunk lacks: where one word is repeated, most of what
prose has is missing. The largest and the mean of both layers over all chunks are combined into one
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.labelled import THRESHOLD, fold, sampled_texts, with_scores
from marketpanel.llm.rows import read_documents

CHUNK, OVERLAP = 256, 32
WIDTH, STRIDE, FILTERS, UNITS = 8, 2, 16, 16
#: Chunks whose responses are in memory at once.
AT_ONCE = 1_024
#: Labelled texts to train on, and the most bytes that one of them may have. Training sees the whole of
#: each; longer texts take no part in it, which bounds what the driver holds to 64 MB.
TRAINING_TEXTS, TRAINING_BYTES = 4_000, 16_000


def chunks_of(text: str) -> np.ndarray:
    """The bytes of a text as rows of CHUNK bytes, the last one filled up with zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    n = max(1, -(-(len(data) - OVERLAP) // (CHUNK - OVERLAP)))
    padded = np.zeros(n * (CHUNK - OVERLAP) + OVERLAP, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[:: CHUNK - OVERLAP]


@dataclass
class ByteNetwork:
    """filters: a response for each place in the window, byte and filter; units: the weight of each
    filter's largest response in a chunk for each unit of the second layer."""

    filters: np.ndarray
    bias: np.ndarray
    units: np.ndarray
    unit_bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """(chunk, window, filter) responses before pooling."""
        n = (CHUNK - WIDTH) // STRIDE + 1
        out = np.broadcast_to(self.bias, (len(chunks), n, FILTERS)).copy()
        for k in range(WIDTH):
            out += self.filters[k][chunks[:, k : k + STRIDE * (n - 1) + 1 : STRIDE]]
        return out

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each chunk, none below zero."""
        parts = [self.responses(chunks[i : i + AT_ONCE]).max(axis=1) for i in range(0, len(chunks), AT_ONCE)]
        return np.maximum(np.concatenate(parts), 0)

    def with_units(self, pooled: np.ndarray) -> np.ndarray:
        """The responses of both layers to each chunk."""
        return np.hstack([pooled, np.maximum(pooled @ self.units + self.unit_bias, 0)])

    def combined(self, layers: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Largest and mean response of each text whose chunks begin at ``starts``."""
        return np.hstack([np.maximum.reduceat(layers, starts), np.add.reduceat(layers, starts) / sizes[:, None]])

    def __call__(self, texts: list[str]) -> np.ndarray:
        chunks = [chunks_of(t) for t in texts]
        sizes = np.array([len(c) for c in chunks])
        layers = self.with_units(self.pooled(np.concatenate(chunks)))
        logits = self.combined(layers, np.cumsum(sizes) - sizes, sizes) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))


def train(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Fits the network by Adam on the log loss, both labels with the same total weight.

    Without texts, or with one label only, the score is the same for every text."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, (FILTERS, UNITS)).astype(np.float32), np.full(UNITS, 0.1, np.float32),
        rng.normal(0, 0.1, 2 * (FILTERS + UNITS)).astype(np.float32), 0.0,
    )
    rate = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        net.weights[:], net.offset = 0, float(np.log(rate / (1 - rate)))
        return net
    chunks = [chunks_of(t) for t in texts]
    importance = np.where(labels > 0, 0.5 / rate, 0.5 / (1 - rate))
    values = [net.filters, net.bias, net.units, net.unit_bias, net.weights, np.zeros(1, np.float32)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        pace = 0.01 * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            sizes = np.array([len(chunks[i]) for i in own])
            starts, data = np.cumsum(sizes) - sizes, np.concatenate([chunks[i] for i in own])
            responses = net.responses(data)
            best = responses.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0], 0)
            layers = net.with_units(pooled)
            both = net.combined(layers, starts, sizes)
            wrong = 1 / (1 + np.exp(-np.clip(both @ net.weights + values[-1][0], -30, 30))) - labels[own]
            wrong = (wrong * importance[own] / len(own)).astype(np.float32)
            text = np.repeat(np.arange(len(own)), sizes)
            of_largest, of_mean = np.split(net.weights, 2)
            largest = layers == both[text, : FILTERS + UNITS]
            back = wrong[text, None] * (largest * of_largest + of_mean / sizes[text, None]) * (layers > 0)
            back, unit_back = back[:, :FILTERS], back[:, FILTERS:]
            back = ((back + unit_back @ net.units.T) * (pooled > 0)).astype(np.float32)
            slopes = [
                np.zeros_like(net.filters), back.sum(axis=0), pooled.T @ unit_back, unit_back.sum(axis=0),
                both.T @ wrong, wrong.sum(keepdims=True),
            ]
            filter_ = np.broadcast_to(np.arange(FILTERS), best.shape)
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (data[np.arange(len(data))[:, None], best * STRIDE + k], filter_), back)
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    # Back to the share of labels in the training texts.
    net.offset = float(values[-1][0] + np.log(rate / (1 - rate)))
    return net


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of them is held out of training."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    short = docs.where(F.octet_length("text") <= TRAINING_BYTES)
    model = train(*sampled_texts(short, labels.where(fold(4) != 2), "quality", TRAINING_TEXTS))
    return with_scores(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    ).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
