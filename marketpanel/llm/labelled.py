"""Labelled training rows, and scoring documents with a model that tasks share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.rows import hash_sample, text_of

#: A document is predicted to have the label from this score on.
THRESHOLD = 0.7


def fold(n_folds: int) -> Column:
    """The fold of a document, from its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))


def sampled_texts(
    docs: DataFrame, labels: DataFrame, label: str, most: int, read: Callable[[Column], Column] = lambda text: text
) -> tuple[list[str], np.ndarray]:
    """Texts and labels (0 or 1) of about ``most`` labelled documents, chosen by a hash of the id.

    ``read`` makes of the text column what training needs, before the rows leave their tasks. Rows without a label or a text are no training rows."""
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label is not null")
    rows = docs.select("doc_id", "text").join(hash_sample(marked, "doc_id", most), "doc_id").where("text is not null")
    found = sorted(tuple(r) for r in rows.select("doc_id", "label", read(F.col("text"))).collect())
    return [text for _, _, text in found], np.array([label for _, label, _ in found], np.float64)


def with_scores(docs: DataFrame, score: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """(doc, score): ``docs`` as a struct, with what ``score`` makes of each whole text (null: empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(score)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value(texts.iloc[i : i + 256].tolist()) for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.select(F.struct("*").alias("doc")).withColumn("score", scored(text_of()))
