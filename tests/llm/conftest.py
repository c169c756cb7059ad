from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table of (doc_id, text) or (doc_id, text, source) rows, in three partitions."""
    def build(*rows: tuple):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build


#: Made up for the tests: null and empty texts, a null id, repeated rows, blanks, and one long word.
ODD_ROWS = [
    (1, None), (2, ""), (None, "no id here at all"), (3, "same row twice"), (3, "same row twice"),
    (4, " \t\n \n"), (5, "x" * 50_000), (6, "é ü ñ 漢字 🙂\nzwei Zeilen"), (7, "a b c " * 3_000),
]


@pytest.fixture()
def odd(documents):
    return documents(*ODD_ROWS)


@pytest.fixture()
def clashing(odd):
    """The odd rows with extra columns that are named like those that operators add."""
    from pyspark.sql import functions as F

    return odd.select("*", *(F.lit(7).alias(c) for c in ("row", "doc", "score", "spans", "removed", "size", "n_lines", "part")))
