"""Vector search, spelling variants and manifests, against plain Python over small rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm import manifest, spelling, vectors

# Vectors


def test_nearest_vectors_against_all_pairs_in_sql(spark, data_root):
    for tables in ("sf0.01", "odd"):
        duckdb.sql(f"CREATE OR REPLACE VIEW embeddings AS FROM '{data_root}/{tables}/embeddings.parquet'")
        found = vectors.nearest_vectors(spark, os.path.join(data_root, tables)).collect()
        assert sorted(map(tuple, found)) == sorted(duckdb.sql(vectors.NEAREST_SQL).fetchall())


def brute_nearest(rows: list[tuple], k: int) -> list[tuple]:
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for q, (query_id, a) in enumerate(whole):
        if query_id is not None and query_id % 3 == 0:
            others = [(-sum(x * y for x, y in zip(a, b)), i is None, i or 0, i) for c, (i, b) in enumerate(whole) if c != q and len(a) == len(b)]
            found += [(query_id, rank, o[3], -o[0]) for rank, o in enumerate(sorted(others, key=lambda o: o[:3])[:k], 1)]
    return found


def test_nearest_with_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SMALL_PART", 50)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.5, 30.0]) for _ in range(3)]) for i in range(300)]
    rows += [(3, [0.5, 0.5, 0.5])] * 40 + [(None, [30.0, 30.0, 30.0]), (6, None), (9, [1.0, None, 0.0]), (12, [float("nan"), 0.0, 0.0]), (15, [float("inf")] * 3)]
    rows += [(18, []), (21, []), (24, [1.0]), (27, [2.0, 1.0]), (30, [-2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5).withColumn("row", F.lit(1)).withColumn("score", F.lit(1))
    found = vectors.nearest(table, F.col("vec_id") % 3 == 0, 4)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, brute_nearest(rows, 4)))
    assert vectors.nearest(table.limit(0), F.lit(True), 4).count() == 0


# Spelling


def brute_variants(words: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in collections.Counter(words).items() if len(w) >= 7 and c >= 2}

    def near(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found = {}
    for w in n:
        partners = [o for o in n if near(w, o)]
        best = min(partners, key=lambda o: (-n[o], o), default=None)
        form = best if best and n[best] >= 10 * n[w] else None
        found[w] = (form, n[w], len(partners), n.get(form))

    def root(w: str) -> str:
        return root(found[w][0]) if found[w][0] else w

    return {w: (form, root(w), *rest) for w, (form, *rest) in found.items()}


@pytest.mark.parametrize("share", [2, 1_000_000])
def test_spelling_variants_against_all_pairs(spark, monkeypatch, share):
    """With few and with all long grams in the dictionary."""
    monkeypatch.setattr(spelling, "WORDS_PER_GRAM", share)
    rng = random.Random(11)
    words = []
    for base in ("abababa", "abcabcab", "ababaab", "éàéàéàéà", "x" * 40):
        words += [base] * 220
        for _ in range(60):
            w, at = list(base), rng.randrange(len(base))
            w[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
            words += ["".join(w)] * rng.choice([1, 2, 3, 20])
    words += ["wordabcd"] * 300 + ["wordabcx"] * 25 + ["wordabxx"] * 2
    rows = [(w,) for w in words] + [(None,), ("",)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string").withColumn("n", F.lit(0)).repartition(4)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == brute_variants(words)
    assert any(r.root != (r.form or r.word) for r in found)


def test_word_lists_are_not_sent_whole_to_every_machine(spark, monkeypatch, capsys):
    """The files of a long word list can be small enough for Spark to broadcast it, which takes many times as much memory."""
    staged = spelling.staged
    monkeypatch.setattr(spelling, "staged", lambda df, name: (df.explain(), staged(df, name))[1])
    rows = [("wordabcd",)] * 30 + [("wordabcx",)] * 2
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string"))
    found.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_words_of_odd_rows(clashing, documents):
    assert {r.word for r in spelling.words_of(documents((1, "Été Ab1cD\nÀ-b"), (2, None))).collect()} == {"Été", "ab", "cd", "À", "b"}
    found = spelling.spelling_variants(spelling.words_of(clashing)).collect()
    assert found == []
    assert spelling.spelling_variants(spelling.words_of(clashing.limit(0))).count() == 0


# Manifests


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_against_a_sorted_tree(spark):
    """Repeated, missing and negative ids, a null source, and a source of more than one chunk."""
    ids = [5, 5, 5, None, None, -1, -64, -65, 63, 64, 2**62, 127]
    rows = [(i, s, digest(str(n // 2))) for n, i in enumerate(ids) for s in (None, "b", "é")]
    rows += [(i, "a", digest(str(i))) for i in range(0, 4_400, 2)] + [(7, "a", digest(str(i))) for i in range(90)] + [(1, "lone", digest("x"))]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("proof", F.lit(1)).repartition(5)
    found = manifest.manifest(leaves).withColumn("folded", manifest.folded_root(F.col("doc.leaf"), F.col("proof"))).collect()
    groups = collections.defaultdict(list)
    for i, source, leaf in rows:
        groups[source].append((i is not None, i or 0, leaf))
    tops = {s: brute_top([leaf for _, _, leaf in sorted(g)]) for s, g in groups.items()}
    root = brute_top([tops[s] for s in sorted(tops, key=lambda s: (s is not None, (s or "").encode()))])
    assert collections.Counter((r.doc.doc_id, r.doc.source, r.doc.leaf) for r in found) == collections.Counter(rows)
    assert all(r.subroot == tops[r.doc.source] and r.root == r.folded == root for r in found)


def test_manifest_of_odd_documents(clashing):
    leaves = manifest.document_leaves(clashing, "row", "doc")
    found = manifest.manifest(leaves).collect()
    text = "no id here at all"
    assert len(found) == 9 and digest("-", "3:web", "2:en", "2:17", f"17:{text}") in {r.doc.leaf for r in found}
    assert manifest.manifest(leaves.limit(0)).collect() == []
