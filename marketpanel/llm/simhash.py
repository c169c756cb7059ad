"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints link if they differ in few bits. Each distinct fingerprint has a table row with its
distances to fixed reference fingerprints, the pivots. By the triangle inequality two fingerprints
are at least as far apart as their distances to any pivot differ, so a pair whose largest
difference is above the limit is discarded before its own distance is taken.

Pairs come from equal parts of fingerprints: of limit + 4 blocks of bits, two linked fingerprints
have at least four in common. That misses no link, and even a large group of near copies has few
fingerprints with four blocks alike, so pairs stay few. Exact copies share one table row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.components import connected_components
from marketpanel.llm.rows import numbered, read_documents, staged, text_of

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Eight distances of at most 64 fit in one long.
PIVOTS = [xxhash.xxh64_intdigest(str(i), SEED) for i in range(8)]


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), 65_536):
        part = ends[at : at + 65_536]
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[at:], part)), "<u8", len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(row, doc_id, fingerprint long) of numbered documents."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(values)], ["row", "doc_id", "fingerprint"])

    texts = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(hashed, "row long, doc_id long, fingerprint long")


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) of all fingerprints that differ in at most ``max_bits`` bits, each pair once or more."""
    n_blocks = max_bits + 4
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [signed(sum(alike)) for alike in combinations(blocks, 4)]
    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(signed(p)))).cast("long") for p in PIVOTS]
    table = F.lit(0).cast("long")
    for i, distance in enumerate(distances):
        table = table.bitwiseOR(F.shiftleft(distance, 8 * i))
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks))))
    keyed = distinct.select("fingerprint", table.alias("table")).select("fingerprint", "table", keys.alias("key")).select("fingerprint", "table", "key.*")

    def distance(side: str, i: int) -> Column:
        return F.shiftright(f"{side}.table", 8 * i).bitwiseAND(F.lit(127))

    apart = F.greatest(*(F.abs(distance("x", i) - distance("y", i)) for i in range(len(PIVOTS))))
    pairs = keyed.alias("x").join(
        keyed.alias("y"),
        (F.col("x.mask") == F.col("y.mask")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.fingerprint") < F.col("y.fingerprint"))
        & (apart <= max_bits) & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits),
    )
    return pairs.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def near_duplicate_groups(hashed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component_id, first_row): for each distinct fingerprint of (row, doc_id,
    fingerprint), the smallest doc_id of its group and the row that has it."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    distinct = staged(hashed.groupBy("fingerprint").agg(F.min(place).alias("first")), "fingerprints")
    roots = connected_components(close_pairs(distinct, max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    firsts = grouped.groupBy("root").agg(F.min("first").alias("group_first"))
    return grouped.join(firsts, "root").select(
        "fingerprint", F.col("group_first.doc_id").alias("component_id"), F.col("group_first.row").alias("first_row")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest doc_id.

    A null id is larger than any other. Texts without words (null among them) have fingerprint
    zero, and so form one group. Of repeated rows one stays.
    """
    rows = numbered(docs, "simhash-documents")
    hashed = staged(fingerprints(rows, shingle_words), "simhashes")
    firsts = near_duplicate_groups(hashed, max_bits).select(F.col("first_row").alias("row")).distinct()
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its fingerprint and the smallest doc_id that links reach from it."""
    rows = numbered(read_documents(spark, tables_dir).select("doc_id", "text"), "simhash-documents")
    hashed = staged(fingerprints(rows), "simhashes")
    return hashed.join(near_duplicate_groups(hashed), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
