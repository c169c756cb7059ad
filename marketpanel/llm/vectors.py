"""Exact nearest vectors by inner product, searched through a vector-approximation file.

The file holds one byte for each component: the number of the cell that the component lies in. From
the cells follow an upper and a lower bound of a vector's score, so a scan of the small file tells
which vectors can be among the best. Only those are read in full, the most promising first: once the
k-th best score is certain, all vectors whose upper bound is below it are left unread.

Queries and approximations meet in a grid of parts. A task has one part of each, so its memory does
not grow with either table. Equal vectors are stored once with the rows that own them, of which only
the first few can ever be returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm.rows import staged

SCALE = 256
CELLS = 256
#: The most vectors and queries that one task compares, and for how many queries it has all bounds of
#: a block in memory. Small tables are cut into parts of SMALL_PART vectors while cores are idle.
PART_VECTORS, PART_QUERIES, QUERIES_AT_ONCE = 262_144, 16_384, 256
SMALL_PART = 4_096
#: Room for rounding in the bounds, as a part of the largest value that a component has.
ROUNDING = 1e-12

BLOCKS = "dims int, points binary, cells binary, low binary, width binary"
BOUNDS = "query long, point long, upper double"

#: The same search by comparing all pairs: each query's five best rows.
NEAREST_SQL = """
WITH whole AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def whole_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """(row, vec_id, is_query, values array of longs): the vectors with their components times 256,
    rounded down. Null vectors and those with a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("values"),
    )


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """(point, values, owners): every different vector with the first ``most`` rows that have it."""
    owner = F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "row")
    place = F.row_number().over(Window.partitionBy("values").orderBy(owner))
    first = rows.select("values", owner.alias("owner"), place.alias("place")).where(F.col("place") <= most)
    return first.groupBy("values").agg(F.sort_array(F.collect_list("owner")).alias("owners")).select(
        F.monotonically_increasing_id().alias("point"), "values", "owners"
    )


def by_length(keys: pa.Array, values: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and vectors (as a matrix), for each length that the vectors have."""
    keys, sizes = keys.to_numpy(zero_copy_only=False), values.value_lengths().to_numpy(zero_copy_only=False)
    flat, ends = values.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield keys[own], flat[(ends[own] - size)[:, None] + np.arange(size)]


def approximation_file(points: DataFrame) -> DataFrame:
    """Blocks of approximated vectors: their points, the cell of each component, and for each
    dimension the low end of the first cell and the width of a cell."""
    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, matrix in by_length(batch["point"], batch["values"]):
                low = matrix.min(axis=0).astype(np.float64)
                width = np.maximum((matrix.max(axis=0) - low) / CELLS, 1e-9)
                cells = np.clip((matrix - low) / width, 0, CELLS - 1).astype(np.uint8)
                block = [matrix.shape[1], keys.tobytes(), cells.tobytes(), low.tobytes(), width.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in block], schema=schema)

    schema = pa.schema([("dims", pa.int32()), *((c, pa.binary()) for c in ("points", "cells", "low", "width"))])
    return points.select("point", "values").mapInArrow(approximate, BLOCKS)


def possible_points(blocks: pa.Table, queries: pa.Table, most: int) -> pa.Table:
    """(query, point, upper): the points of these blocks that can be among a query's ``most`` best."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    stored = blocks.to_pylist()
    for keys, matrix in by_length(queries["row"].combine_chunks(), queries["values"].combine_chunks()):
        matrix, possible = matrix.astype(np.float64), []
        certain = np.full((len(keys), most), -np.inf)  # the best lower bounds so far
        for block in (b for b in stored if b["dims"] == matrix.shape[1]):
            points, low, width = (np.frombuffer(block[c], t) for c, t in (("points", np.int64), ("low", float), ("width", float)))
            middles = low + width * (np.frombuffer(block["cells"], np.uint8).reshape(len(points), -1) + 0.5)
            half = width * (0.5 + 1e-6) + ROUNDING * np.maximum(np.abs(low), np.abs(low + CELLS * width))
            for at in range(0, len(keys), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                scores, room = matrix[part] @ middles.T, (np.abs(matrix[part]) @ half)[:, None]
                lower = np.hstack([certain[part], scores - room])
                certain[part] = np.partition(lower, -most, axis=1)[:, -most:]
                query, place = np.nonzero(scores + room >= certain[part].min(axis=1)[:, None])
                possible.append((at + query, points[place], (scores + room)[query, place]))
        for query, point, upper in possible:
            still = upper >= certain[query].min(axis=1)
            found.append((keys[query[still]], point[still], upper[still]))
    return pa.table(dict(zip(("query", "point", "upper"), map(np.concatenate, zip(*found)))))


def exact_scores(bounds: DataFrame, queries: DataFrame, points: DataFrame) -> DataFrame:
    """``bounds`` with the inner product of each query and point, and the point's owners."""
    pairs = bounds.join(points, "point").join(queries.select(F.col("row").alias("query"), F.col("values").alias("wanted")), "query")
    products = F.zip_with("values", "wanted", lambda a, b: a * b)
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.select("query", score.alias("score"), "owners")


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest scores for each row of ``vectors`` (vec_id, embedding) that
    ``is_query`` names: query_id, rank from 1, vec_id, score.

    The score is the inner product of the vectors' whole components; equal scores go to the smaller
    vec_id, a null vec_id last. A row is never its own result, but a repeated row finds its copies.
    Vectors that are null or hold a null or non-finite component take no part, and vectors of
    different lengths do not meet. A score that no long can hold is an error. An empty table gives no
    rows; other columns are ignored.
    """
    rows = staged(whole_vectors(vectors, is_query), "whole-vectors")
    points, queries = staged(distinct_vectors(rows, k + 1), "distinct-vectors"), rows.where("is_query")
    n_points, cores = points.count(), vectors.sparkSession.sparkContext.defaultParallelism
    vector_parts = max(-(-n_points // PART_VECTORS), min(cores, -(-n_points // SMALL_PART)))
    query_parts = -(-queries.count() // PART_QUERIES)
    if not vector_parts or not query_parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # A block holds one Arrow batch, which is smaller than a part, so a part is made of whole blocks.
    blocks = staged(approximation_file(points), "approximations").select("*", F.pmod(F.xxhash64("points"), F.lit(vector_parts)).cast("int").alias("part")).select("*", every(query_parts).alias("query_part"))
    asked = queries.select("row", "values", F.pmod(F.xxhash64("row"), F.lit(query_parts)).cast("int").alias("query_part")).select("*", every(vector_parts).alias("part"))
    keys = ["part", "query_part"]
    bounds = blocks.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda b, q: possible_points(b, q, k + 1), BOUNDS)
    order = Window.partitionBy("query").orderBy(F.desc("upper"), "point")
    ranked = staged(bounds.withColumn("place", F.row_number().over(order)), "possible-points")
    first = staged(exact_scores(ranked.where(F.col("place") <= k + 1), queries, points), "first-scores")
    certain = first.groupBy("query").agg(F.min("score").alias("certain"))
    rest = ranked.where(F.col("place") > k + 1).join(certain, "query").where("upper >= certain")
    found = first.unionByName(exact_scores(rest, queries, points)).select("query", "score", F.explode("owners").alias("owner"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "owner")
    results = found.where(F.col("owner.row") != F.col("query")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return results.join(names, "query").select("query_id", "rank", "owner.vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every row whose vec_id is divisible by 50, among all other rows."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
