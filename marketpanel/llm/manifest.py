"""A Merkle manifest of a corpus: one hash for all documents, and a proof for each of them.

Each source is a tree whose leaves are its documents in ascending doc_id, and the trees' tops are the
leaves of one more tree. Three neighbours make one node. Who holds the root can check any document
from its proof, the siblings on the way up, without the rest of the corpus.

A leaf's place comes from bitmaps instead of a sort. The doc_ids of a source are bits of 64-bit words;
only words with a bit are stored, each with the number of documents before it. A document's place is
that number and the bits below its own. Places give every node its parent and its slot there, so a
chunk of 3^6 leaves is reduced by six levels at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.llm.rows import numbered, staged

ARITY, LEVELS = 3, 6
CHUNK = ARITY**LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a document's fields, each written with its length in bytes, or as - if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def with_before(rows: DataFrame, order: list[str], amounts: dict[str, str]) -> DataFrame:
    """Adds to each row the sums of some columns over all rows before it in ``order``.

    ``amounts`` names the column to add up for each new column. Rows are range-partitioned, and one
    row for each range tells what the ranges before it hold."""
    ranged = staged(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(*(F.sum(a).alias(f"{new}_total") for new, a in amounts.items()))
    starts = totals.select("range", *(F.coalesce(F.sum(f"{new}_total").over(earlier), F.lit(0)).alias(f"{new}_start") for new in amounts))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {new: F.coalesce(F.sum(a).over(within), F.lit(0)) for new, a in amounts.items()}
    placed = ranged.withColumns(sums).join(F.broadcast(starts), "range")
    return placed.withColumns({new: F.col(new) + F.col(f"{new}_start") for new in amounts}).drop("range", *(f"{new}_start" for new in amounts))


def with_places(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the number of leaves of the same source that come before, to ``leaves`` (row,
    source, doc_id, leaf and others).

    Bits cannot tell rows of one doc_id or of none apart. Where a word of the bitmap has such rows,
    its leaves are put in the order of doc_id, leaf and row."""
    bit = F.col("doc_id").bitwiseAND(F.lit(63)).cast("int")
    keyed = leaves.withColumn("word", F.shiftright("doc_id", 6)).withColumn("bit", bit)
    set_bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")))
    words = keyed.groupBy("source", "word").agg(set_bits.alias("bits"), F.count("*").alias("n"))
    repeats = F.when(F.coalesce(F.bit_count("bits"), F.lit(0)) < F.col("n"), F.col("n")).otherwise(0)
    counted = staged(with_before(
        words.withColumn("n_repeats", repeats), ["source", "word"], {"before": "n", "repeats_before": "n_repeats"}
    ), "bitmaps")
    first = staged(counted.groupBy(F.col("source").alias("of")).agg(F.min("before").alias("first")), "sources")
    directory = staged(counted.join(first, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of_source"), F.col("word").alias("of_word"), "bits", "n_repeats", "repeats_before",
        (F.col("before") - F.col("first")).alias("before"),
    ), "directory")
    same = F.col("source").eqNullSafe(F.col("of_source")) & F.col("word").eqNullSafe(F.col("of_word"))
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    regular = keyed.join(directory.where("n_repeats = 0"), same).withColumn(
        "place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))
    )
    repeated = keyed.join(directory.where("n_repeats > 0"), same).withColumn("one", F.lit(1))
    repeated = with_before(repeated, ["source", "word", "doc_id", "leaf", "row"], {"order": "one"}).withColumn(
        "place", F.col("before") + F.col("order") - F.col("repeats_before")
    )
    columns = [*leaves.columns, "place"]
    return regular.select(columns).unionByName(repeated.select(columns))


def levels_of(slots: list[str], n_levels: int) -> list[list[str]]:
    """The nodes of a chunk level by level, from its slots to what is left after ``n_levels``."""
    levels = [slots]
    for _ in range(n_levels):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return levels


def n_levels(n_nodes: int) -> int:
    """Levels by which a chunk of a tree with so many nodes is reduced: until one is left, or LEVELS."""
    level = 0
    while level < LEVELS and n_nodes > ARITY**level:
        level += 1
    return level


def chunked(nodes: DataFrame) -> DataFrame:
    """(tree, chunk, n_nodes, slots, items, digest) of ``nodes`` (tree, place, digest, item): digests
    and items of each chunk by slot, the number of nodes of the tree, and the chunk's top node."""
    slot = F.struct((F.col("place") % CHUNK).alias("slot"), "digest", "item")
    chunks = nodes.groupBy("tree", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(F.sort_array(F.collect_list(slot)).alias("slots"))
    chunks = staged(chunks.select("tree", "chunk", F.col("slots.digest").alias("slots"), F.col("slots.item").alias("items")), "chunks")
    sizes = staged(chunks.groupBy(F.col("tree").alias("of")).agg(F.sum(F.size("slots")).alias("n_nodes")), "tree-sizes")

    @F.arrow_udf("string")
    def top(slots: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([levels_of(s, n_levels(n))[-1][0] for s, n in zip(slots.to_pylist(), sizes.to_pylist())], pa.string())

    joined = chunks.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("digest", top("slots", "n_nodes"))


def siblings(levels: list[list[str]], slot: int) -> list[dict[str, str]]:
    """The siblings of a slot and of the nodes above it, joined before and after the node's own place."""
    way = []
    for nodes in levels[:-1]:
        start = slot - slot % ARITY
        way.append({"before": "".join(nodes[start:slot]), "after": "".join(nodes[slot + 1 : start + ARITY])})
        slot //= ARITY
    return way


def opened(chunks: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, top, proof, item) of every slot of ``chunks``, where ``above`` has tree, place, top
    and proof of the chunks' own nodes."""
    def slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = {c: batch[c][row] for c in batch.schema.names}
                nodes, upper, first = own["slots"].as_py(), own["proof"].as_py(), own["chunk"].as_py() * CHUNK
                levels = levels_of(nodes, n_levels(own["n_nodes"].as_py()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([own["tree"].as_py()] * len(nodes), pa.string()), pa.array(range(first, first + len(nodes)), pa.int64()),
                    pa.array([own["top"].as_py()] * len(nodes), pa.string()),
                    pa.array([siblings(levels, i) + upper for i in range(len(nodes))], proof), own["items"].values,
                ], ["tree", "place", "top", "proof", "item"])

    proof = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    upper = above.select(F.col("tree").alias("of"), "place", "top", "proof")
    both = chunks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("place")))
    schema = T.StructType.fromDDL(f"tree string, place long, top string, proof {PROOF}").add("item", chunks.schema["items"].dataType.elementType)
    return both.select("tree", "chunk", "n_nodes", "slots", "items", "top", "proof").mapInArrow(slots_of, schema)


def reduced_trees(nodes: DataFrame) -> list[DataFrame]:
    """The chunks of every pass over ``nodes`` (tree, place, digest, item); the last has one for each tree."""
    passes = [staged(chunked(nodes), "nodes")]
    while passes[-1].where("chunk > 0").head(1):
        tops = passes[-1].select("tree", F.col("chunk").alias("place"), "digest", F.lit(0).alias("item"))
        passes.append(staged(chunked(tops), "nodes"))
    return passes


def proven(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, place, top, proof, item) of all leaves, from ``tops`` (tree, top, proof)."""
    found = tops.withColumn("place", F.lit(0).cast("long"))
    for chunks in reversed(passes):
        found = opened(chunks, found)
    return found


def document_leaves(docs: DataFrame, *others: str) -> DataFrame:
    """(doc_id, source, leaf) of every document, with ``others`` of its columns."""
    return docs.select("doc_id", "source", leaf_digest([F.col(c) for c in FIELDS]).alias("leaf"), *others)


def manifest(leaves: DataFrame) -> DataFrame:
    """(doc, subroot, root, proof): ``leaves`` (doc_id, source, leaf and any others) as a struct, the top
    of the source's tree, the root of all, and the proof of each leaf.

    A proof lists, level by level up to the root, the siblings before and after the node. A source's
    leaves are ordered by doc_id; null ids come first, and leaves of one id are ordered by digest.
    A null source is a source of its own and comes first. An empty table gives no rows.
    """
    rows = numbered(leaves, "leaves")
    keys = [F.col("doc.source").cast("string").alias("source"), F.col("doc.doc_id").cast("long").alias("doc_id")]
    places = with_places(rows.select("row", *keys, "doc.leaf", "doc"))
    sources = reduced_trees(places.select(F.col("source").alias("tree"), "place", F.col("leaf").alias("digest"), F.col("doc").alias("item")))
    tops = with_before(sources[-1].select("tree", "digest", F.lit(1).alias("one")), ["tree"], {"place": "one"})
    whole = reduced_trees(tops.select(F.lit("all").alias("tree"), "place", "digest", F.struct("tree", "digest").alias("item")))
    above = proven(whole, whole[-1].select("tree", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof")))
    subroots = staged(above.select("item.tree", F.col("item.digest").alias("subroot"), F.col("top").alias("root"), "proof"), "subroots")
    root = (subroots.select("root").head() or [None])[0]
    return proven(sources, subroots.select("tree", F.col("subroot").alias("top"), "proof")).select(
        F.col("item").alias("doc"), F.col("top").alias("subroot"), F.lit(root).cast("string").alias("root"), "proof"
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
