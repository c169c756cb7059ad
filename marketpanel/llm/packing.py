"""Packing documents into training sequences that each keep the mixture of their sources.

All documents of a source, one behind the other, are one stream of tokens. Each partition gets an equal
slice of every stream, so all partitions have the mixture of the whole corpus; a document that reaches
over the end of a slice goes on in the next partition. Inside a partition, the slices are cut into
short turns, and a turn is due when its source has come as far as all tokens together. Turns in that
order fill the sequences, so each sequence has the mixture to within a few turns. Inside a sequence,
the turns of a source stand together, which leaves its text in long pieces.

Every token is placed once. The last tokens of a partition fill sequences whose lengths are powers
of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm.rows import read_documents, staged, text_of, with_row
from marketpanel.llm.tokens import Encoder, tokenizer_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: A partition has about so many tokens; they are packed by one task.
PARTITION_TOKENS = 4_000_000
#: A turn is this part of a sequence.
TURNS = 128

ENCODED = "row long, source string, doc_id long, n_tokens long, ids binary"
PIECES = "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """(row, source, doc_id, n_tokens, ids) of batches with row, source, doc_id and text."""
    encoder, end = Encoder(tokenizer), end_id.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            ids = [encoder.encode(text) + end for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["source"], part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["row", "source", "doc_id", "n_tokens", "ids"],
            )


def texts_to_encode(rows: DataFrame) -> DataFrame:
    return rows.select("row", F.col("doc.source").cast("string").alias("source"), F.col("doc.doc_id").cast("long").alias("doc_id"), text_of().alias("text"))


def task_of(row: str) -> Column:
    """The task that numbered a row: the upper bits of the number."""
    return F.shiftright(row, 33)


def encode_documents(rows: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(row, source, doc_id, n_tokens, ids binary): each text's ids and the end id, as little-endian
    unsigned 32-bit integers."""
    return texts_to_encode(rows).mapInArrow(lambda batches: encoded_batches(batches, tokenizer, end_id), ENCODED)


def with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encoded batches of one task with ``before``: the tokens of the same source earlier in the task."""
    seen: dict[str | None, int] = {}
    for batch in batches:
        before = []
        for source, n in zip(batch["source"].to_pylist(), batch["n_tokens"].to_pylist()):
            before.append(seen.get(source, 0))
            seen[source] = before[-1] + n
        yield batch.append_column("before", pa.array(before, pa.int64()))


def sequence_lengths(n_tokens: int, most: int) -> Iterator[int]:
    """Lengths of the sequences that hold ``n_tokens`` without padding."""
    while n_tokens:
        length = min(most, 1 << (n_tokens.bit_length() - 1))
        yield length
        n_tokens -= length


def portions(tokens: np.ndarray, lengths: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, source, tokens) of what each source supplies to each sequence, in the order of places.

    ``tokens`` has the number of tokens of each source, ``lengths`` those of each sequence."""
    n_turns = -(-tokens // turn)
    source = np.repeat(np.arange(len(tokens)), n_turns)
    start = turn * (np.arange(len(source)) - np.repeat(np.cumsum(n_turns) - n_turns, n_turns))
    length = np.minimum(turn, tokens[source] - start)
    due = np.argsort((start + length / 2) / tokens[source], kind="stable")
    turn_ends, sequence_ends = np.cumsum(length[due]), np.cumsum(lengths)
    cuts = np.union1d(turn_ends, sequence_ends)
    source = source[due][np.searchsorted(turn_ends, cuts)]
    sequence = np.searchsorted(sequence_ends, cuts)
    # Each sequence begins with another source, so that none always stands first.
    places, place = np.unique(sequence * len(tokens) + (source + sequence) % len(tokens), return_inverse=True)
    sequence = places // len(tokens)
    return sequence, (places - sequence) % len(tokens), np.bincount(place, np.diff(cuts, prepend=0)).astype(np.int64)


def pack(docs: pa.Table, most: int) -> pa.Table:
    """Packs the parts of documents in one partition into sequences that are numbered from 0.

    ``ids`` are the n_tokens ids of a document of doc_tokens ids from its id ``first`` on."""
    names = docs["source"].combine_chunks().dictionary_encode(null_encoding="encode")
    source, n_tokens = names.indices.to_numpy(), docs["n_tokens"].to_numpy()
    lengths = np.fromiter(sequence_lengths(int(n_tokens.sum()), most), np.int64)
    sequence, supplier, supplied = portions(np.bincount(source, n_tokens).astype(np.int64), lengths, max(1, most // TURNS))
    # The streams of all sources, one behind the other, are cut where a document or a portion ends.
    stream = np.lexsort((docs["first"].to_numpy(), docs["row"].to_numpy(), source))
    taken = np.lexsort((sequence, supplier))
    doc_ends, portion_ends = np.cumsum(n_tokens[stream]), np.cumsum(supplied[taken])
    cuts = np.union1d(doc_ends, portion_ends)
    at, portion = np.searchsorted(doc_ends, cuts), taken[np.searchsorted(portion_ends, cuts)]
    length = np.diff(cuts, prepend=0)
    doc, start = stream[at], cuts - length - (doc_ends - n_tokens[stream])[at]
    placed = np.argsort(portion, kind="stable")
    doc, start, length, sequence = doc[placed], start[placed], length[placed], sequence[portion[placed]]
    offset = np.cumsum(length) - length - (np.cumsum(lengths) - lengths)[sequence]
    ids = [memoryview(i.as_buffer()) for i in docs["ids"]]
    sums = [zlib.crc32(ids[d][4 * a : 4 * (a + n)]) for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
    own = docs.select(["doc_id", "source", "first", "doc_tokens"]).take(doc)
    return pa.table({
        "doc_id": own["doc_id"], "source": own["source"], "start": pc.add(own["first"], pa.array(start)), "length": length, "ids_crc32": pa.array(sums, pa.int64()),
        "doc_tokens": own["doc_tokens"], "sequence_id": sequence, "offset": offset,
    })


def streams(encoded: DataFrame) -> DataFrame:
    """(of, at, chunk_start, stream_tokens): for each source and each task that encoded some of its
    documents, where they start in the source's stream, and the length of the whole stream."""
    totals = encoded.groupBy("source", task_of("row").alias("at")).agg(F.sum("n_tokens").alias("n"))
    of_source = Window.partitionBy("source")
    up_to = of_source.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        F.col("source").alias("of"), "at", (F.sum("n").over(up_to) - F.col("n")).alias("chunk_start"),
        F.sum("n").over(of_source).alias("stream_tokens"),
    )


def equal_slices(encoded: DataFrame, n_parts: int) -> DataFrame:
    """(part, row, source, doc_id, doc_tokens, first, n_tokens, ids): the documents, cut where one of the
    ``n_parts`` equal slices of their source's stream ends.

    The table of streams has a row for each source and task. It is written first, so that Spark knows its
    size when it decides whether every task gets a copy."""
    own = F.col("source").eqNullSafe(F.col("of")) & (task_of("row") == F.col("at"))
    placed = encoded.withColumnRenamed("n_tokens", "doc_tokens").join(staged(streams(encoded), "pack-streams"), own)
    placed = placed.withColumn("place", F.col("chunk_start") + F.col("before"))
    placed = placed.withColumn("size", F.expr(f"(stream_tokens + {n_parts - 1}) div {n_parts}"))
    cut = placed.withColumn("slice", F.explode(F.expr("sequence(place div size, (place + doc_tokens - 1) div size)")))
    first = F.greatest(F.lit(0), F.col("slice") * F.col("size") - F.col("place"))
    end = F.least("doc_tokens", (F.col("slice") + 1) * F.col("size") - F.col("place"))
    # Short streams fill only some slices; each source starts at another partition.
    turned = F.col("slice") + F.pmod(F.xxhash64("source"), F.lit(n_parts))
    return cut.withColumn("first", first).withColumn("n_tokens", end - F.col("first")).select(
        F.pmod(turned, F.lit(n_parts)).alias("part"), "row", "source", "doc_id", "doc_tokens", "first", "n_tokens",
        F.substring("ids", (4 * F.col("first") + 1).cast("int"), (4 * F.col("n_tokens")).cast("int")).alias("ids"),
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
    partition_tokens: int = PARTITION_TOKENS,
) -> DataFrame:
    """One row for each piece of a document in a sequence: doc_id, source, start, length, ids_crc32,
    doc_tokens, sequence_id and offset.

    ``sequence_tokens`` is a power of two. An empty or null text is its end id alone; null ids and
    null sources stay null, and repeated rows are packed once each. Other columns are ignored.
    """
    texts = texts_to_encode(with_row(docs.select("doc_id", "source", "text")))
    encoded = texts.mapInArrow(lambda batches: with_places(encoded_batches(batches, tokenizer, end_id)), f"{ENCODED}, before long")
    encoded = staged(encoded, "pack-ids")
    n_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    n_parts = -(-n_tokens // partition_tokens) or 1
    dealt = equal_slices(encoded, n_parts)
    totals = dealt.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    n_sequences = F.floor(F.col("n") / sequence_tokens) + F.bit_count(F.col("n") % sequence_tokens)
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = totals.select(F.col("part").alias("planned"), F.coalesce(F.sum(n_sequences).over(before), F.lit(0)).alias("first_sequence"))

    def pack_part(documents: pa.Table, plans: pa.Table) -> pa.Table:
        pieces = pack(documents, sequence_tokens)
        numbers = pc.add(pieces["sequence_id"], plans["first_sequence"][0])
        return pieces.set_column(pieces.column_names.index("sequence_id"), "sequence_id", numbers)

    # As many tasks as partitions: Spark cannot split a task of several groups later.
    documents, plans = dealt.repartition(n_parts, "part"), plan.repartition(n_parts, "planned")
    return documents.groupBy("part").cogroup(plans.groupBy("planned")).applyInArrow(pack_part, PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1024 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
