"""Files of token ids in which every document can be read by itself.

A file set is a Parquet folder of blocks in ascending order of doc_id. A block holds the documents'
ids (little-endian unsigned 32-bit integers), each compressed on its own by zstandard with a
dictionary that all documents share, one behind the other; the documents' ids and offsets, by which
one short document is found and read without the rest; and the hash of the dictionary, which a
reader checks before it decompresses. The dictionary lies in a folder beside the blocks. Spark
writes and reads the files, so any store that it knows can hold them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm.packing import ENCODED, encode_documents, encoded_batches, texts_to_encode
from marketpanel.llm.rows import hash_sample, read_documents, staged, with_row
from marketpanel.llm.tokens import tokenizer_path
from marketpanel.session import scratch_path

END_OF_DOCUMENT = 2
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on a slice of the ids of about so many documents. Documents and the places
#: of their slices are chosen by a hash of the row.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 4_000, 4_096
#: A block is closed once it has so many compressed bytes.
BLOCK_BYTES = 4_000_000

BLOCKS = (
    "range int, block int, first_id long, last_id long, dictionary_sha256 string, n_tokens long, "
    "doc_ids array<long>, offsets array<long>, tokens array<long>, payload binary"
)


def train_dictionary(encoded: DataFrame) -> bytes:
    """A zstandard dictionary for id arrays; empty if there is too little to train on."""
    places = F.greatest(F.col("n_tokens") - SAMPLE_BYTES // 4, F.lit(0)) + 1
    start = (4 * F.pmod(F.xxhash64("row"), places) + 1).cast("int")
    samples = sorted(bytes(ids) for (ids,) in encoded.select(F.substring("ids", start, F.lit(SAMPLE_BYTES))).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def compressed_documents(rows: DataFrame, tokenizer: str, end_id: int, dictionary: bytes) -> DataFrame:
    """(row, source, doc_id, n_tokens, ids): as :func:`encode_documents`, with each document's ids
    compressed on their own."""
    shared = rows.sparkSession.sparkContext.broadcast(dictionary)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value)).compress
        for batch in encoded_batches(batches, tokenizer, end_id):
            frames = pa.array([compress(ids.as_buffer()) for ids in batch["ids"]], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", frames)

    return texts_to_encode(rows).mapInArrow(compressed, ENCODED)


def write_blocks(documents: DataFrame, dictionary: bytes, path: str) -> None:
    """Writes (row, doc_id, n_tokens, ids), the ids compressed with ``dictionary``, to a new folder."""
    spark = documents.sparkSession
    sha256 = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(sha256, dictionary)], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, offsets, tokens, frames, block, range_ = [], [0], [], [], 0, 0

        def closed() -> pa.RecordBatch:
            named = [i for i in doc_ids if i is not None]
            row = {
                "range": range_, "block": block, "first_id": min(named, default=None), "last_id": max(named, default=None), "dictionary_sha256": sha256, "n_tokens": sum(tokens),
                "doc_ids": doc_ids, "offsets": offsets, "tokens": tokens, "payload": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                for range_, doc_id, n, frame in zip(*(part[c].to_pylist() for c in ("range", "doc_id", "n_tokens", "ids"))):
                    frames.append(frame)
                    doc_ids.append(doc_id)
                    tokens.append(n)
                    offsets.append(offsets[-1] + len(frames[-1]))
                    if offsets[-1] >= BLOCK_BYTES:
                        yield closed()
                        doc_ids, offsets, tokens, frames, block = [], [0], [], [], block + 1
        if frames:
            yield closed()

    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("range", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary_sha256", pa.string()), ("n_tokens", pa.int64()),
        ("doc_ids", longs), ("offsets", longs), ("tokens", longs), ("payload", pa.binary()),
    ])
    ordered = documents.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    ordered.select(F.spark_partition_id().alias("range"), "doc_id", "n_tokens", "ids").mapInArrow(blocks, BLOCKS).write.option(
        "compression", "none"
    ).parquet(f"{path}/blocks")


def stored_dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    """The dictionary of a file set and its hash, which must agree."""
    sha256, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != sha256:
        raise ValueError(f"the dictionary of {path} is damaged")
    return sha256, bytes(dictionary)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents with ``doc_id``; only their own bytes are decompressed."""
    sha256, dictionary = stored_dictionary(spark, path)
    at = F.explode(F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.get("doc_ids", i) == doc_id))
    # The first and last id let Parquet skip the other blocks.
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    found = blocks.select("*", at.alias("i"))
    frames = found.select(
        "dictionary_sha256",
        F.expr("substring(payload, cast(offsets[i] + 1 as int), cast(offsets[i + 1] - offsets[i] as int))"),
    ).collect()
    if any(used != sha256 for used, _ in frames):
        raise ValueError(f"blocks of {path} were written with another dictionary")
    decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
    return [np.frombuffer(decompress(bytes(frame)), "<u4") for _, frame in frames]


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents of a file set; start counts the ids of all
    documents before."""
    sha256, dictionary = stored_dictionary(spark, path)
    shared = spark.sparkContext.broadcast(dictionary)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value)).decompress
        for batch in batches:
            for row in range(len(batch)):
                block = batch.slice(row, 1).to_pylist()[0]
                if block["dictionary_sha256"] != sha256:
                    raise ValueError(f"blocks of {path} were written with another dictionary")
                starts = block["start"] + np.cumsum([0, *block["tokens"][:-1]])
                payload, offsets = memoryview(block["payload"]), block["offsets"]
                for at in range(0, len(starts), 256):
                    own = range(at, min(at + 256, len(starts)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([block["doc_ids"][i] for i in own], pa.int64()), pa.array(starts[own.start : own.stop], pa.int64()),
                        pa.array([block["tokens"][i] for i in own], pa.int64()),
                        pa.array([decompress(payload[offsets[i] : offsets[i + 1]]) for i in own], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    order = Window.partitionBy(F.lit(0)).orderBy("range", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each block of four megabytes.
    starts = blocks.select("range", "block", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"))
    return blocks.join(starts, ["range", "block"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def encode_to_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encodes the text of every document and writes the ids to a new folder.

    An empty or null text is its end id alone. Null doc_ids come first; documents of one id keep the
    order of their rows. Other columns are ignored.
    """
    rows = with_row(docs.select("doc_id", F.lit(None).cast("string").alias("source"), "text"))
    dictionary = train_dictionary(encode_documents(hash_sample(rows, "row", SAMPLE_DOCUMENTS), tokenizer, end_id))
    write_blocks(staged(compressed_documents(rows, tokenizer, end_id, dictionary), "compressed-ids"), dictionary, path)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents and returns place, length and checksum as read back."""
    path = scratch_path(spark, "token-ids")
    encode_to_files(read_documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"), path)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch["ids"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], crc], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_id_files(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
