"""Quality rules with perplexity bands for each language.

The language model is a modified Kneser-Ney model of five bytes. Spark counts the n-grams of all
documents and works out their probabilities in joins, so the model grows with the corpus and stays
in partitions. As the texts to be judged are the corpus, each of their n-grams is in the model.

Most bytes of a text end n-grams that are frequent in the whole corpus. Those that make up at least
one in 2^22 of all n-grams (so 2^22 of them at most, 50 MB) go to every task as a sorted array of hashes. The
others are looked up in a join, where no key is frequent.

A document is kept if it passes the base rules and its perplexity is usual for its language, for each
byte and for each word: noise lies above the bands, text that repeats itself below. Signs behind or
between words are easy to foresee byte by byte, but add to the surprise of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm.rows import read_documents, staged, text_of, with_row

ORDER = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
WINDOW_WORDS = 5
#: A band reaches so many robust standard deviations below and above the median of the language.
#: Copies and boilerplate make ordinary texts predictable, so there is more room below.
BELOW, ABOVE = 6.0, 4.0
#: An n-gram is frequent if it makes up at least one in so many of all n-grams.
FREQUENT = 1 << 22
#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000
#: Distinct n-grams that a counting task holds before it hands them on.
HELD_NGRAMS = 2_000_000


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text each."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def ngrams(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """How many n-grams each text has, and the n-grams themselves as numbers, one text behind the
    other, in pieces of at most SLICE_BYTES."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    inside, ends = np.ones(len(data), bool), np.cumsum(sizes)
    for k in range(1, ORDER):  # n-grams that run on into the next text
        inside[(ends - k)[sizes >= k]] = False

    def pieces() -> Iterator[np.ndarray]:
        for start in range(0, len(data) - ORDER + 1, SLICE_BYTES):
            part = data[start : start + SLICE_BYTES + ORDER - 1]
            keys = np.zeros(len(part) - ORDER + 1, np.int64)
            for k in range(ORDER):
                keys = keys << 8 | part[k : k + len(keys)]
            yield keys[inside[start : start + len(keys)]]

    return np.maximum(sizes - ORDER + 1, 0), pieces()


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(key long, n long): how often each n-gram stands in all texts."""
    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                for keys in ngrams(part["text"])[1]:
                    held.append(np.unique(keys, return_counts=True))
                    size += len(held[-1][0])
                    if size > HELD_NGRAMS:
                        yield summed(held)
                        held, size = [], 0
        if held:
            yield summed(held)

    return texts.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def discounts(seen: list[int]) -> list[float]:
    """What n-grams seen once, twice and more often give away, from how many were seen 1, 2, 3 and 4 times."""
    seen = [max(n, 1) for n in seen]
    rest = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(k - (k + 1) * rest * seen[k] / seen[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(key, n, log): the log probability of the last byte of each counted n-gram behind the others.

    The highest order uses the counts; an order below counts the bytes seen before an n-gram. No
    context or ending has more than 256 n-grams, so no join or window meets a large group."""
    levels = [counts.select(F.lit(ORDER).alias("length"), "key", "n")]
    for length in range(ORDER - 1, 0, -1):
        ending = (F.col("key") % F.lit(256**length)).alias("key")
        levels.append(levels[-1].groupBy(ending).agg(F.count("*").alias("n")).select(F.lit(length).alias("length"), "key", "n"))
    table = staged(reduce(DataFrame.unionAll, levels), "ngram-levels")
    times = table.groupBy("length").agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).collect()
    discount = {length: discounts(seen) for length, *seen in times}
    context = Window.partitionBy(F.shiftright("key", 8))
    known = None
    for length in range(1, ORDER + 1):
        steps = F.array(*map(F.lit, discount.get(length, [0.1, 0.1, 0.1])))
        taken = F.get(steps, F.least("n", F.lit(3)).cast("int") - 1)
        level = table.where(F.col("length") == length).withColumn("taken", taken).select(
            "key", "n", (F.col("key") % F.lit(256 ** (length - 1))).alias("ending"),
            ((F.col("n") - F.col("taken")) / F.sum("n").over(context)).alias("own"),
            (F.sum("taken").over(context) / F.sum("n").over(context)).alias("left"),
        )
        level = level.withColumn("lower", F.lit(1 / 256)) if known is None else level.join(known, "ending")
        level = level.withColumn("p", F.col("own") + F.col("left") * F.col("lower"))
        known = level.select(F.col("key").alias("ending"), F.col("p").alias("lower"))
    return level.select("key", "n", F.log("p").cast("float").alias("log"))


class HashArrays:
    """Values of n-grams behind a sorted array of hashes, with the first place of each range of hashes."""

    BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = self.hashed(keys)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], np.nan).astype(np.float32)
        in_range = np.bincount((hashes >> np.uint64(64 - self.BITS)).astype(np.int64), minlength=1 << self.BITS)
        self.first = (np.cumsum(in_range) - in_range).astype(np.int32)

    @staticmethod
    def hashed(keys: np.ndarray) -> np.ndarray:
        """Product with an odd number: two keys never have the same hash."""
        return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where there is none."""
        hashes = self.hashed(keys)
        place = self.first[(hashes >> np.uint64(64 - self.BITS)).astype(np.int64)]
        at = self.hashes[place]
        found = np.where(at == hashes, self.values[place], np.float32(np.nan))
        open_ = np.flatnonzero(at < hashes)
        while len(open_):
            place[open_] += 1
            at = self.hashes[place[open_]]
            same = at == hashes[open_]
            found[open_[same]] = self.values[place[open_[same]]]
            open_ = open_[at < hashes[open_]]
        return found


def repeated(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, the place of the first one with the same group and value."""
    order = np.lexsort((values, groups))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(groups[order]) != 0) | (np.diff(values[order]) != 0)
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return first


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text, and n_lettered: words
    that are more than ASCII signs."""
    n = len(texts)
    split = pc.ascii_split_whitespace(texts)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    lettered = pc.match_substring_regex(coded.dictionary, r"[^\x00-/:-@\[-`{-\x7F]").to_numpy(zero_copy_only=False)[codes]
    chars = pc.utf8_length(words).to_numpy()
    # Windows get a number by pairing the number of a window that is shorter by one with the next word.
    windows, inside = codes, np.ones(len(codes), bool)
    for k in range(1, min(WINDOW_WORDS, len(codes))):
        pairs = windows[:-1] * (codes.max() + 1) + codes[k:]
        windows = np.unique(pairs, return_inverse=True)[1]
    if len(codes) < WINDOW_WORDS:
        in_repeat = np.zeros(len(codes), bool)
    else:
        inside = text[: len(windows)] == text[WINDOW_WORDS - 1 :]
        places = np.flatnonzero(inside)
        first = repeated(text[places], windows[places])
        often = np.bincount(first, minlength=len(places))[first] > 1
        marks = np.zeros(len(codes) + 1, np.int64)
        np.add.at(marks, places[often], 1)
        np.add.at(marks, places[often] + WINDOW_WORDS, -1)
        in_repeat = np.cumsum(marks)[:-1] > 0
    split = pc.split_pattern(texts, "\n")
    lines, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    real = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    lines, owner = lines.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    first = repeated(owner, lines.dictionary_encode().indices.to_numpy())
    return {
        "n_words": np.bincount(text, minlength=n), "word_chars": np.bincount(text, chars, n).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy().astype(np.int64),
        "n_dup_lines": np.bincount(owner[first != np.arange(len(first))], minlength=n),
        "n_repeat_words": np.bincount(text[in_repeat], minlength=n), "n_lettered": np.bincount(text[lettered], minlength=n),
    }


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(rows: DataFrame, frequent: HashArrays) -> DataFrame:
    """(row, doc_id, lang, the base counts, n_ngrams, surprise, rare) of documents with a row number.

    ``surprise`` is the sum of the negative log probabilities of a text's frequent n-grams. The other
    n-grams follow in rows of their own, which have only ``row`` and ``rare``."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)
    numbers = [*MEASURES, "n_lettered", "n_ngrams"]
    schema = "row long, doc_id long, lang string, " + ", ".join(f"{c} long" for c in numbers) + ", surprise double, rare array<long>"
    types = [pa.int64(), pa.int64(), pa.string(), *(pa.int64() for _ in numbers), pa.float64(), pa.list_(pa.int64())]
    names = ["row", "doc_id", "lang", *numbers, "surprise", "rare"]

    def batch_of(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, t)) for c, t in zip(names, types)], names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, pieces = ngrams(part["text"])
                bounds, done, surprise = np.concatenate([[0], np.cumsum(sizes)]), 0, np.zeros(len(sizes))
                for keys in pieces:
                    logs = shared.value.get(keys)
                    rare = np.flatnonzero(np.isnan(logs))
                    logs[rare] = 0
                    sums = np.concatenate([[0.0], np.cumsum(logs, dtype=np.float64)])
                    surprise -= np.diff(sums[np.clip(bounds - done, 0, len(keys))])
                    if len(rare):
                        text, n = np.unique(np.searchsorted(bounds, rare + done, "right") - 1, return_counts=True)
                        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(keys[rare]))
                        yield batch_of(len(text), row=part["row"].take(pa.array(text)), rare=lists)
                    done += len(keys)
                counts = {c: pa.array(n, pa.int64()) for c, n in base_counts(part["text"]).items()}
                yield batch_of(
                    len(sizes), row=part["row"], doc_id=part["doc_id"], lang=part["lang"], **counts,
                    n_ngrams=pa.array(sizes), surprise=pa.array(surprise),
                )

    texts = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.lang").cast("string").alias("lang"), text_of().alias("text"))
    return texts.mapInArrow(measure, schema)


def with_perplexity(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, the base counts, n_lettered, n_ngrams, per_byte, per_word): the log perplexity of
    each text for a byte and for a lettered word, by a model of all texts. A text too short for an
    n-gram has none."""
    grams = staged(kneser_ney(staged(count_ngrams(docs.select(text_of("text").alias("text"))), "ngrams")), "ngram-model")
    total = grams.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") >= total / FREQUENT
    top = grams.where(often).select("key", "log").toArrow()
    found = staged(measured(with_row(docs), HashArrays(top["key"].to_numpy(), top["log"].to_numpy())), "measures")
    rare = found.where("rare is not null").select("row", F.explode("rare").alias("key"))
    rest = rare.join(grams.where(~often), "key").groupBy("row").agg(F.sum("log").alias("rest"))
    surprise = F.when(F.col("n_ngrams") > 0, F.col("surprise") - F.coalesce("rest", F.lit(0.0)))
    return found.where("rare is null").join(rest, "row", "left").select(
        "doc_id", "lang", *MEASURES, "n_lettered", "n_ngrams",
        F.try_divide(surprise, F.col("n_ngrams")).alias("per_byte"),
        (surprise / F.greatest("n_lettered", F.lit(1))).alias("per_word"),
    )


def limits(measure: str, parts: str, below: float, above: float) -> tuple[Column, Column]:
    """Lower and upper limit of a measure, from the quartiles of the language. The average over few
    ``parts`` varies by chance; a single one varies by about half of the median."""
    low, middle, high = (F.get(f"{measure}_quartiles", F.lit(k)) for k in range(3))
    spread = F.greatest((high - low) / 1.35, 0.005 * middle)
    deviation = F.sqrt(spread**2 + (middle / 2) ** 2 / F.greatest(parts, F.lit(1)))
    return middle - below * deviation, middle + above * deviation


def judge(docs: DataFrame, below: float = BELOW, above: float = ABOVE) -> DataFrame:
    """One row for each document: doc_id, the base counts, base_failed, kept, lang, the log perplexity
    for a byte and for a word, and the limits of both.

    The spread of a language is taken from its quartiles, over documents that pass the base rules.
    Short texts vary more by chance, so their bands are wider. A null language is a language of its
    own; where a language has no passing document, no perplexity is rejected. Null texts are empty
    and fail the base rules. Other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    found = staged(with_perplexity(docs.select("doc_id", "lang", "text")).withColumn("base_failed", failed), "perplexities")
    usual = found.where("not base_failed").groupBy(F.col("lang").alias("name")).agg(
        *(F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(f"{c}_quartiles") for c in ("per_byte", "per_word"))
    )
    judged = found.join(usual, F.col("lang").eqNullSafe(F.col("name")), "left")
    bands = {c: limits(c, parts, below, above) for c, parts in (("per_byte", "n_ngrams"), ("per_word", "n_lettered"))}
    inside = reduce(Column.__and__, (F.coalesce(F.col(c).between(*band), F.lit(True)) for c, band in bands.items()))
    return judged.select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & inside).alias("kept"), "lang", *bands,
        *(limit.alias(f"{c}_{side}") for c, band in bands.items() for side, limit in zip(("lower", "upper"), band)),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts, perplexity and verdict of every document."""
    return judge(read_documents(spark, tables_dir))
