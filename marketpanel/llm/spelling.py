"""Groups spelling variants: words of a corpus that one typing error turns into a more common word.

Candidates come from an index of variable-length grams. Grams of two letters are kept for every word;
a gram of three letters is in the dictionary only if many words have it, where two letters would tell
too little. A word is cut into the longest grams that the dictionary has.

An error at one place can only change the grams near it. How many grams that affects, and which ones
survive, is known for each word and place. Two words one error apart have all survivors in common, so
instead of merging the word list of each gram, the lists of all survivors are merged at once: words
meet where their survivors on both sides of a place are equal. Pairs that meet are compared at once by
a checksum of their other letters, and those that agree letter by letter.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.rows import staged

#: Letters are A-Z, a-z and the Latin-1 letters with their two signs.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words have at least so many letters, which leaves survivors beside every place.
LEAST_LETTERS, LEAST_COUNT = 7, 2
SHORT, LONG = 2, 3
#: A long gram is in the dictionary if one word in so many has it.
WORDS_PER_GRAM = 1_000
#: A form is at least so many times as common as its variant.
TIMES_AS_COMMON = 10


def word_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` staged for joins that are sorted and merged. The files of a word list are so much smaller than
    its rows in memory that Spark would otherwise take it for small and collect it for a broadcast."""
    return staged(df, name).hint("merge")


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters of every text, with A-Z in lower case. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def gram_dictionary(words: DataFrame) -> frozenset[str]:
    """The long grams that many words have. There are at most 90^3, as there are 90 letters."""
    starts = F.sequence(F.lit(1), F.length("word") - LONG + 1)
    grams = F.array_distinct(F.transform(starts, lambda i: F.substring("word", i, F.lit(LONG))))
    found = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return frozenset(r.gram for r in found.where(F.col("count") >= words.count() / WORDS_PER_GRAM).collect())


def grams_of(word: str, dictionary: frozenset[str]) -> list[tuple[int, int]]:
    """(start, end) of the longest gram at each place, without those that lie inside another."""
    found, reach = [], 0
    for start in range(len(word) - SHORT + 1):
        end = start + (LONG if word[start : start + LONG] in dictionary else SHORT)
        if end > reach:
            found.append((start, end))
            reach = end
    return found


def checksums(parts: list[bytes]) -> list[int]:
    """Checksums of the first 0, 1, 2 … parts."""
    return list(accumulate(parts, lambda crc, part: zlib.crc32(part, crc), initial=0))


def survivors(word: str, dictionary: frozenset[str]) -> Iterator[tuple[int, int, bool]]:
    """(checksum of the surviving grams and their places, checksum of the other letters, whether a
    letter is missing) for an error at each letter, and for a letter missing at each place between."""
    grams = grams_of(word, dictionary)
    texts, letters = [word[start:end].encode() + b" " for start, end in grams], [c.encode() for c in word]
    left, right = checksums(texts), checksums(texts[::-1])[::-1]
    head, tail = checksums(letters), checksums(letters[::-1])[::-1]
    starts, ends, n = [s for s, _ in grams], [e for _, e in grams], len(word)
    for place in range(n + 1):
        before = left[bisect_right(starts, place - LONG)] ^ place
        for behind in (place, place + 1) if place < n else (place,):
            after = right[bisect_left(ends, behind + LONG)] ^ (n - behind)
            yield (before - (1 << 31)) << 32 | after, head[place] << 16 ^ tail[behind], behind == place


def near_words(words: DataFrame) -> DataFrame:
    """(a, b): ids of all pairs of ``words`` (id, word) that one inserted, deleted or replaced letter
    tells apart, each pair in both directions. Words have at least LEAST_LETTERS letters."""
    shared = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    @F.pandas_udf("array<struct<grams: long, others: long, missing: boolean>>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda word: list(survivors(word, shared.value)))

    index = words.select("id", F.explode(places("word")).alias("place")).select("id", "place.*")
    # No condition concerns one side alone, so Spark shuffles the index once for both sides.
    pairs = index.alias("x").join(index.alias("y"), F.expr("""
        x.grams = y.grams AND x.others ^ y.others = 0
        AND (x.missing < y.missing OR (x.missing = y.missing AND x.missing < (x.id < y.id)))
    """)).select(F.col("x.id").alias("id"), F.col("y.id").alias("other")).distinct()
    texts = words.select(F.col("id").alias("other"), F.col("word").alias("other_word"))
    near = word_table(pairs.join(words, "id").join(texts, "other").where(F.levenshtein("word", "other_word", 1) == 1).select("id", "other"), "near-words")
    return near.select(F.col("id").alias("a"), F.col("other").alias("b")).union(near.select("other", "id"))


def with_roots(links: DataFrame, most: int) -> DataFrame:
    """Adds ``root`` to ``links`` (word, form): the last form that is reached by going from form to form.

    A form is ten times as common as the word before, so ``most``, the largest count, limits the way.
    Each round doubles the steps taken."""
    found = links.withColumn("root", F.col("form"))
    for _ in range(len(str(most)).bit_length()):
        found = word_table(found, "roots")
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = found.join(onward, "root", "left").select("word", "form", F.coalesce("further", "root").alias("root"))
    return found


def spelling_variants(found: DataFrame) -> DataFrame:
    """Common form and root of every word, from one row (word) for each time that a word occurs:
    word, form, root, n, n_near and form_n.

    Words of fewer than LEAST_LETTERS letters or LEAST_COUNT occurrences are left out, as are nulls.
    The form is the near word with the largest count n (the first in code-point order, if several
    have it), if it is ten times as common; else it is null and the word is its own root. Other
    columns are ignored; without words there are no rows.
    """
    counts = found.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    words = word_table(counts.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    partner = words.select(F.col("id").alias("b"), F.struct((-F.col("n")).alias("n"), "word").alias("partner"))
    best = near_words(words.select("id", "word")).join(partner, "b").groupBy(F.col("a").alias("id")).agg(
        F.count("*").alias("n_near"), F.min("partner").alias("best")
    )
    common = -F.col("best.n") >= TIMES_AS_COMMON * F.col("n")
    judged = word_table(words.join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    ), "forms")
    most = judged.agg(F.max("n")).first()[0] or 0
    roots = with_roots(judged.where("form is not null").select("word", "form"), most).select("word", "root")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
