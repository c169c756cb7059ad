"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source is laid out as a row of blocks with an equal number of words. Blocks are seats: they
go to the sources by highest quotients, weight / (2k - 1) for the k-th seat, and then in the same
way from a source to its shards. A shard takes all its blocks as many times as its quota allows,
and the rest of the quota as one run of blocks that starts at a seeded place.

Documents lie in a shard in a seeded random order, so a run of blocks is a random choice of
documents, of which only those at the ends of the run are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm.rows import WORD, numbered, read_documents, staged, text_of

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No source is taken more often than this.
MAX_REPEATS = 3
BLOCK_WORDS = 16
#: A shard has about so many words; it is ordered and cut by one task.
SHARD_WORDS = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to one row per source of (source, source_size).

    The targets share out the sum of all sizes by weight, but none is above ``MAX_REPEATS`` times
    its source; the excess goes to the others by weight. Filling sources in the order in which they
    reach their limit finds the level at which that holds.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limit = (F.col("source_size") * MAX_REPEATS).cast("double")
    ranked = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place)).withColumn("limit", limit)
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", left / open_weight)
    reached = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    target = F.least("limit", F.coalesce(reached["level"] * F.col("weight"), F.col("limit")))
    return levels.withColumn("target", target).drop("weight", "limit", "level")


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """Adds ``quota``: the seats of each party of a group by the method of highest quotients.

    ``seats`` is the number of seats of the party's group. With n parties, each is sure of the seats
    that its share of (seats - n/2) rounds to, and has no claim beyond its share of (seats + n/2);
    only the seats between those two bounds, about two for each party, have to be compared. Equal
    quotients are served in the order of ``party``. Parties without weight get no seat.
    """
    of_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    half = F.count("*").over(of_group) / 2
    share = F.when(F.sum(weight).over(of_group) > 0, F.col(weight) / F.sum(weight).over(of_group)).otherwise(0.0)
    bounded = parties.withColumn("share", share).withColumn("half", half)
    bounded = bounded.withColumn(
        "sure", F.greatest(F.floor(F.col("share") * (F.col(seats) - F.col("half")) + 0.5), F.lit(0))
    ).withColumn("most", F.greatest(F.ceil(F.col("share") * (F.col(seats) + F.col("half")) + 0.5), F.col("sure")))
    bounded = bounded.withColumn("open", F.col(seats) - F.sum("sure").over(of_group))
    claims = F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most"))).otherwise(F.array().cast("array<bigint>"))
    quotients = bounded.select("*", F.explode_outer(claims).alias("seat")).withColumn(
        "quotient", F.when(F.col("share") > 0, F.col("share") / (2 * F.col("seat") - 1))
    )
    turn = F.row_number().over(of_group.orderBy(F.desc_nulls_last("quotient"), F.asc_nulls_last(party), "seat"))
    won = F.when(F.col("quotient").isNotNull() & (turn <= F.col("open")), 1).otherwise(0)
    quotients = quotients.withColumn("won", won)
    return quotients.groupBy(*parties.columns).agg((F.max("sure") + F.sum("won")).alias("quota"))


def overlap(start: Column, end: Column, from_: Column, to: Column) -> Column:
    """Length of the common part of two ranges."""
    return F.greatest(F.least(end, to) - F.greatest(start, from_), F.lit(0))


def mixture(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """What the mix takes of each numbered row.

    Returns row, source, size, source_size, target, first_word (place of the row's first word in
    its shard), whole (times that all words are taken) and parts, an array of up to two ranges of
    words (from_word, to_word; relative to the row) that are taken once more.
    """
    size = F.regexp_count(text_of(), F.lit(WORD)).cast("long")
    sized = staged(rows.select("row", F.col("doc.source").alias("source"), size.alias("size"), F.xxhash64("doc.doc_id", F.lit(seed)).alias("draw")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = sources.withColumn("n_shards", F.ceil(F.col("source_size") / SHARD_WORDS))
    seats = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS).cast("long")
    sources = staged(
        apportion(sources.withColumn("seats", seats), [], "source", "target", "seats").drop("seats")
        .withColumnRenamed("quota", "source_quota"), "sources",
    )
    placed = sized.join(
        sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name").withColumn("shard", F.pmod(F.xxhash64("draw", F.lit(1)), F.greatest("n_shards", F.lit(1))))
    shards = placed.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards, ["source"], "shard", "shard_size", "source_quota").select(
        F.col("source").alias("name"), F.col("shard").alias("part"), "shard_size", "quota"
    )
    in_shard = Window.partitionBy("source", "shard").orderBy("draw", "row")
    start = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = placed.withColumn("first_word", start).join(
        quotas, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part"))
    )
    n_blocks = F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1))
    quota = F.least(F.col("quota"), n_blocks * MAX_REPEATS)
    laid = laid.withColumn("whole", F.floor(quota / n_blocks)).withColumn("extra", (quota % n_blocks) * BLOCK_WORDS)
    # The run of extra blocks wraps round the end of the shard, so it has two parts.
    from_ = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), n_blocks) * BLOCK_WORDS
    laid = laid.withColumn("from_", from_).withColumn("wrap", F.greatest(F.col("from_") + F.col("extra") - n_blocks * BLOCK_WORDS, F.lit(0)))

    def part(begin: Column, end: Column) -> Column:
        low = F.greatest(begin - F.col("first_word"), F.lit(0))
        return F.struct(low.alias("from_word"), (low + overlap(F.col("first_word"), F.col("first_word") + F.col("size"), begin, end)).alias("to_word"))

    parts = F.array(part(F.lit(0), F.col("wrap")), part(F.col("from_"), F.col("from_") + F.col("extra")))
    return laid.select(
        "row", "source", "size", "source_size", "target", "first_word", "whole",
        F.filter(parts, lambda p: p["to_word"] > p["from_word"]).alias("parts"),
    )


def taken_words() -> Column:
    """Words that the mix takes of a row, repeats counted."""
    return F.aggregate("parts", F.col("whole") * F.col("size"), lambda n, p: n + p["to_word"] - p["from_word"])


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: one row for each copy that is taken.

    A document at the end of a run of blocks appears with only the words taken from it. Documents
    of which nothing is taken are left out, among them those without a word. An n_chars column is
    brought up to date.
    """
    rows = numbered(docs, "mix-documents")
    taken = mixture(rows, weights, seed).select("row", "size", "whole", "parts")
    ranges = F.concat(
        F.array_repeat(F.struct(F.lit(0).cast("long").alias("from_word"), F.col("size").alias("to_word")), F.col("whole").cast("int")),
        F.col("parts"),
    )
    copies = rows.join(taken.where("size > 0"), "row").select("doc", "size", F.explode(ranges).alias("taken"))
    words = F.regexp_extract_all("doc.text", F.lit(f"({WORD})"))
    cut = F.array_join(F.slice(words, (F.col("taken.from_word") + 1).cast("int"), (F.col("taken.to_word") - F.col("taken.from_word")).cast("int")), " ")
    is_whole = (F.col("taken.from_word") == 0) & (F.col("taken.to_word") == F.col("size"))
    copies = copies.withColumn("new_text", F.when(is_whole, F.col("doc.text")).otherwise(cut))
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return copies.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes."""
    rows = numbered(read_documents(spark, tables_dir).select("doc_id", "source", "text"), "mix-documents")
    taken = mixture(rows).select("row", "size", "source_size", "target", taken_words().alias("taken"))
    return rows.select("row", "doc.doc_id").join(taken, "row").drop("row")
