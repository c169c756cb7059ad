"""Removing runs of lines that an earlier document (or the same one) already has.

Lines are the units of a suffix array: a suffix starts at a line and runs to the end of its
document, and suffixes that begin alike form one interval of the array. Ranks come from prefix
doubling: a line's first rank names the line, and each step joins the ranks of two neighbouring
blocks into the rank of a block twice as long. As only the equality of blocks matters here, a rank
is a 64-bit name of its block, which needs no sorting of all suffixes.

The interval that a suffix belongs to, at the depth where its prefix has ``min_words`` words, is
given by two overlapping blocks whose length is a power of two. All suffixes of an interval but
the first are later copies, and so are the lines of that prefix. Prefixes that start at each line
and prefixes that end at each line together cover the whole of every maximal repeated run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm.rows import WORD, numbered, read_documents, staged, text_of

#: Where a text is cut into lines: before each line with a word. Blank lines go with the line above.
LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"
BLANKS = "\x20\x09\x0A\x0B\x0C\x0D"
#: A repeated run of lines is removed if it has at least so many words.
MIN_WORDS = 50


def document_lines(rows: DataFrame) -> DataFrame:
    """(row, doc_id, line long, name long, n_words, n_chars) of every line that has a word.

    Blanks at the end of a line, and blank lines below it, make no difference to its name."""
    lines = rows.select("row", "doc.doc_id", F.posexplode(F.split(text_of(), LINE_BREAK)).alias("line", "content"))
    return lines.select(
        "row", "doc_id", "line", F.xxhash64(F.rtrim("content", F.lit(BLANKS))).alias("name"),
        F.regexp_count("content", F.lit(WORD)).cast("long").alias("n_words"),
        F.length(F.rtrim("content", F.lit(BLANKS))).cast("long").alias("n_chars"),
    ).where("n_words > 0")


def run_prefixes(lines: DataFrame, min_words: int, backwards: bool) -> DataFrame:
    """The shortest run of at least ``min_words`` words from each line on (or up to each line).

    (row, doc_id, first_line, last_line, run), where ``run`` is a struct of the run's name and its
    numbers of words and characters; equal structs mean equal runs. Lines
    too near the end (or start) of their document to have such a run give no row. As each line has
    a word, a run has at most ``min_words`` lines, which bounds the doubling steps.
    """
    position = F.col("line") * (-1 if backwards else 1)
    order = Window.partitionBy("row").orderBy(position)
    before = F.sum("n_words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_words")
    ranked = lines.withColumn("words_before", before)
    by_words = Window.partitionBy("row").orderBy("words_before")
    levels = range(min_words.bit_length())
    ranked = ranked.withColumn("rank_0", F.col("name"))
    for k in levels[1:]:
        half = f"rank_{k - 1}"
        ranked = ranked.withColumn(f"rank_{k}", F.xxhash64(half, F.lead(half, 2 ** (k - 1)).over(by_words)))
    for k in levels:
        ranked = ranked.withColumn(f"end_{k}", F.lag(f"rank_{k}", 2**k - 1).over(by_words))
    run = by_words.rangeBetween(0, min_words - 1)
    ranked = ranked.select(
        "row", "doc_id", "line", *(f"rank_{k}" for k in levels),
        F.count("*").over(run).alias("n_lines"), F.sum("n_words").over(run).alias("run_words"),
        F.sum("n_chars").over(run).alias("run_chars"),
        F.last(F.struct("line", *(f"end_{k}" for k in levels))).over(run).alias("last"),
    ).where(F.col("run_words") >= min_words)
    start, end = F.lit(None).cast("long"), F.lit(None).cast("long")
    for k in levels:
        start = F.when(F.col("n_lines") >= 2**k, F.col(f"rank_{k}")).otherwise(start)
        end = F.when(F.col("n_lines") >= 2**k, F.col(f"last.end_{k}")).otherwise(end)
    return ranked.select(
        "row", "doc_id", F.least("line", "last.line").alias("first_line"), F.greatest("line", "last.line").alias("last_line"),
        F.struct(F.xxhash64(F.lit(backwards), "n_lines", start, end).alias("name"), "run_words", "run_chars").alias("run"),
    )


def later_copies(rows: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, spans array of first_line and last_line) of the runs in each row that occur earlier.

    Earlier means: in a document with a lower doc_id, in an earlier row of that id, or further up
    in the same text.
    """
    lines = staged(document_lines(rows), "lines")
    runs = run_prefixes(lines, min_words, False).unionByName(run_prefixes(lines, min_words, True))
    place = F.struct("doc_id", "row", "first_line")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = runs.join(firsts, "run").where(place > F.col("first"))
    return copies.groupBy("row").agg(F.collect_set(F.struct("first_line", "last_line")).alias("spans"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines of later copies, with the columns n_lines_removed and n_lines.

    Blank lines are removed with the line above them. A text that loses all lines becomes empty;
    null stays null. Rows are never dropped. An n_chars column is brought up to date;
    other columns stay as they are, but for those named like the two new ones, which are replaced.
    """
    rows = numbered(docs, "line-documents")
    marked = rows.join(later_copies(rows, min_words), "row", "left")
    removed = F.flatten(F.transform("spans", lambda s: F.sequence(s["first_line"], s["last_line"])))
    marked = marked.withColumn("removed", F.array_distinct(removed))
    lines = F.split("doc.text", LINE_BREAK)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    result = marked.withColumn("lines", lines).withColumn("new_text", text)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    added = {"n_lines_removed", "n_lines"}
    return result.select(
        *(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c not in added),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_lines_removed"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after the removal of line runs that an earlier document has."""
    return drop_repeated_lines(read_documents(spark, tables_dir))
