"""Finding personal identifiers by their form, and others by the words around them.

Emails, IP addresses, card and phone numbers are found by their form. They are the seeds of a
bootstrap: the words around a seed give patterns of several lengths, and other tokens that look like
identifiers and stand between the same words are instances of those patterns. Patterns and instances form a graph, on
which Spark scores both in turn: a pattern by the share of its instances that are known from
elsewhere, an instance by the trusted patterns that vouch for it. Tokens in patterns with a high
score are added to what was found by form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.rows import numbered, read_documents, staged, text_of

KINDS = ("email", "ip", "card", "phone")
#: Each form can only begin where a run of its first characters begins or where the last match
#: ended, which finds the same matches as a search from every character, in linear time.
FORMS = {
    "email": regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": regex.compile(r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: A token that could be an identifier: some length, with a digit or put together as user names are.
CANDIDATE = regex.compile(r"(?<![^\s\"'<(\[])(?=[^\s]{0,64}(?:[0-9_@]|[a-z][A-Z]|[A-Za-z][./][A-Za-z]))[A-Za-z0-9][A-Za-z0-9._@/+:-]{4,63}[A-Za-z0-9](?![^\s\"'>)\],.;:!?])")
CONTEXT = regex.compile(r"[^\W\d_]+")
#: So many words before and behind a token are its context, from so many characters on each side.
WORDS_BEFORE, WORDS_BEHIND, CONTEXT_CHARS = 3, 2, 40
#: The start or end of a line, as a word of the context.
EDGE = "|"
#: A pattern needs so many distinct instances, and such a score, to add spans of its own.
MIN_INSTANCES, MIN_SCORE, ROUNDS = 5, 0.6, 3

SPANS = "array<struct<kind:string,start:int,end:int>>"
CANDIDATES = "array<struct<before:string,behind:string,instance:long,seed:boolean,start:int,end:int>>"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid(kind: str, match: str) -> bool:
    """Whether a match of the form is a possible value."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.split("."))
    if kind == "email":
        return True
    digits = "".join(c for c in match if c.isdigit())
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def spans_by_form(text: str) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, end) of all matches, in code points, in order."""
    found = []
    for place, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), place, m.end()) for m in FORMS[kind].finditer(text) if valid(kind, m.group())]
    return sorted(found)


def context(text: str, start: int, end: int) -> tuple[str, str]:
    """The words before and behind a place on its line, in lower case, with the line's edges."""
    at = max(0, start - CONTEXT_CHARS)
    _, edge, line = text[at:start].rpartition("\n")
    before = CONTEXT.findall(line)
    # Where the line goes on beyond the characters that were read, the outermost word may be cut.
    before = [EDGE, *before] if edge or not at else before[1:]
    line, edge, _ = text[end : end + CONTEXT_CHARS].partition("\n")
    behind = CONTEXT.findall(line)
    behind = [*behind, EDGE] if edge or end + CONTEXT_CHARS >= len(text) else behind[:-1]
    return " ".join(before[-WORDS_BEFORE:]).lower(), " ".join(behind[:WORDS_BEHIND]).lower()


def patterns_of(before: Column, behind: Column) -> Column:
    """The last words before a token, in several lengths, and the last one with the words behind it."""
    nearest = F.substring_index(before, " ", -1)
    alone = [F.substring_index(before, " ", -n) for n in range(1, WORDS_BEFORE + 1)]
    around = [F.concat(nearest, F.lit(" _ "), F.substring_index(behind, " ", n)) for n in range(1, WORDS_BEHIND + 1)]
    return F.array_except(F.array(*alone, *around), F.array(F.lit(""), F.lit(EDGE)))


def number_of(instance: str) -> int:
    return int.from_bytes(hashlib.blake2b(instance.encode(), digest_size=8).digest(), "little", signed=True)


def scan(rows: DataFrame) -> DataFrame:
    """(row, doc_id, spans, candidates) of numbered documents."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, candidates = [], []
            for value in batch["text"]:
                text = value.as_py()
                own = spans_by_form(text)
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own])
                places = [(a, b, True) for a, _, b in own]
                taken = bytearray(len(text)) if own else None
                for a, _, b in own:
                    taken[a:b] = b"\1" * (b - a)
                places += [(*m.span(), False) for m in CANDIDATE.finditer(text) if not taken or not any(taken[m.start() : m.end()])]
                candidates.append([
                    {"before": around[0], "behind": around[1], "instance": number_of(text[a:b]), "seed": seed, "start": a, "end": b}
                    for a, b, seed in places if (around := context(text, a, b))[0]
                ])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(spans, span_type), pa.array(candidates, candidate_type)],
                ["row", "doc_id", "spans", "candidates"],
            )

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    candidate_type = pa.list_(pa.struct([("before", pa.string()), ("behind", pa.string()), ("instance", pa.int64()), ("seed", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())]))
    texts = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(scanned, f"row long, doc_id long, spans {SPANS}, candidates {CANDIDATES}")


def trusted_patterns(candidates: DataFrame) -> DataFrame:
    """The patterns whose instances are identifiers, from (pattern, nearest, instance, seed).

    A seed has score 1. Each round scores a pattern by the mean score of its distinct instances, and
    any other instance by 1 - product of (1 - score) over its trusted patterns. The score that counts
    for a pattern leaves out what was vouched for by patterns with the same nearest word before the
    instance, itself among them: they stand at the same places, and it should only rise by what is
    known from elsewhere."""
    edges = candidates.groupBy("pattern", "nearest", "instance").agg(F.max("seed").alias("seed"))
    edges = staged(edges.withColumn("score", F.col("seed").cast("double")), "pattern-graph")
    for _ in range(ROUNDS):
        doubts = trusted(edges).select("pattern", F.log(1 - F.least("trust", F.lit(0.999))).alias("doubt"))
        own = edges.join(doubts, "pattern").groupBy("instance", "nearest").agg(F.min("doubt").alias("doubt"))
        in_all = own.groupBy("instance").agg(F.sum("doubt").alias("doubts"))
        others = F.coalesce("doubts", F.lit(0.0)) - F.coalesce("doubt", F.lit(0.0))
        edges = staged(edges.join(own, ["instance", "nearest"], "left").join(in_all, "instance", "left").select(
            "pattern", "nearest", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(1 - F.exp(others)).alias("score")
        ), "pattern-graph")
    return trusted(edges).select("pattern")


def trusted(edges: DataFrame) -> DataFrame:
    """(pattern, trust, n) of the patterns with enough instances and a high mean score."""
    patterns = edges.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("n"))
    return patterns.where((F.col("n") >= MIN_INSTANCES) & (F.col("trust") >= MIN_SCORE))


def listed(spans: str):
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, the number of spans of each form, base_sha256 (of the spans
    found by form), spans (with those found by context, of kind ``other``) and n_other.

    A null text is empty; repeated rows each give a row. Other columns are ignored.
    """
    rows = numbered(docs.select("doc_id", "text"), "identifier-documents")
    found = staged(scan(rows), "identifiers")
    candidates = found.select("row", F.explode("candidates").alias("c")).select(
        "row", F.explode(patterns_of(F.col("c.before"), F.col("c.behind"))).alias("pattern"),
        F.substring_index("c.before", " ", -1).alias("nearest"), "c.instance", "c.seed", "c.start", "c.end",
    )
    others = candidates.where("not seed").join(trusted_patterns(candidates), "pattern").groupBy("row").agg(
        F.collect_set(F.struct(F.lit("other").alias("kind"), "start", "end")).alias("others")
    )
    # The kinds found by form are in order already, and no other span starts where one of them does.
    merged = F.array_sort(
        F.concat("spans", F.coalesce("others", F.array().cast(SPANS))),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(place(a["kind"]) - place(b["kind"])),
    )

    def count_of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.join(others, "row", "left").select(
        "doc_id", *map(count_of, KINDS), F.sha2(listed("spans"), 256).alias("base_sha256"), merged.alias("merged"),
        F.coalesce(F.size("others"), F.lit(0)).cast("long").alias("n_other"),
    ).select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", listed("merged").alias("spans"), "n_other")


def place(kind):
    """Where a kind stands in the order of kinds."""
    return F.array_position(F.array(*map(F.lit, [*KINDS, "other"])), kind).cast("int")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identifiers in every document."""
    return find_identifiers(read_documents(spark, tables_dir))
