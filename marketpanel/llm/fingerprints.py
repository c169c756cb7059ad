"""Fingerprints of documents that do not depend on the order of their paragraphs.

A document is the multiset of its paragraphs and of the phrases in them. Every element is hashed to
128 bits, and a fingerprint counts, for each bit, the elements that have it set. Counts add up: the
fingerprint of a text with a paragraph added or removed is the sum or difference of the two
fingerprints, and texts with the same paragraphs in another order have the same one. Written out,
the counts are taken modulo 2^16.

With bits read as signs, the inner product of two fingerprints estimates how many elements the two
texts share, which gives a likeness between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.rows import numbered, text_of

#: A phrase is up to four words and ends with its sentence.
PHRASE = r"(?:[^ ]*[^ .!?] +){0,3}[^ ]+ *"
#: The lowest bit of each half of a long: two counts fit in one sum, as no text has 2^31 elements.
HALVES = (1 << 32) + 1


def element_sums(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, n_elements long, counts array of 128 ints) of each text, one row for each value of
    ``keys``. An empty text has one empty paragraph."""
    paragraphs = texts.select(*keys, F.explode(F.split(text, "\n")).alias("paragraph"))
    phrases = F.regexp_extract_all("paragraph", F.lit(PHRASE), F.lit(0))
    elements = paragraphs.select(*keys, F.explode(F.concat(F.array("paragraph"), phrases)).alias("element"))
    hashes = elements.select(*keys, F.xxhash64("element").alias("h0"), F.xxhash64(F.lit(1), "element").alias("h1"))
    names = [f"{h}_{i}" for h in ("h0", "h1") for i in range(32)]
    sums = [F.sum(F.shiftrightunsigned(n[:2], int(n[3:])).bitwiseAND(F.lit(HALVES))).alias(n) for n in names]
    packed = hashes.groupBy(*keys).agg(F.count("*").alias("n_elements"), *sums)
    low = [F.col(c).bitwiseAND(F.lit((1 << 32) - 1)).cast("int") for c in names]
    high = [F.shiftrightunsigned(c, 32).cast("int") for c in names]
    return packed.select(*keys, "n_elements", F.array(*low, *high).alias("counts"))


def written(counts: str) -> Column:
    """The fingerprint as hexadecimal text, four digits for each count."""
    return F.array_join(F.transform(counts, lambda c: F.lpad(F.hex(c % 65536), 4, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Share of elements that two fingerprints have in common; 1 for equal ones.

    ``a`` and ``b`` name structs of n_elements and counts."""
    def product(x: str, y: str) -> Column:
        signs = F.zip_with(f"{x}.counts", f"{y}.counts", lambda p, q: (2.0 * p - F.col(f"{x}.n_elements")) * (2.0 * q - F.col(f"{y}.n_elements")))
        return F.aggregate(signs, F.lit(0.0), lambda total, v: total + v)

    whole = product(a, a) + product(b, b)
    shared = F.when(whole > 0, 2 * product(a, b) / whole).otherwise(0.0)
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc, fingerprint): every document as a struct, with its fingerprint. A null text is empty."""
    rows = numbered(docs, "fingerprint-documents")
    sums = element_sums(rows.select("row", text_of().alias("text")), ["row"], "text")
    return rows.join(sums, "row").select("doc", written("counts").alias("fingerprint"))
