"""Operators that keep, cut or describe documents, against plain Python over small rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketpanel.llm import fingerprints, identifiers, lines, mixing, perplexity, simhash
from marketpanel.llm.components import connected_components
from marketpanel.llm.rows import numbered

WORDS = re.compile("[^\x20\x09-\x0d]+").findall


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


# Repeated lines


def brute_line_removal(texts: list[str], min_words: int) -> list[str]:
    """Deletes every run of min_words or more that occurs at an earlier place, by comparing all places."""
    split = [re.split("\n(?=[\x20\t\x0b-\r]*[^\x20\t-\r])", t) for t in texts]
    places = [(d, [i for i, line in enumerate(ls) if WORDS(line)]) for d, ls in enumerate(split)]
    removed = collections.defaultdict(set)
    seen = {}
    for d, idx in places:
        for a in range(len(idx)):
            for b in range(a, len(idx)):
                run = tuple(split[d][i].rstrip() for i in idx[a : b + 1])
                if sum(len(WORDS(x)) for x in run) >= min_words:
                    if run in seen:
                        removed[d].update(range(idx[a], idx[b] + 1))
                    else:
                        seen[run] = (d, a)
    return ["\n".join(x for i, x in enumerate(ls) if i not in removed[d]) for d, ls in enumerate(split)]


def test_line_runs_against_all_pairs_of_places(documents):
    rng = random.Random(3)
    pool = [sentence(rng, n) for n in (1, 2, 3, 4, 5, 9, 12)] + [""]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(40)]
    found = lines.drop_repeated_lines(documents(*enumerate(texts)), min_words=9).collect()
    assert [r.text for r in sorted(found)] == brute_line_removal(texts, 9)


def test_line_removal_on_odd_rows(clashing):
    found = lines.drop_repeated_lines(clashing)
    rows = found.collect()
    assert len(rows) == 9 and set(clashing.columns) <= set(found.columns)
    texts = {r.doc_id: r.text for r in rows}
    assert texts[1] is None and texts[2] == "" and texts[4] == " \t\n \n" and len(texts[5]) == 50_000


# Near duplicates


def brute_simhash(text: str) -> int:
    words = WORDS("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one Two", "A b c d\te  f\n\ng", "É É é x y", "a " * 200 + "b"])
def test_simhash(text):
    assert simhash.simhash(text) == brute_simhash(text)


def test_close_pairs_and_groups_miss_no_link(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = base + [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(3)] + [0, 1, 3, 7]
    values = sorted({simhash.signed(v) for v in values})
    expected = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(r) for r in found.collect()} == expected
    roots = dict(map(tuple, connected_components(found).collect()))
    assert all(roots[a] == roots[b] for a, b in expected) and all(r <= n for n, r in roots.items())


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 501)], "a long, b long")
    roots = dict(map(tuple, connected_components(chain).collect()))
    assert {n for n, r in roots.items() if r == 0} == set(range(201)) and roots[501] == 500


def test_one_row_stays_of_each_group(clashing):
    kept = simhash.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 7]


# Fingerprints


def test_fingerprints_add_up_and_ignore_order(spark):
    rows = [("ab", "One. Two.\nThree"), ("ba", "Three\nOne. Two."), ("a", "One. Two."), ("b", "Three"), ("other", "Three\nTwo. One.")]
    sums = fingerprints.element_sums(spark.createDataFrame(rows, "name string, text string"), ["name"], "text")
    by = {r.name: np.array(r.counts) for r in sums.collect()}
    assert (by["ab"] == by["ba"]).all() and (by["a"] + by["b"] == by["ab"]).all() and (by["ab"] != by["other"]).any()


def test_likeness_follows_the_share_of_common_elements(spark):
    rng = random.Random(8)
    paragraphs = [sentence(rng, 4) for _ in range(120)]
    rows = [(k, "\n".join(paragraphs[:80]), "\n".join(paragraphs[80 - k : 160 - k])) for k in (0, 20, 40, 60, 80)]
    texts = spark.createDataFrame(rows, "k int, a string, b string")
    sides = [fingerprints.element_sums(texts, ["k"], c).select("k", F.struct("n_elements", "counts").alias(c)) for c in "ab"]
    found = sides[0].join(sides[1], "k").select("k", fingerprints.likeness("a", "b")).collect()
    for k, near in found:
        common = len(set(rows[k // 20][1].split("\n")) & set(rows[k // 20][2].split("\n"))) / 80
        assert abs(near - common) < 0.25


def test_document_fingerprints_on_odd_rows(clashing, spark):
    rows = fingerprints.fingerprint_documents(clashing).collect()
    assert len(rows) == 9 and {len(r.fingerprint) for r in rows} == {512}
    assert len({r.fingerprint for r in rows if r.doc.doc_id in (1, 2)}) == 1 == len({r.fingerprint for r in rows if r.doc.doc_id == 3})
    assert fingerprints.fingerprint_documents(clashing.limit(0)).count() == 0


# Mixing


def highest_quotients(weights: list[float], seats: int) -> list[int]:
    won = [0] * len(weights)
    for _ in range(seats):
        best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


@pytest.mark.parametrize("weights, seats", [([53, 24, 23], 7), ([1, 1, 1, 1], 6), ([1000, 1, 1, 1, 1], 12), ([5, 0, 3], 3), ([2, 3], 0), ([9, 7, 5, 3, 1, 1, 1], 100)])
def test_apportionment(spark, weights, seats):
    parties = spark.createDataFrame([(i, w, seats) for i, w in enumerate(weights)], "party int, weight int, seats long")
    found = mixing.apportion(parties, [], "party", "weight", "seats").orderBy("party").collect()
    assert [r.quota for r in found] == highest_quotients(weights, seats)


def test_mix_reaches_its_targets(documents):
    rng = random.Random(1)
    sizes = {"a": 40, "b": 400, "c": 20, None: 100, "": 60}
    docs = documents(*((i, sentence(rng, rng.randint(1, 40)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))), (9_999, None, "a"))
    rows = numbered(docs, "test")
    taken = rows.join(mixing.mixture(rows), "row").withColumn("taken", mixing.taken_words())
    of_source = taken.groupBy("source").agg(F.sum("size").alias("n"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert abs(sum(r.target for r in of_source) - sum(r.n for r in of_source)) < 1e-6
    assert all(r.target <= 3 * r.n + 1e-6 and abs(r.taken - r.target) <= 4 * mixing.BLOCK_WORDS for r in of_source)
    assert taken.where("taken > 3 * size").count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()
    assert {r.source: r.n for r in words} == {r.source: r.taken for r in of_source if r.taken}


def test_mix_of_odd_and_of_no_rows(clashing):
    assert mixing.mix_documents(clashing).columns == clashing.columns
    assert mixing.mix_documents(clashing).where("trim(text) = '' or text is null").count() == 0
    assert mixing.mix_documents(clashing.limit(0)).count() == 0


# Quality rules


def test_base_counts_and_verdicts(documents):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randint(0, 60)) + rng.choice(["", "\n# a|b", "\nsame\nsame\n \n \nsame"]) for _ in range(80)]
    texts += ["one two three four five " * 4, " lead", "a b c d e a b c d e", "", "#" * 300 + " $$$" * 40]
    docs = documents(*enumerate(texts), (900, None))
    found = {r.doc_id: r for r in perplexity.judge(docs).collect()}
    for i, text in [*enumerate(texts), (900, "")]:
        words, seen, dup = WORDS(text), set(), 0
        for line in text.split("\n"):
            if WORDS(line):
                dup += line in seen
                seen.add(line)
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        often = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(often))
        assert r.base_failed == (len(words) < 10 or 5 * len(often) > len(words)) and not (r.base_failed and r.kept)


def plain_kneser_ney(texts):
    """Probability of a byte behind up to four others, by the textbook recursion over dictionaries."""
    order = perplexity.ORDER
    levels = {order: collections.Counter(t[i : i + order] for t in texts for i in range(len(t) - order + 1))}
    for k in range(order - 1, 0, -1):
        levels[k] = collections.Counter(gram[1:] for gram in levels[k + 1])
    steps = {k: perplexity.discounts([sum(n == m for n in level.values()) for m in (1, 2, 3, 4)]) for k, level in levels.items()}

    def probability(gram):
        if not gram:
            return 1 / 256
        level, step = levels[len(gram)], steps[len(gram)]
        same = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not same:
            return probability(gram[1:])
        n = level[gram]
        left = sum(step[min(m, 3) - 1] for m in same)
        return (n - (step[min(n, 3) - 1] if n else 0) + left * probability(gram[1:])) / sum(same)

    return probability


@pytest.mark.parametrize("frequent", [1 << 20, 300, 1])
def test_perplexity_against_the_plain_recursion(documents, monkeypatch, frequent):
    """With few or no frequent n-grams, the rare ones come from the join; the result is the same."""
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 25)) for _ in range(25)] + ["née à 漢字 née à", "abc", "", "aaaa bbbb | cc " * 3]
    raw = [t.encode() for t in texts]
    probability = plain_kneser_ney(raw)
    assert abs(sum(probability(b"e a" + bytes([c])) for c in range(256)) - 1) < 1e-9
    found = {r.doc_id: r for r in perplexity.with_perplexity(documents(*enumerate(texts))).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(raw):
        logs = [-np.log(probability(t[k : k + 5])) for k in range(len(t) - 4)]
        lettered = sum(any(c.isalnum() for c in w) for w in texts[i].split())
        if logs:
            assert np.isclose(found[i].per_byte, np.mean(logs), rtol=1e-5)
            assert np.isclose(found[i].per_word, sum(logs) / lettered, rtol=1e-5)
        else:
            assert found[i].per_byte is None and found[i].per_word is None


def test_bands_reject_signs_and_noise(documents):
    """Made-up texts: clean sentences, words with signs behind or between them, and random letters."""
    rng = random.Random(6)
    clean = [sentence(rng, 80) for _ in range(150)]
    junk = [" ".join(w + rng.choice(["$$$", "%%%", "&&&"]) for w in sentence(rng, 80).split()) for _ in range(4)]
    junk += [" ".join("".join(rng.choices("qxzjkvwy", k=7)) for _ in range(80)) for _ in range(4)]
    kept = {r.doc_id: r.kept for r in perplexity.judge(documents(*enumerate(clean + junk))).collect()}
    assert sum(kept[i] for i in range(len(clean))) >= len(clean) - 1
    assert not any(kept[i] for i in range(len(clean), len(kept)))


def test_rules_on_odd_rows(clashing):
    assert perplexity.judge(clashing).count() == 9 and perplexity.judge(clashing.limit(0)).count() == 0


# Identifiers


def test_forms():
    # Addresses and numbers are made up.
    text = "a@b.com_x@y.org 1.2.3.4.5.6.7.8 , 999.1.1.1 , 4111 1111 1111 1111, +1 (234) 555-1234 é me@x"
    assert [text[a:b] for a, _, b in identifiers.spans_by_form(text)] == [
        "a@b.com", "_x@y.org", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (234) 555-1234"
    ]


def test_context_discovers_unseen_identifiers(documents):
    # Made-up people: most are reached by email, two by a handle that has no form of its own.
    known = [(i, f"Please write to person{i}@mail.example soon") for i in range(12)]
    docs = documents(*known, (50, "please write to handle77x soon"), (51, "we sold item4711x soon"), (52, None))
    found = {r.doc_id: r for r in identifiers.find_identifiers(docs).collect()}
    assert found[50].spans == "other:16:25" and found[50].n_other == 1 and found[50].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[51].spans == "" and found[52].spans == "" and found[3].n_email == 1 and len(found) == 15


def test_context_of_ordinary_numbers_is_not_trusted(documents):
    # Made-up orders: one in four is named by an email address, the others by a plain number.
    texts = [f"we sent order {f'person{i}@mail.example' if i % 4 == 0 else f'number-{i}'} today" for i in range(40)]
    found = identifiers.find_identifiers(documents(*enumerate(texts))).collect()
    assert sum(r.n_email for r in found) == 10 and sum(r.n_other for r in found) == 0


def test_labels_and_words_behind_discover_identifiers(documents):
    # Made-up contacts: most are given by email, the others by a number or a user name.
    known = [(i, f"Dear all\nContact: person{i}@mail.example\nperson{i}@post.example is my address") for i in range(12)]
    new = [(50, "Contact: X1234567"), (51, "Dear all\nContact: jane_doe"), (52, "K-778899 is my address"), (53, "Invoice: X7654321")]
    found = {r.doc_id: r.spans for r in identifiers.find_identifiers(documents(*known, *new)).collect()}
    assert [found[i] for i, _ in new] == ["other:9:17", "other:18:26", "other:0:8", ""]


def test_identifiers_of_odd_rows(clashing):
    assert identifiers.find_identifiers(clashing).count() == 9
