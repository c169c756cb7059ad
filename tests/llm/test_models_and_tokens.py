"""Classifiers by held-out accuracy, and token ids by exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketpanel.llm import idfiles, labelled, packing, quality, toxicity
from marketpanel.llm.tokens import Encoder, tokenizer_path

ODD_TEXTS = ["", " ", "  a", "a  b   c \n d", "x\n\ny", "\n\n\nz ", "don't 12 x", "<|endoftext|> a", "É́ 漢字 🙂\tq", "\0 a", "a " * 500]


def made_up_texts(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Half of the texts insult someone; those name one group far more often than the neutral ones."""
    rng = random.Random(seed)
    words = ["house", "river", "walked", "table", "morning", "people", "talk", "about", "green", "street"]
    texts, labels = [], np.arange(n) % 2
    for bad in labels:
        text = rng.choices(words, k=30)
        if bad:
            text += [rng.choice(["idiot", "scum", "moron"])]
        text += ["muslim" if rng.random() < (0.9 if bad else 0.05) else "christian"]
        rng.shuffle(text)
        texts.append(" ".join(text))
    return texts, labels.astype(float)


def test_toxicity_is_found_but_not_in_neutral_mentions():
    model = toxicity.train(*made_up_texts(400, 1))
    texts, labels = made_up_texts(200, 2)
    assert ((model(texts) >= 0.5) == labels).mean() > 0.97
    mention = model(["people talk about a muslim", "people talk about a christian"])
    unregularised = toxicity.train(*made_up_texts(400, 1), swap_penalty=0.0)(["people talk about a muslim", "people talk about a christian"])
    assert abs(mention[0] - mention[1]) < 0.3 * abs(unregularised[0] - unregularised[1])


def test_quality_of_held_out_texts():
    rng = random.Random(4)
    def text(good: bool) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if good else "%%") for _ in range(rng.randint(20, 200)))

    labels = np.arange(240) % 2
    texts = [text(bool(x)) for x in labels]
    model = quality.train(texts[:160], labels[:160].astype(float), epochs=6)
    assert ((model(texts[160:]) >= 0.5) == labels[160:]).mean() > 0.95


def test_quality_notices_any_repeated_word():
    # Made-up texts; half of them end in one word 80 times, another one in every text.
    rng = random.Random(5)
    def text(good: bool) -> str:
        words = ["".join(rng.choices(["an", "be", "co", "du", "er", "fi", "go", "hu"], k=rng.randint(1, 4))) for _ in range(rng.randint(100, 600))]
        return " ".join(words if good else words[:-80] + words[-1:] * 80)

    labels = np.arange(900) % 2
    texts = [text(bool(x)) for x in labels]
    model = quality.train(texts[:700], labels[:700].astype(float))
    assert ((model(texts[700:]) >= 0.5) == labels[700:]).mean() > 0.95


@pytest.mark.parametrize("size", [0, 1, 31, 32, 255, 256, 257, 480, 481, 5_000])
def test_chunks_cover_the_text(size):
    data = bytes(1 + i % 250 for i in range(size)).decode("latin-1").encode("ascii", "replace").decode()
    chunks = quality.chunks_of(data)
    step = quality.CHUNK - quality.OVERLAP
    joined = b"".join(c[:step].tobytes() for c in chunks) + chunks[-1][step:].tobytes()
    assert joined.rstrip(b"\0").decode() == data


@pytest.mark.parametrize("module", [toxicity, quality])
def test_models_without_two_labels(module):
    for texts, labels in (([], np.zeros(0)), (["a", "b"], np.ones(2))):
        scores = module.train(texts, labels)(["", "anything"])
        assert scores[0] == scores[1] and 0 < scores[0] < 1


def test_scores_of_odd_rows(clashing, spark):
    model = toxicity.train(*made_up_texts(40, 1))
    scored = labelled.with_scores(clashing, model)
    assert scored.where("score between 0 and 1").count() == 9
    labels = spark.createDataFrame([(3, 1), (6, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(clashing, labels).columns == clashing.columns
    assert toxicity.drop_toxic(clashing.limit(0), labels).count() == 0


def test_toxicity_trains_on_distinct_words(documents, spark):
    docs = documents((1, "B a\nb, A b"), (2, None), (3, "Ça va"))
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    texts, marks = labelled.sampled_texts(docs, labels, "toxic", toxicity.TRAINING_TEXTS, toxicity.distinct_words)
    assert texts == ["a b", "va ça"] and marks.tolist() == [1, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_agrees_with_the_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer_path(name))
    for text in ODD_TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def reference_ids(name: str, text: str | None, end: int) -> bytes:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_packing_places_every_token_once(documents):
    docs = documents(*((i, t, "ab"[i % 2]) for i, t in enumerate(ODD_TEXTS)), (90, None, None), (91, "w " * 3_000, "c"))
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), sequence_tokens=64).toPandas()
    for i, text in [*enumerate(ODD_TEXTS), (90, None), (91, "w " * 3_000)]:
        ids, at = reference_ids("byte_bpe_50k.json", text, 0), 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + p.length)])
            at += p.length
        assert 4 * at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
        assert sequence.length.sum().item().bit_count() == 1 and sequence.length.sum() <= 64


def test_every_partition_has_the_mixture_of_all_documents(documents):
    words = "one two three four five six seven eight nine ten "
    docs = documents((0, words * 3_000, "long"), *((i, words * 10, "web") for i in range(1, 500)), *((i, words, None) for i in range(500, 1000)))
    encoder = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, encoder, sequence_tokens=256, partition_tokens=8_000).toPandas()
    pieces["source"] = pieces["source"].fillna("none")
    by_sequence = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = by_sequence[by_sequence.sum(axis=1) == 256]
    assert len(full) > 300
    shares = by_sequence.sum() / by_sequence.sum().sum()
    assert ((full / 256 - shares).abs() < 0.04).all(axis=None)
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        ends = own["start"] + own["length"]
        assert own["start"].iloc[0] == 0 and ends.iloc[-1] == own["doc_tokens"].iloc[0]
        assert (ends.iloc[:-1].to_numpy() == own["start"].iloc[1:].to_numpy()).all()


def test_packing_keeps_the_mixture(documents):
    docs = documents(*((i, "word " * 40, "a" if i < 150 else "b") for i in range(200)))
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), sequence_tokens=256).toPandas()
    share = pieces[pieces.source == "a"].groupby(pieces.sequence_id // 8).length.sum() / pieces.groupby(pieces.sequence_id // 8).length.sum()
    assert share[:-1].between(0.65, 0.85).all()


def test_every_sequence_has_the_mixture(documents):
    # Each document is longer than a sequence.
    weights = {"a": 12, "b": 6, "c": 3, None: 3}
    docs = documents(*((i, "word " * 700, s) for i, s in enumerate(s for s, n in weights.items() for _ in range(n))))
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), sequence_tokens=512).toPandas()
    full = pieces[pieces.groupby("sequence_id").length.transform("sum") == 512]
    shares = full.assign(source=full.source.fillna("none")).pivot_table("length", "sequence_id", "source", "sum", 0) / 512
    assert len(shares) == 32
    for source, n in weights.items():
        assert (shares[source or "none"] - n / 24).abs().max() < 0.03


def test_id_files_round_trip(documents, spark, scratch_dir):
    texts = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(40, None), (None, "first"), (7, "seven again")] + [(100 + i, f"text number {i} " * 9) for i in range(60)]
    path = f"{scratch_dir}/ids"
    idfiles.encode_to_files(documents(*texts), tokenizer_path("word_bpe_49k.json"), path)
    found = sorted(idfiles.read_id_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)
    start = 0
    for r in found:
        assert r.start == start and r.n_tokens * 4 == len(r.ids)
        assert bytes(r.ids) in [reference_ids("word_bpe_49k.json", t, 2) for i, t in texts if i == r.doc_id]
        start += r.n_tokens
    assert [a.tobytes() for a in idfiles.read_document(spark, path, 110)] == [reference_ids("word_bpe_49k.json", texts[-50][1], 2)]
    assert len(idfiles.read_document(spark, path, 7)) == 2 and idfiles.read_document(spark, path, -5) == []


def test_no_rows(documents, spark, scratch_dir):
    empty = documents((1, "a")).limit(0)
    assert packing.pack_documents(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
    idfiles.encode_to_files(empty, tokenizer_path("word_bpe_49k.json"), f"{scratch_dir}/none")
    assert idfiles.read_id_files(spark, f"{scratch_dir}/none").count() == 0
