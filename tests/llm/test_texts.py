"""Text operators that need no cluster, against plain versions of themselves."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from castlight.llm import bpe, licences, ngrams, packing, quality, simhash


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_text_equal_the_library(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK", 64)  # many windows and blocks
    ours, theirs = bpe.ByteBPE(vocabulary), Tokenizer.from_file(vocabulary)
    random.seed(1)
    parts = ["a", "th", " ", "  ", "\n", "\t", "'s", "é", "中", "😀", "½", "_", "!", "\x1c", "　",
             "<|endoftext|>", "\x00", "\r\n", "\x85"]
    texts = ["", *("".join(random.choices(parts, k=random.randint(1, 200))) for _ in range(500)),
             *("".join(random.choices(letters, k=6000)) for letters in ("ab", "thein", "-=", "ÃÂ"))]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        blocks = list(ours.encode(text))
        assert np.frombuffer(b"".join(blocks), "<u4").tolist() == ids
        assert "".join(ours.decode(blocks)) == theirs.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(packing._tokens(vocabulary).text(text), "<u4").tolist() == ids


def test_encoded_texts_are_handed_on_before_they_add_up(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "_HELD", 4000)
    texts = [None, "", *("word " * n for n in range(100))]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    cut = list(packing._cut(iter([batch]), vocabulary, 64, 1))
    assert max(sum(map(len, part.column("ids").to_pylist())) for part in cut) < 4000 + 4 * 64
    rows, library = [row for part in cut for row in part.to_pylist()], Tokenizer.from_file(vocabulary)
    for doc, text in enumerate(texts):
        own = b"".join(row["ids"] for row in rows if row["doc_id"] == doc)
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own, "<u4").tolist() == [*ids, 1]


@pytest.mark.parametrize("text", [" " * 600_000, "a\n" + "\r\n" * 200_000, "b" * 150_000 + "! c",
                                  "漢字" * 100_000])
def test_endless_runs_equal_the_library_and_come_in_blocks(vocabulary, text):
    ids = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing._tokens(vocabulary).text(text), "<u4").tolist() == ids
    blocks = list(bpe.load(vocabulary).encode(text))
    assert np.frombuffer(b"".join(blocks), "<u4").tolist() == ids
    assert max(map(len, blocks)) <= 4 * (bpe._BLOCK + bpe.load(vocabulary).lookahead) + 4096


def test_windows_are_filled_with_related_texts():
    rng = np.random.default_rng(0)
    topics = [np.arange(100), np.arange(100, 200)]
    texts = [rng.choice(topics[i % 2], rng.integers(5, 60)) for i in range(60)]
    df = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=200)
    idf = np.log1p((60 - df + 0.5) / (df + 0.5))
    placed = list(packing.fill_windows(texts, idf, 30.0, 64))
    total, together = sum(map(len, texts)), {}
    assert sum(length for _, _, length, _, _ in placed) == total
    for text, _, length, sequence, offset in placed:
        assert offset + length <= 64
        together.setdefault(sequence, set()).add(text % 2)
    assert len(together) == -(-total // 64)
    assert sum(len(topic) == 1 for topic in together.values()) > 0.7 * len(together)


def test_less_telling_terms_find_neighbours_too():
    idf = np.linspace(5, 1, 100)
    seed, other, related = np.arange(60), np.arange(80, 90), np.arange(55, 65)
    index = packing._Index([seed, other, related], idf, 30.0)
    index.used[0] = True
    assert index.neighbours(0) == [2]


@pytest.mark.parametrize("text,expected", [
    ("MIT", ({"mit"}, 0.1)),
    ("(MIT OR GPL-2.0-only) AND CC0-1.0", ({"mit", "gpl", "cc0"}, 0.1)),
    ("MIT AND GPL-3.0", ({"mit", "gpl"}, 0.7)),
    ("GPL-2.0 WITH Classpath-exception-2.0", ({"gpl"}, 0.35)),
    ("((MIT) AND", ({"mit"}, 0.1)), ("OR", None), ("", None)])
def test_licence_expressions(text, expected):
    assert licences.evaluate(text) == expected


def test_notices_by_word():
    found = licences.scan("é CC-BY  cc by, General\nPublic License: all rights reserve".encode())
    assert (found.n_words, found.places) == (11, [(1, "cc-by"), (3, "cc-by"), (5, "gpl")])
    assert licences.scan(b"").places == []


def test_ring_keys_find_every_near_fingerprint():
    rng = np.random.default_rng(2)
    for limit in range(1, 6):
        keys = simhash.ring_keys(limit)
        for _ in range(300):
            bits = sum(1 << int(b) for b in rng.choice(64, limit, replace=False))
            starts = [start for start, mask in keys if not bits & mask]
            one, others = np.uint64(0), np.array([bits], np.uint64)
            assert any(len(simhash._within_budgets(one, others, s, limit)) for s in starts)


def test_fingerprint_of_odd_texts():
    assert simhash.fingerprint(b" \n", 3) == 0
    assert simhash.fingerprint(b"One  Two", 3) == simhash.fingerprint(b"one two", 3) != 0


def test_classifier_on_held_out_rows():
    rng = np.random.default_rng(3)
    words = [bytes(rng.integers(97, 123, 5, np.uint8)) for _ in range(500)]
    rows = [b" ".join(rng.choice(words, 80)) for _ in range(200)]
    junk = [b" ".join([rng.choice(words)] * 80) for _ in range(200)]
    x = np.array([quality.statistics(t) for t in rows + junk])
    good = np.repeat([1.0, 0.0], 200)
    weights = quality.fit(x[::2], good[::2])
    assert ((x[1::2] @ weights[:-1] + weights[-1] > 0) == good[1::2]).all()
    assert len(quality.statistics(b"")) == quality._SIZE


def test_merging_adds_equal_rows():
    rows = np.zeros(4, ngrams._WORD)
    rows["word"], rows["n"] = [5, 3, 5, 9], [1, 2, 3, 4]
    merged = ngrams._summed(rows, rows["word"], ["word"])
    assert merged[["word", "n"]].tolist() == [(3, 2), (5, 4), (9, 4)]
