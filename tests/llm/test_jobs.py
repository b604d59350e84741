"""Jobs over a folder of tables, compared column by column with short plain versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from castlight.llm import jobs

# Invented texts with made-up addresses, numbers and notices: nulls, empty texts, copies that
# differ in white space, near copies, rare spaces, a long one.
LINE = "all sorts of words stand in this line so that near copies of it can be made and found "
TEXTS = {100: LINE * 3 + "at last", 3: "one  two\tthree", 7: "one two three", 9: None, 12: "", 15: " \n",
         200: LINE * 3 + "at least", 21: "Write to jo.do+x@mail.example.org or a@b, call +1 (293) 555-9179.",
         24: "from 10.0.0.256 to 10.0.0.1.5 and 4111 1111 1111 1111, not 4111 1111 1111 1112",
         27: "CC BY 4.0. ALL rights  reserved; GNU General\nPublic License, cc-by", 30: "é ü 漢字 x",
         33: "word " * 3000, 36: "(c) all rights all rights reserved"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 2 else "de", "a", [i]) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row array<int>"
                          ).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def _found(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def _words(text):
    lower = re.sub("[A-Z]", lambda c: c.group().lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def library():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoded_documents(spark, tables, library):
    found = _found(jobs.encode_documents(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256")
    for doc_id, text in TEXTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                 hashlib.sha256(library.decode(ids, skip_special_tokens=False)
                                                .encode()).hexdigest())


def test_packed_documents(spark, tables, library):
    rows = jobs.pack_documents(spark, tables).collect()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in TEXTS.items()}
    for doc_id, own in ids.items():
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]):
            piece = np.array(own[at:at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(own), zlib.crc32(piece))
            at += r["length"]
        assert at == len(own)
    windows = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == windows.get(r["sequence_id"], 0)
        windows[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(windows.values()) <= 2048 and len(windows) == -(-sum(map(len, ids.values())) // 2048)


def test_near_copies(spark, tables):
    prints = {}
    for doc_id, text in TEXTS.items():
        words = _words(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64)
                             if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert _found(jobs.near_copies(spark, tables), "fingerprint", "component_id") == {
        i: (f"{p:016x}", least[i]) for i, p in prints.items()}


def test_exact_copies(spark, tables):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS.items()}
    groups = Counter(plain.values())
    first = {t: min(i for i in plain if plain[i] == t) for t in groups}
    columns = "keep_id", "group_size", "kept", "text_sha256"
    assert _found(jobs.exact_copies(spark, tables), *columns) == {
        i: (first[t], groups[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in plain.items()}


def test_language_model_counts(spark, tables):
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in TEXTS}
    seen = Counter(w for i, t in TEXTS.items() if not held_out[i] for w in [*_words(t), None])
    total, types = seen.total(), len(seen)
    found = _found(jobs.language_model_scores(spark, tables), "held_out", "n_tokens", "n_known",
                   "train_tokens", "base_score", "score")
    for doc_id, text in TEXTS.items():
        tokens = [*_words(text), None]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens)
        row = found[doc_id]
        assert row[:4] == (held_out[doc_id], len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert math.isclose(row[4], base, rel_tol=1e-9) and row[5] < 0


def test_licence_notices(spark, tables):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl",
               ("all", "rights", "reserved"): "reserved"}
    found = _found(jobs.licence_notices(spark, tables), "n_words", "n_base", "first_word", "last_word",
                   "base_labels")
    for doc_id, text in TEXTS.items():
        lower = re.sub("[A-Z]", lambda c: c.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        at = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
              if tuple(words[i:i + len(phrase)]) == phrase]
        places = [i for i, _ in at]
        assert found[doc_id] == (len(words), len(at), min(places, default=None), max(places, default=None),
                                 ",".join(sorted({label for _, label in at})))


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, tables):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".") if kind == "ip"),
                "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    found = _found(jobs.personal_data(spark, tables), *(f"n_{k}" for k in kinds), "base_sha256", "spans")
    for doc_id, text in TEXTS.items():
        spans = sorted((m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text or "") if right(kind, m.group()))
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        n = Counter(kind for _, _, kind, _ in spans)
        assert found[doc_id][:5] == (*(n[k] for k in kinds),
                                     hashlib.sha256(",".join(listed).encode()).hexdigest())
        assert set(listed) <= set(found[doc_id][5].split(","))
