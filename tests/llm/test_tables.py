"""Text operators over small tables with odd rows, against plain Python versions."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from castlight.llm import (exact_dedup, language, ngrams, packing, private_data, quality, simhash,
                           syncmers)

# Invented rows: nulls, empty texts, repeated rows, ties, a clashing extra column.
ROWS = [(1, "one  two\tthree", "x"), (2, "one two three", "y"), (2, "one two three", "y"),
        (3, None, None), (4, "", "x"), (5, " ", "x"), (None, "one two three", "x"),
        (6, "a b c d e f g h i j k l m n o p q r s t u v " * 40, "x"), (7, "word" * 50_000, "x")]
SCHEMA = "doc_id long, text string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("counters", [1, 1000])
def test_exact_copies(docs, none, counters):
    found = exact_dedup.copy_groups(docs, counters=counters).collect()
    groups = Counter((r["keep_id"], r["group_size"], r["kept"]) for r in found)
    assert groups == {(1, 4, True): 1, (1, 4, False): 3, (3, 2, True): 1, (3, 2, False): 1,
                      (5, 1, True): 1, (6, 1, True): 1, (7, 1, True): 1}
    left = exact_dedup.drop_copies(docs, counters=counters)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3, 5, 6, 7]
    assert exact_dedup.copy_groups(none).count() == exact_dedup.drop_copies(none).count() == 0


@pytest.mark.parametrize("longest", [simhash.LONGEST_RUN, 2])
def test_near_fingerprints_are_linked(spark, longest):
    rng = np.random.default_rng(4)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 60)]
    for _ in range(240):  # chains and dense groups around the first ones
        bits = sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 4), replace=False))
        prints.append(prints[int(rng.integers(len(prints)))] ^ bits)
    prints = sorted(set(prints))
    classes = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    def count(links):
        parent.update({p: p for p in prints})
        for a, b in links:
            parent[root(a)] = root(b)
        return {p: root(p) for p in prints}

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)  # runs go over batches
    try:
        found = count([tuple(r) for r in simhash.links(classes, longest=longest).collect()])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    plain = count([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3])
    assert len(set(zip(found.values(), plain.values()))) == len(set(plain.values()))
    assert len(set(found.values())) == len(set(plain.values()))


def test_near_copies_of_odd_rows(docs, none):
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3, 6, 7]
    assert simhash.near_copy_groups(none).count() == simhash.drop_near_copies(none).count() == 0


def test_near_copies_without_an_id_of_their_own(spark):
    # Missing and shared ids, and a row that is there twice, among copies and other texts.
    passage = " ".join(f"w{i * i % 97}" for i in range(200))
    rows = spark.createDataFrame([(None, passage, "a"), (None, passage + " ", "b"), (None, "alone", "c"),
                                  (5, "first text", "d"), (5, "another one", "e"), (5, "First text", "f"),
                                  (8, "twice here", "g"), (8, "twice here", "g")], SCHEMA)
    left = sorted(r["digest"] for r in simhash.drop_near_copies(rows).collect())
    assert len(left) == 5 and left[1] == "c" and set(left) > {"c", "e", "g"}


def test_bigram_probabilities(spark, none):
    texts = ["a b a b a c", "a b c", "b a", None, "c c c d"] * 3 + ["e f"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    model = ngrams.train(docs)
    assert (model.tokens, model.types) == (15 * 3 + 5 * 3 + 3, 7)
    vocabulary = list(ngrams.word_hashes(b"a b c d e f never-seen"))
    for before in (b"a", b"c", b"e", b"unseen"):
        first = ngrams.word_hashes(before)[0]
        tokens = [np.array([first, word]) for word in vocabulary]
        scores, _ = ngrams.token_scores(model, [*tokens, ngrams.word_hashes(b"")])
        assert math.isclose(sum(10 ** scores[1:-1:2]), 1.0, rel_tol=1e-9)
    rows = ngrams.score(docs, model).collect()
    assert len(rows) == 16 and all(r["score"] < 0 for r in rows)
    assert ngrams.score(docs, ngrams.train(none)).count() == 16


def test_quality_of_odd_rows(spark, docs, none):
    labels = spark.createDataFrame([(1, 1), (7, 0), (6, None)], "doc_id long, quality int")
    rows = quality.score(docs, labels, site=("digest", "digest")).collect()
    assert len(rows) == len(ROWS) and all(0 <= r["quality"] <= 1 for r in rows)
    assert quality.keep_good(docs, labels.limit(0), site=("digest", "digest")).count() == len(ROWS)
    assert quality.score(none, labels, site=("digest", "digest")).count() == 0


def test_junk_goes_by_row_not_by_id(spark):
    # Invented prose and symbol noise; the last rows have no id or share one.
    prose = [f"the {w} walked home and read a long book about {w}s by the fire" for w in "cat dog man fox".split()]
    noise = [f"$$$ {i} ### BUY {i} !!! @@@ {i} %%% BUY" for i in range(4)]
    rows = [(i, t, "s") for i, t in enumerate(prose[:3] + noise[:3])]
    labels = spark.createDataFrame([(i, int(i < 3)) for i in range(6)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows + [(None, noise[3], "s"), (None, prose[3], "s"),
                                         (9, noise[3], "s"), (9, prose[3], "s")], SCHEMA)
    left = quality.keep_good(docs, labels, site=("digest", "digest"))
    assert left.columns == docs.columns
    assert sorted(r["text"] for r in left.collect()) == sorted(prose + prose[3:])


def test_classifier_heeds_every_labelled_document(spark):
    hashes = F.array(*[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000 for i in range(16)])
    stats = spark.range(60_000).select(F.col("id").alias("doc_id"), hashes.alias("x"))
    labels = stats.select("doc_id", (F.col("x")[0] + F.col("x")[1] > 0.9 + F.col("x")[2] / 5)
                          .cast("int").alias("quality")).where("doc_id % 10 > 0")
    rows = stats.join(labels, "doc_id").toPandas()
    weights, share = quality._classifier(stats, labels, "quality")
    assert share == pytest.approx(rows["quality"].mean(), abs=1e-12)
    assert weights == pytest.approx(quality.fit(np.stack(rows["x"]), rows["quality"].to_numpy()), rel=1e-4)


def test_language_from_text_and_evidence(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"),
                                   (None, "en"), ("unlabelled", None)], "text string, lang string")
    model = language.train(known)
    texts = spark.createDataFrame(
        [(i, "<html>the dog and the cat</html>", True, "en", "com", "a.com") for i in range(20)]
        + [(98, "", False, "en", "com", "a.com"), (99, "der hund und die katze " * 5, False, None, None, None)],
        "id long, text string, markup boolean, declared string, suffix string, host string")
    found = {r["id"]: r["language"] for r in language.identify(texts, model).collect()}
    assert len(found) == 22 and found[0] == found[98] == "en" and found[99] == "de"


def test_language_without_knowledge_and_with_clashing_columns(spark):
    names = ["p", "prior", "above", "said", "evidence", "own", "best", "language"]
    texts = spark.createDataFrame([("der hund", False, None, None, None, *range(8)),
                                   (None, None, "en", "com", "a.com", *[None] * 8)],
                                  "text string, markup boolean, declared string, suffix string, host string, "
                                  + ", ".join(f"{n} int" for n in names))
    nothing = language.train(texts.select("text", F.lit(None).cast("string").alias("lang")))
    known = language.train(spark.createDataFrame([("der hund", "de"), ("the dog", "en")],
                                                 "text string, lang string"))
    for model, expected in ((nothing, {None}), (known, {"de", "en"})):
        found = language.identify(texts, model)
        assert found.columns == ["declared", "suffix", "host", *names[:-1], "language", "probability"]
        rows = found.collect()
        assert {r["language"] for r in rows} == expected
        assert sorted(r["p"] or 0 for r in rows) == [0, 0] and {r["best"] for r in rows} == {6, None}
    assert language.identify(texts.limit(0), known).count() == 0


def test_fingerprints(spark, docs, none):
    passage = " ".join(f"w{i * i % 97}" for i in range(60))
    rows = spark.createDataFrame([(passage, "before it " + passage + " and after")], "a string, b string")
    a, b = rows.select(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b"))).first()
    assert len(set(a) & set(b)) >= len(set(a)) - 2
    rows = docs.union(none).select(syncmers.anchors(F.col("text")).alias("a"))
    assert rows.select(F.min(F.size("a"))).first()[0] == 1
    assert none.select(syncmers.anchors(F.col("text"))).count() == 0


def _likeness(spark, *pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    rows = rows.select("i", syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    return [r[0] for r in rows.orderBy("i").select(syncmers.likeness(F.col("a"), F.col("b"))).collect()]


def test_a_text_is_like_its_beginning_at_every_length(spark):
    rng = np.random.default_rng(2)
    spaced = " ".join("".join(rng.choice(list("abdeinorstu"), rng.integers(2, 10))) for _ in range(900))
    unspaced = "".join(chr(0x4e00 + i * i % 5003) for i in range(5000))
    sizes = [50, 60, 75, 100, 200, 390, 400, 450, 599, 600, 650, 1000, 2000, 5000]
    pairs = [(text[:n], text[:n * 3 // 5]) for text in (spaced, unspaced) for n in sizes]
    found = _likeness(spark, *pairs)
    assert all(0.2 < x < 0.9 for x in found) and all(0.5 < x < 0.7 for x in found[7:14]), found


def test_personal_data(spark, docs, none):
    # The addresses and numbers are made up for the test.
    text = ("é a@b.c_x@d.e 1.2.3.4.5.6.7.8 300.1.1.1 or 4111 1111 1111 1111 +1 (293) 555-9179 @ "
            + "9" * 50_000)
    rows = spark.createDataFrame([(1, text, "")], SCHEMA)
    found = private_data.personal_data(rows).first()["base"]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found] == [
        ("email", "a@b.c"), ("email", "_x@d.e"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (293) 555-9179")]
    clean = private_data.redact(rows)
    assert clean.columns == rows.columns
    assert clean.first()["text"].startswith("é <email><email> <ip>.<ip> 300.1.1.1 or <card> <phone> @")
    assert private_data.redact(docs).exceptAll(docs).count() == 0
    assert private_data.personal_data(none).count() == 0


def test_short_and_grouped_secrets(spark):
    # All numbers and passwords are made up for the test.
    secrets = {"SSN: {}.": "123-45-6789", "my passport number is {}, he said": "C01X00T47",
               "password: {}": "hunter2", "Password = '{}'": "correcthorse",
               "IBAN {} at the bank": "DE89 3704 0044 0532 0130 00", "pwd={}": "s3cr3t!x"}
    prose = ["the key to success", "on account of rain", "a token gesture", "passport control is slow",
             "secret service", "an author writes", "forgot the password again", "key: practice"]
    texts = [a.format(b) for a, b in secrets.items()] + prose * 5
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in private_data.personal_data(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [[b] for b in secrets.values()] + [[]] * 40


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_related_texts_share_windows_in_many_shards(spark):
    rng = np.random.default_rng(5)
    topics = [[f"{a}{b}" for a in rng.choice(list("bcdfghklmnprst"), 6) for b in
               rng.choice(["ara", "elo", "imu", "ota", "une"], 5)] for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(topics[i % 40], 30)), "")
                                  for i in range(1600)], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(docs, path, window=256, shard_tokens=4000).collect()
    assert sum(r["length"] for r in rows) == sum(r["doc_tokens"] for r in rows if r["start"] == 0)
    assert {r["doc_id"] for r in rows} == set(range(1600))
    assert len({r["sequence_id"] >> 33 for r in rows}) > 15
    windows = {}
    for r in rows:
        windows.setdefault(r["sequence_id"], []).append(r["doc_id"] % 40)
    alike = [Counter(w).most_common(1)[0][1] / len(w) for w in windows.values()]
    assert np.mean(alike) > 0.7


def test_group_centres_are_means_of_all_texts(spark):
    points = np.random.default_rng(3).standard_normal((5000, packing.SKETCH)).astype(np.float32)
    centres = packing._Centres(points[:70])
    sketched = spark.createDataFrame([(bytearray(p.tobytes()),) for p in points], "sketch binary").repartition(7)
    group = centres.nearest(points)
    expected = np.array([points[group == g].sum(0) for g in np.unique(group)])
    assert np.allclose(packing._means(sketched, centres), expected, atol=1e-3)


def test_pipeline_stages_keep_their_columns(spark, tmp_path):
    docs = [(i, f"text {i} " + " ".join(f"w{i * j % 89}" for j in range(50)), "en", "s", 9)
            for i in range(1, 20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string,"
                                        " n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, str(tmp_path)).columns == frame.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 19
