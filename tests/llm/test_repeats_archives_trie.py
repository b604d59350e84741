"""Runs of words, web archives and the prefix trie, against plain versions."""

import base64
import hashlib
import random
from collections import defaultdict

from castlight.llm import jobs, periodic, prefix_trie, warc


def _plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            part = words[start:start + length]
            if length >= max(6, 4 * q) and not any(
                    part[r:] == part[:-r] for r in range(1, q)):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive_texts(n):
    """Made-up texts of few different words, most of them periodic towards the end."""
    rng = random.Random(7)
    for _ in range(n):
        words = rng.choices("abcdefg"[:rng.choice([1, 2, 3, 7])], k=rng.randint(0, 50))
        if words and rng.random() < 0.7:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randint(3, 9)
            words = [w if i < start else words[start + (i - start) % period]
                     for i, w in enumerate(words)]
        yield " ".join(words)


def test_runs_equal_a_plain_search(spark):
    texts = [*_repetitive_texts(400), None, "", " \t\n ", "word" * 10_000, "a " * 50_000]
    docs = spark.createDataFrame([(i if i % 50 else None, t, [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs array<int>")
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        words = (text or "").split()
        runs = [(0, 50_000, 1)] if len(words) > 1000 else _plain_runs(words)
        again = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_repeated_stretches_names_the_most_repetitive_run(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b y c c c c c c c"), (2, None)],
                                 "doc_id long, text string")
    one, two = jobs.repeated_stretches(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 10, 7, 1, 7000)
    assert one["runs_sha256"] == hashlib.sha256(b"1,8,2\n10,7,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"x a b y c").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(two) == (2, 0, None, None, None, None, nothing, nothing)


# Invented pages: equal and empty payloads, nulls, a repeated row, odd addresses.
PAGES = [(5, "http://www.b.example/x", "same", 9), (3, "https://b.example:443/X#top", "same", 9),
         (4, "http://a.example", None, 9), (6, "http://a.example/?q", "", 9),
         (7, None, "alone é", 9), (7, None, "alone é", 9), (None, "http://[broken", "same", 9),
         (8, "http://a.example/two\r\nlines", "x" * 300_000, None)]


def test_archives_keep_every_page(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, row int")
    folder, archives = warc.write_archives(pages)
    rows = warc.capture_index(folder, archives, part_captures=3).orderBy("part", "place").collect()
    keys = [(r["url_key"], r["captured_at"], r["page_id"] is None, r["page_id"]) for r in rows]
    assert keys == sorted(keys) and len({r["part"] for r in rows}) > 1
    payloads = {page_id: (html or "").encode() for page_id, _, html, _ in PAGES}
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in rows) == [
        (0, "revisit", 3), (3, "response", None), (4, "response", None), (5, "revisit", 3),
        (6, "revisit", 4), (7, "response", None), (7, "revisit", 7), (8, "response", None)]
    for r in rows:
        payload = payloads[r["page_id"]]
        assert r["payload_bytes"] == len(payload)
        assert base64.b32decode(r["payload_digest"]) == hashlib.sha1(payload).digest()
    assert warc.capture_index(*warc.write_archives(pages.limit(0))).count() == 0
    short = warc.capture_index(*warc.write_archives(pages, least_revisit=100))
    assert short.where("record_type = 'revisit'").count() == 0


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(3)
    for n in (0, 1, 2, 5, 8):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(n)]
        assert list(warc.LoserTree(list(map(iter, runs)))) == sorted(x for run in runs for x in run)


def _plain_trie(convs):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * size
        if node:
            children[node[:-1]].append(node)
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        yield (own[0], len(node), members[node[:-1]][0] if node else None, len(own),
               len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(5)
    convs = {c: [("user", rng.choice(["yes", "nö"])) for _ in range(rng.randint(0, 6))]
             for c in range(200)}  # invented turns
    turns = [(c, i or None, role, text, 0) for c, own in convs.items()
             for i, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(turns + [(None, 1, "user", "lost", 0)],
                                  "conv_id long, turn int, role string, text string, node int")
    ids = spark.createDataFrame([(c,) for c in [*convs, 5, None]], "conv_id long")
    for limit in (3, 1000):
        rows = prefix_trie.prefix_trie(turns, ids, limit=limit).orderBy("conv_id", "depth").collect()
        assert list(map(tuple, rows)) == sorted(_plain_trie(convs), key=lambda node: node[:2])
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_queue_spills_and_returns_every_message(tmp_path):
    rng = random.Random(1)
    queue = prefix_trie.SpillingQueue(str(tmp_path), limit=4)
    sent = defaultdict(list)
    for i in range(100):
        height, node = rng.randint(-5, 0), bytes([rng.randint(0, 2)] * 15 + [0])
        sent[height, node].append((i, 2 * i))
        queue.send((height, node, i, 2 * i))
    for key in sorted(sent):
        assert sorted(queue.take(*key)) == sent[key]
    assert not list(tmp_path.iterdir())
