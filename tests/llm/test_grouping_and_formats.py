import collections
import itertools
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from corpus import no_documents, odd_documents, prose
from pyspark.sql import functions as F

from ordermart.llm import chat, simhash, url_filter, warc
from ordermart.llm.components import connected_components
from ordermart.session import work_dir
from ordermart.sinks.files import materialize


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def close_pairs(prints):
    values = np.array(prints, dtype=np.int64)
    return [(prints[i], prints[i + 1 + j]) for i in range(len(prints))
            for j in np.nonzero(np.bitwise_count((values[i + 1:] ^ values[i]).view(np.uint64)) <= 2)[0]]


def test_fingerprints_equal_brute_force():
    def slow(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    for text in (None, "", " \n", "One", "one TWO", "É a b C", prose(1, 500), prose(2, 40)):
        assert simhash.fingerprint(text) % 2**64 == slow(text)


def test_links_connect_a_crowd_of_fingerprints_like_brute_force(spark):
    draw = random.Random(5)
    centre, values = draw.getrandbits(63), {0, -1}
    while len(values) < 1500:
        values.add(centre ^ sum(1 << b for b in draw.sample(range(63), draw.choice((1, 2, 3, 4, 5)))))
    while len(values) < 2500:
        values.add(draw.getrandbits(64) - 2**63)
    prints = sorted(values)
    table = materialize(spark.createDataFrame([(v,) for v in prints], "fp long"), "test-prints")
    got = {r["node"]: r["label"] for r in connected_components(simhash.links_within(table)).collect()}
    assert {v: got.get(v, v) for v in prints} == components(prints, close_pairs(prints))


def test_components_of_a_long_path_and_of_nothing(spark):
    path = spark.range(150).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(path).collect()} == {(n, 0) for n in range(151)}
    assert connected_components(path.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    groups = simhash.near_duplicates(docs).collect()
    ids = collections.defaultdict(set)
    for r in groups:
        ids[r["fp"]].add(r["doc_id"])
    label = components(sorted(ids), close_pairs(sorted(ids)))
    first = {c: min((i for f in ids if label[f] == c for i in ids[f] if i is not None), default=None) for c in label.values()}
    assert len(groups) == docs.count() and all(r["component_id"] == first[label[r["fp"]]] for r in groups)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(first)
    assert simhash.drop_near_duplicates(no_documents(spark)).count() == 0


def test_longest_address_entry_wins(spark):
    entries = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "bad.example"), ("allow", "bad.example/ok/")]
    cases = {"http://A.Example.ORG/es/x?y": ("block", "example.org/es/"), "http://example.org/en/12/3": ("block", "example.org/en/1"),
             "http://example.org/en/2": ("allow", "org/"), "http://org": ("deny", None), "https://x.bad.example#/ok/": ("block", "bad.example"),
             "https://bad.example/ok/1": ("allow", "bad.example/ok/"), "http://notbad.example/": ("deny", None), "": ("deny", None), "a/b": ("deny", None)}
    pages = spark.createDataFrame([(u, u, "x") for u in cases] + [(None, None, None)], "page_id string, url string, host string")
    got = {r["page_id"]: (r["verdict"], r["rule"]) for r in url_filter.filter_urls(pages, entries, "deny").collect()}
    assert got == {**cases, None: ("deny", None)}
    assert url_filter.filter_urls(pages, []).where("verdict = 'allow'").count() == len(cases) + 1
    assert url_filter.filter_urls(pages.limit(0), entries).count() == 0


def test_archives_round_trip_with_revisits(spark):
    # Payloads made up to look like record ends and headers.
    tricky = ["x\r\n\r\n\r\n" * 40, "\r\n\r\n", "\r\n" * 99, "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9, "é" * 60, "", None, "short"]
    rows = [(i, f"http://h/{i} \r\nX: y", t) for i, t in enumerate(tricky * 3)] + [(None, None, tricky[0]), (3, "again", tricky[3])]
    path = work_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    records = materialize(warc.read_archives(spark, path, with_payload=True), "test-records")
    assert records.where("stored_digest <> payload_digest").count() == 0
    got = warc.resolve_revisits(records).collect()
    assert sorted(((r["page_id"], bytes(r["payload"])) for r in got), key=str) == sorted(((i, (t or "").encode()) for i, _, t in rows), key=str)
    first = {}
    for i, _, t in rows:
        first.setdefault(t or "", i)
    for r in got:
        text = bytes(r["payload"]).decode()
        repeated = len(text.encode()) >= 100 and r["page_id"] != first[text]
        assert (r["record_type"], r["original_page_id"]) == (("revisit", first[text]) if repeated else ("response", None))


def test_only_repeated_payloads_meet_their_list(spark):
    rows = spark.range(3000).selectExpr("id AS page_id", "'http://h/' || id AS url",
                                        "repeat(CASE WHEN id < 200 THEN 'p' || id % 100 ELSE 'q' || id END, 50) AS html")
    digests = rows.select(F.sha2("html", 256).alias("digest"), "page_id")
    marked = warc._mark_repeated(digests, digests.where("page_id < 100").select("digest"))
    assert marked.where("page_id < 200 AND NOT repeated").count() == 0
    assert marked.where("page_id >= 200 AND repeated").count() <= 5
    found = {r["page_id"]: r["original_id"] for r in warc.plan_records(rows).select("page_id", "original_id").collect()}
    assert found == {i: i - 100 if 100 <= i < 200 else None for i in range(3000)}


def test_conversations_round_trip_and_mask(spark):
    # Chat turns made up for this test; some look like template markers.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", " a\n\n"), (1, 2, "assistant", "<|end|>\n<|turn|>user\n<\\|x|>\\<\\\\|"), (1, 1, "assistant", " a\n\n"),
             (2, None, None, None), (2, 0, "assistant", None), (None, 0, "assistant", "é漢字 😀"), (3, 0, "a\nb<|line|>", "x" * 9000)]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer)
    rows = formatted.select("*", chat.read_turns(F.col("text")).alias("turns"), chat.read_learned(F.col("text"), F.col("loss_spans")).alias("learned")).collect()
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in rows}
    a, b = turns[1][3], turns[2][3]
    assert got == {1: ([("user", "hi"), ("assistant", a), ("assistant", a), ("assistant", b)], [a, a, b]), 2: ([("", ""), ("assistant", "")], []),
                   None: ([("assistant", "é漢字 😀")], ["é漢字 😀"]), 3: ([("a\nb<|line|>", "x" * 9000)], [])}
    assert all(len(r["loss_mask"]) == len(r["token_ids"]) and any(r["loss_mask"]) == bool(r["loss_spans"]) for r in rows)


@pytest.mark.parametrize("spans, expected", [([(2, 5)], ([0, 1, 1, 0], [(2, 5)])), ([(0, 2), (6, 8)], ([1, 0, 0, 1], [(0, 2), (6, 8)])), ([(3, 3)], ([0] * 4, []))])
def test_alignment_covers_only_what_lies_inside(spans, expected):
    mask, covered = chat.align(spans, np.array([0, 2, 4, 6]), np.array([2, 4, 6, 8]))
    assert (mask.astype(int).tolist(), covered) == expected


def test_addresses_are_judged_like_by_trying_every_entry():
    draw = random.Random(4)
    hosts, parts = ["org", "example.org", "a.example.org", "com", "b.com", ""], ["", "/", "/e", "/en", "/en/", "/en/1", "/en//", "/es/x"]
    entries = sorted({(draw.choice(["allow", "block"]), draw.choice(hosts) + draw.choice(parts[1:])) for _ in range(25)})
    root = url_filter.build_trie(entries)
    for host, path, tail in itertools.product([*hosts, "xample.org", "c.b.com"], parts, ["", "2", "/", "1/y"]):
        fitting = []
        for verdict, text in entries:
            name, slash, start = text.partition("/")
            if (host == name or host.endswith(f".{name}")) and (path + tail).startswith(slash + start):
                fitting.append((len(text), len(name), verdict == "block", text))
        found = url_filter.longest_entry(root, host, path + tail)
        assert (found and (found[0] == "block", found[1])) == (max(fitting)[2:] if fitting else None), (host, path + tail)


def test_very_long_addresses_are_judged_quickly():
    root = url_filter.build_trie([("block", "example.org/x"), ("allow", "example.org/xx/")])
    started = time.monotonic()
    for path in ("/" + "x" * 1_000_000, "/x" * 500_000):
        assert url_filter.longest_entry(root, *url_filter.split_url(f"http://example.org{path}?q"))[0] == "block"
    assert time.monotonic() - started < 1
