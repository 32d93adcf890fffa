import hashlib
import math
import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from corpus import SCHEMA

from ordermart.llm import jobs, token_alignment, token_counts, vector_clusters

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_FILE, BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))

#: Made-up texts with odd spacing, control strings, rare characters and long runs.
ODD_TEXTS = [None, "", " ", "  \n\t ", "Hello world", "hello  WORLD's it's 'S", "a\x0bb\x1cc\x85d e　f", "<|endoftext|> x<|ENDOFTEXT|>y",
             "<s> </s> <0x41> <unk>", "é ́e ÅΣΑΣ İstanbul ǅ", "日本語のテキスト。😀👩‍👩‍👧", "with ▁ a block", "\x00null\x00", "tail \n\n ",
             "x" * 3000, "ab" * 2000, "1234567890" * 50, "naïve café " * 40, " lead", "línea uno\nlínea dos\r\n\r\n", "Hello world"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1, None, "w") for i, t in enumerate(texts)], SCHEMA)


def test_token_counts_equal_those_of_encoding_whole_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_FILE)
    found = token_counts.count_tokens(documents(spark, ODD_TEXTS), WORD_FILE).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == {
        i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS)}


def test_token_counts_of_all_documents(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_FILE)
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter((d, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t in texts)
    assert Counter((r["doc_id"], r["n_tokens"]) for r in jobs.document_tokens(spark, odd).collect()) == expected


def test_token_counts_refuse_tokenizers_that_keep_white_space(spark):
    with pytest.raises(ValueError, match="white space"):
        token_counts.count_tokens(documents(spark, ["a b"]), BYTE_FILE)


def plain_alignment(texts):
    """Groups and links by walking along the bytes of both token lists of the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    alphabet = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in alphabet} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in alphabet)}
    documents_of, aligned = defaultdict(int), []
    for text in texts:
        whole = f" {text or ''}".encode()
        left = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(f" {text or ''}", add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        groups = []
        if text and all(b"".join(t for _, t in side) == whole for side in (left, right)):
            i = j = at_a = at_b = 0
            group = ([], [])
            while i < len(left) or j < len(right):
                if at_a <= at_b and i < len(left):
                    group[0].append(left[i][0])
                    at_a += len(left[i][1])
                    i += 1
                else:
                    group[1].append(right[j][0])
                    at_b += len(right[j][1])
                    j += 1
                if at_a == at_b:
                    groups.append(group)
                    group = ([], [])
        aligned.append(groups)
        for pair in {p for g in groups for p in product(*g)}:
            documents_of[pair] += 1
    highest = defaultdict(int)
    for (x, _), n in documents_of.items():
        highest[x] = max(highest[x], n)
    result = []
    for groups in aligned:
        links = [p for g in groups for p in product(*g)]
        result.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                       sum(documents_of[p] == highest[p[0]] for p in links), sum(documents_of[p] for p in links),
                       ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    return result


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


@pytest.mark.parametrize("max_pairs", [1 << 20, 0])
def test_alignment_equals_a_walk_along_the_bytes(spark, max_pairs):
    docs = documents(spark, ODD_TEXTS).repartition(3)
    found = token_alignment.align_tokenizers(docs, BYTE_FILE, PIECE_FILE, max_pairs).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in found} == dict(enumerate(plain_alignment(ODD_TEXTS)))


def test_alignment_of_all_documents(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter((r["doc_id"], *values[:-1], hashlib.sha256(values[-1].encode()).hexdigest() if values[-1] else "")
                       for r, values in zip(texts, plain_alignment([r["text"] for r in texts])))
    assert Counter(map(tuple, jobs.tokenizer_alignment(spark, odd).collect())) == expected


def test_wide_groups_link_all_their_tokens():
    a, b = np.array([1, 2, 1, 3] * 20), np.array([5, 6, 5] * 20)
    sizes_a, sizes_b = np.array([0, 3, 3, 3, 3, 3, 3]), np.array([0, 4, 4, 4, 4, 4, 4])
    b_sizes_shifted = sizes_b.copy()
    found = token_alignment.align([a[:4], a], [b[:3], b], sizes_a, b_sizes_shifted)
    assert found.count_a.tolist() == [4] * 21
    one = token_alignment.Alignment(a, b, np.zeros(80, int), np.zeros(60, int), np.array([80]), np.array([60]),
                                    np.array([0, 80]), np.array([0, 60]), np.array([0, 1]))
    _, pairs, times = token_alignment.distinct_links(one, 10)
    assert dict(zip(pairs.tolist(), times.tolist())) == Counter(int(x) * 10 + int(y) for x, y in product(a, b))


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 40, 20_000))
    places = token_alignment.PerfectHash(keys[::2])
    assert sorted(places.find(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert (places.find(keys[1::2]) == -1).all()


def plain_clusters(rows, clusters=16, rounds=3):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assign():
        return [min((sum((x - y)**2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in whole]

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, k) in zip(whole, assign()):
            members[k].append(v)
        for k, vs in members.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs)]
    last = assign()
    own = Counter()
    for distance, k in last:
        own[k] += distance
    return Counter((i, k, d, own[k], sum(own.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                   for (i, _), (d, k) in zip(whole, last))


def test_clusters_of_all_vectors(spark, odd):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    assert Counter(map(tuple, jobs.embedding_clusters(spark, odd).collect())) == plain_clusters(rows)


def test_clusters_of_odd_vectors(spark, tmp_path):
    draw = np.random.default_rng(1)
    same, far = [0.25] * 64, [900.0] * 64
    rows = [(i, draw.normal(i % 3, 0.1, 64).tolist()) for i in range(40)] + [(i, same) for i in range(40, 90)] + [
        (90, None), (91, []), (92, [0.5] * 63), (93, [0.5] * 65), (94, [0.5] * 63 + [None]), (95, [math.nan] + [0.5] * 63),
        (96, [math.inf] + [0.5] * 63), (97, far), (40, same), (41, draw.normal(0, 1, 64).tolist())]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert Counter(map(tuple, jobs.embedding_clusters(spark, str(tmp_path)).collect())) == plain_clusters(rows)


def test_clusters_without_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_clusters.cluster_vectors(empty).collect() == []


def test_only_centroids_that_a_box_rules_out_are_skipped():
    draw = np.random.default_rng(2)
    points, centroids = draw.integers(-5, 5, (50, 64)), np.stack([np.full(64, x) for x in (0, 1, 40, -60)])
    near = vector_clusters.candidates(points.min(axis=0), points.max(axis=0), centroids)
    assert near.tolist() == [0, 1]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = 1 << vector_clusters.CURVE_BITS
    cells = np.array(list(product(range(side), repeat=2)))
    keys = [k.tobytes() for k in vector_clusters.hilbert_keys(cells)]
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()
