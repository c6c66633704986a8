"""Clustering, benchmark search and the conversation trie against brute-force versions, on small tables with odd rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from wxspark.llm import benchmark_text, centroids, conversation_trie


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_clusters(rows, clusters, rounds, size):
    """Every distance to every centroid, in whole numbers."""
    own = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(own, key=lambda x: sha(f"1:{x[0]}"))[:clusters]]
    assign = lambda: [min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(middle)) for _, v in own]
    for _ in range(rounds):
        found = assign()
        for k in range(len(middle)):
            members = [v for (_, v), (_, j) in zip(own, found, strict=True) if j == k]
            middle[k] = sum(members) // len(members) if members else middle[k]
    found = assign()
    sums = defaultdict(int)
    for d, k in found:
        sums[k] += d
    return sorted((i, k, d, sums[k], sum(sums.values()), sha(",".join(map(str, middle[k])))) for (i, _), (d, k) in zip(own, found, strict=True))


@pytest.mark.parametrize("size,clusters", [(8, 5), (64, 16)])
def test_clusters(spark, size, clusters):
    rng = np.random.default_rng(3)
    places = rng.standard_normal((clusters, size))
    rows = [(i, (places[i % clusters] + rng.standard_normal(size) * 0.3).round(1).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(30)]
    odd = [(900, None), (901, [1.0]), (902, [None] * size), (903, [float("nan")] * size), (904, [float("inf")] * size), (905, []), (906, [0.0] * size)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(4)
    got = centroids.cluster_vectors(table, clusters=clusters, size=size)
    assert sorted(tuple(x) for x in got.collect()) == brute_clusters(rows + odd, clusters, 3, size)
    assert centroids.cluster_vectors(table.limit(0)).count() == 0
    few = centroids.cluster_vectors(table.where("vec_id < 3"), clusters=clusters, size=size)
    assert sorted((x.vec_id, x.distance) for x in few.collect()) == [(0, 0), (1, 0), (2, 0)]


def test_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(8)
    points = rng.integers(-1000, 1000, (300, 5))
    pivots, middle = points[:6], points[200]
    pairs = centroids.pivot_pairs(pivots)
    root = lambda x: np.sqrt(centroids.squared(pivots, x).astype(float))
    bounds = centroids.lower_bounds(np.array([root(x) for x in points]), root(middle), pairs)
    exact = np.sqrt(centroids.squared(points, middle))
    assert (bounds <= exact).all() and bounds.sum() > 0.2 * exact.sum()


def lower_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_matches(docs, items, length):
    windows = defaultdict(set)
    for item, text in items:
        own = lower_words(text)
        for i in range(max(len(own) - length, 0) + 1 if own else 0):
            windows[tuple(own[i : i + length])].add(item)
    found = []
    for doc, text in docs:
        own, hit, held = lower_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    held |= windows[tuple(own[i : i + size])]
        found.append((doc, len(own), len(hit), tuple(sorted(held))))
    return sorted(found, key=str)


def test_benchmark_matches(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["a", "B", "cé", "d1", "ee"]) for _ in range(n))
    # Made-up items and documents that quote them.
    items = [(i, text(rng.randint(1, 25))) for i in range(30)] + [(40, None), (41, ""), (42, "?!"), (5, text(12)), (6, "Ä b"), (43, text(300))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, f"{text(4)}-{t}; {text(5)} {t}") for i, (_, t) in enumerate(items)] + [(203, None), (None, ""), (207, items[-1][1] * 9), (207, items[-1][1] * 9)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for length, shard, block in ((10, benchmark_text.SHARD, benchmark_text.BLOCK), (4, 50, 300)):
        got = benchmark_text.benchmark_matches(frame, bench, length, shard=shard, block=block).collect()
        found = sorted(((x.doc_id, x.n_words, x.n_hit, tuple(sorted(y["item"] for y in x["items"]))) for x in got), key=str)
        assert found == brute_matches(docs, items, length)
        texts = {i: lower_words(t) for i, t in items if i not in (5, 6)}
        own = {i: lower_words(t) for i, t in docs}
        for x in got:
            assert sum(h["stop"] - h["start"] for h in x.hits) == x.n_hit
            for y in x["items"]:
                if y["item"] in texts:
                    assert own[x.doc_id][y.start : y.start + y.words] == texts[y["item"]][y.item_start : y.item_start + y.words]
        clean = benchmark_text.drop_contaminated(frame, bench, length) if shard > 50 else frame
        assert clean.columns == frame.columns
        assert shard == 50 or clean.count() == sum(not x[2] for x in found)
    assert benchmark_text.benchmark_matches(frame.limit(0), bench).count() == 0
    assert benchmark_text.benchmark_matches(frame, bench.limit(0)).where("n_hit > 0").count() == 0


def test_longest_match_and_its_places(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, "x y " + " ".join(words[5:25]) + " z " + " ".join(words[:12]))], "doc_id long, text string")
    bench = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    row = benchmark_text.benchmark_matches(docs, bench).first()
    assert [tuple(x) for x in row["items"]] == [(9, 20, 2, 5)] and [tuple(x) for x in row.hits] == [(2, 22), (23, 35)]


def brute_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    nodes = []
    for p, own in members.items():
        children = [q for q in members if len(q) == len(p) + 1 and q[:-1] == p]
        leaves = sum(not any(r[:-1] == q for r in members if r) for q in below(p))
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q)
        ids = ",".join(map(str, sorted(ends[p])))
        nodes.append((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children), leaves, saved, sha(ids)))
    return sorted(nodes, key=str)


def test_trie(spark):
    rng = random.Random(6)
    # Made-up chats from few different turns, so that many begin alike; some are copies, one goes on for long.
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "héllo", "", None, "ok then"]))
    own = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(150)}
    own |= {5000 + 3000 * i: own[7] or [turn()] for i in range(40)}
    own |= {-3: [("user", "hi")] * 30, -4: [("user", "hi")] * 21}
    rows = [(c, None if i == 0 and c % 2 else i, role, text, "x") for c, turns in own.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "hi", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in own], "conv_id long")
    expected = brute_trie({c: tuple((r or "", t or "") for r, t in turns) for c, turns in own.items()})
    for container in (conversation_trie.CONTAINER, 20, 1):
        got = conversation_trie.prefix_trie(table, ids, container=container)
        assert sorted((tuple(x) for x in got.collect()), key=str) == expected
    assert conversation_trie.prefix_trie(table.limit(0)).count() == 0
