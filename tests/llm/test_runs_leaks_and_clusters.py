"""Periodic runs, benchmark leaks and exact clusters against direct calculations on small rows."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm import benchmark_leaks, centroid_clusters, periodic_runs, queries
from tickflow.llm.texts import hash_texts


def runs_by_comparing(words: list[str], least_words: int, least_repeats: int) -> list[list[int]]:
    """Stretches in which words one period apart are equal, tried for every period in turn."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted([start, length, period] for (start, length), period in found.items())


looping = st.builds(
    lambda head, cycle, times, tail: head + (cycle * times)[:70] + tail,
    st.text("abc", max_size=8), st.text("abc", min_size=1, max_size=9), st.integers(0, 40), st.text("abc", max_size=8))


@settings(max_examples=300, deadline=None)
@given(st.lists(looping, min_size=1, max_size=4), st.sampled_from([(24, 3), (6, 3), (6, 2), (10, 4)]))
def test_runs_match_comparing_all_periods(texts, least):
    hashes, starts = hash_texts([" ".join(text).encode() for text in texts])
    want = [[int(first) + start, *rest] for first, text in zip(starts, texts, strict=False) for start, *rest in runs_by_comparing(list(text), *least)]
    assert periodic_runs.find_runs(hashes, starts, *least).tolist() == want


def test_collapsed_texts_keep_one_period_and_all_rows(spark):
    rows = [(1, "start " + "on and " * 20 + "end", "x"), (1, "start " + "on and " * 20 + "end", "x"), (2, "a\n b", None), (3, None, "y"), (None, " ", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic_runs.collapse_runs(docs).collect()), key=repr)
    run = [(1, 40, 2)]
    assert found == sorted([(1, "start on and end", 42, run)] * 2 + [(2, "a\n b", 2, []), (3, None, 0, []), (None, " ", 0, [])], key=repr)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert (digests[1].n_runs, digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 1, 40, 2, 20000)
    assert digests[3].period is None and digests[3].collapsed_sha256 == digests[None].collapsed_sha256


def leaks_by_comparing(text: str | None, items: list[tuple]) -> tuple[int, set, set]:
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x or ""))
    words, hit, ids = split(text), set(), set()
    for item, phrase in items:
        own = split(phrase)
        for first in range(max(len(own) - 10, 0) + 1 if own else 0):
            window = own[first:first + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids |= {item} - {None}
    return len(words), hit, ids


@pytest.mark.parametrize(("seed", "block_bytes", "shard"), [(1, 1 << 20, 1 << 20), (2, 900, 200), (3, 1 << 20, 126)])
def test_leaks_match_comparing_all_phrases(spark, monkeypatch, seed, block_bytes, shard):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(benchmark_leaks, "SHARD", shard)
    rng = random.Random(seed)
    write = lambda n: [rng.choice(["A", "b", "ça", "d4", "e"]) for _ in range(n)]
    items = [(str(k), ", ".join(write(rng.choice([2, 9, 10, 14, 30])))) for k in range(25)] + [("7", "b b b b b"), (None, "d4 d4 d4 d4"), ("x", None), ("y", "?!")]
    rows = [(900, None, "a"), (901, "", "b"), (902, "-- \x00", None), (None, items[0][1], "c"), (903, "a b " * 400, "d")]
    for k in range(40):
        words = write(rng.randint(0, 90))
        words[rng.randint(0, len(words)):0] = [] if rng.random() < 0.5 else [rng.choice(items[:25])[1].upper()]
        rows.append((k, rng.choice([" ", "_", "\n"]).join(words), "other"))
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, leaks string").repartition(3)
    found = benchmark_leaks.find_leaks(spark, docs, spark.createDataFrame(items, "item_id string, text string"))
    got = [(r.doc_id, r.text, r.n_words, [k for a, b in r.leaks for k in range(a, b)], r.leaked_items) for r in found.collect()]
    want = [(k, text, n, sorted(hit), sorted(ids)) for k, text, _ in [*rows, rows[-1]] for n, hit, ids in [leaks_by_comparing(text, items)]]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_leaks_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_leaks.find_leaks(spark, docs, items).collect()] == [(1, "a b", 2, [], [])]
    assert benchmark_leaks.find_leaks(spark, docs.limit(0), items).count() == 0


def clusters_by_comparing(points: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for done in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if done < rounds:
            centroids = np.array([points[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    return own, distance.min(axis=1), centroids


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_match_comparing_all_centroids(spark, seed):
    rng = np.random.default_rng(seed)
    points = np.concatenate([rng.integers(-40, 40, (1, 5)) * 9 + rng.integers(-60, 60, (70, 5)) for _ in range(6)])
    points[:50] = points[0]  # copies, and equally near centroids
    first = np.concatenate([points[:2], rng.integers(-400, 400, (4, 5)), [[9000] * 5]])
    rows = [(k, x) for k, x in enumerate(points.tolist())]
    table = spark.createDataFrame([*rows, (None, rows[0][1]), (5000, None)], "id long, point array<long>").repartition(3)
    found, clusters = centroid_clusters.cluster(spark, table, first.tolist(), 6)
    own, distance, centroids = clusters_by_comparing(points, first, 6)
    assert sorted(map(tuple, found.collect())) == list(zip(range(len(points)), own.tolist(), distance.tolist(), strict=True))
    assert [x["centroid"] for x in clusters] == centroids.tolist()
    assert [(x["vectors"], x["inertia"]) for x in clusters] == [(int((own == k).sum()), int(distance[own == k].sum())) for k in range(len(first))]


def test_bounds_save_most_distances():
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (8, 16))
    points = np.concatenate([c + rng.integers(-90, 90, (300, 16)) for c in centres])
    history, own = points[rng.permutation(len(points))[:8]][None], np.full(len(points), -1, np.int32)
    far, seen, measured = np.zeros((len(points), 8)), np.zeros((len(points), 8), np.int32), []
    for _ in range(10):
        measured.append(centroid_clusters.reassign(points, own, far, seen, history))
        means = [points[own == k].sum(axis=0) // max((own == k).sum(), 1) for k in range(8)]
        history = np.concatenate([history, np.array(means)[None]])
    assert measured[0] == far.size
    assert sum(measured[1:]) < 0.3 * 9 * far.size


def test_clusters_of_few_and_odd_vectors(spark, tmp_path):
    rows = [(k, [0.01 * k] * 64) for k in range(3)] + [(10, None), (11, [1.0] * 63), (12, [float("nan")] * 64), (13, [None] * 64), (14, [float("inf")] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.clustered_vectors(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in found) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.clustered_vectors(spark, f"{tmp_path}/none").count() == 0
