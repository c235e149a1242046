"""Similar documents and repeated passages against direct calculations on small texts."""

import hashlib
import random
import re

import pytest

from tickflow.llm import repeated_passages, shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def varied_texts(seed: int, n: int) -> list[tuple]:
    """Made-up documents: edited copies, shared passages, blanks, nulls and repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(400)]
    write = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage, originals = write(40), [write(rng.randint(20, 90)) for _ in range(8)]
    rows = [(900, None), (901, ""), (902, " \t\n "), (903, "one two"), (904, "One  TWO"), (905, "one"), (None, "one two"), (906, "word " * 3000)]
    for doc_id in range(n):
        words = list(rng.choice(originals)) if rng.random() < 0.7 else write(rng.randint(1, 60))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words[rng.randrange(len(words)):0] = passage
        text = rng.choice([" ", "\n", "  "]).join(words)
        rows.append((doc_id, text.upper() if rng.random() < 0.1 else text))
    return [*rows, rows[-1], rows[-2]]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(lower(text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def groups(rows: list[tuple]) -> list[tuple]:
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if x == old else x for x in group]
    least = {}
    for (doc_id, _), x in zip(rows, group, strict=True):
        if doc_id is not None:
            least[x] = min(doc_id, least.get(x, doc_id))
    return [(doc_id, len(s), least.get(x)) for (doc_id, _), s, x in zip(rows, sets, group, strict=True)]


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize(("seed", "block_sets"), [(1, 4000), (2, 4000), (3, 7), (4, 20), (7, 2)])
def test_groups_match_all_pairs(spark, seed, block_sets):
    rows = varied_texts(seed, 120)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert in_order(shingle_join.similar_groups(spark, docs, 5, block_sets).collect()) == in_order(groups(rows))


def test_chains_of_shared_passages_are_split(spark):
    """Each made-up text shares one passage with the next, so that all hang together but few are similar."""
    passages = [" ".join(f"w{k}-{n}" for n in range(12)) for k in range(301)]
    rows = [(k, f"{passages[k]} {passages[k + 1]}") for k in range(300)] + [(1000 + k, f"{passages[k]} {passages[k + 1]} end") for k in range(0, 300, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert in_order(shingle_join.similar_groups(spark, docs, 5, 10).collect()) == in_order(groups(rows))

    sets = {k: {k, k + 1} for k in range(300)}
    given = spark.createDataFrame([(k, 2, sorted(x)) for k, x in sets.items()], "node long, n int, shingles array<long>")
    rare = given.selectExpr("node", "explode(shingles) shingle")
    block = given.selectExpr("0L as group", "node")
    _, left = shingle_join.deal_large_blocks(spark, given, block, rare, 10)
    assert left.count() <= 4 * 2 * len(sets)  # in pieces of ten, 30 times as many as there are sets would move twice


def test_groups_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, node string")
    assert shingle_join.similar_groups(spark, docs, 5).count() == 0


def without_repeats(rows: list[tuple]) -> list[tuple]:
    first, result = {}, []
    windows = lambda words: [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
    for doc_id, text in rows:
        for window in windows(WORD.findall(text or "")):
            if doc_id is not None:
                first[window] = min(doc_id, first.get(window, doc_id))
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k, window in enumerate(windows(words)):
            if doc_id is not None and first[window] < doc_id:
                gone.update(range(k, k + 13))
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        result.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("seed", [5, 6])
def test_repeats_match_all_windows(spark, seed):
    rows = varied_texts(seed, 120) + [(5, "another text under an id in use " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_passages.remove_repeats(docs, 5, join_all=True).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256)")
    assert in_order(found.collect()) == in_order(without_repeats(rows))


def test_repeats_keep_other_columns_and_untouched_texts(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [(1, f"a\n{passage}", "x", 7), (2, f"b {passage} c", None, None), (3, "d\n e", "y", 1), (None, None, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, n_words int")
    found = repeated_passages.remove_repeats(docs, 3)
    assert found.columns == ["doc_id", "text", "part", "n_words", "n_removed"]
    assert in_order(found.collect()) == in_order([(1, f"a\n{passage}", "x", 21, 0), (2, "b c", None, 22, 20), (3, "d\n e", "y", 2, 0), (None, None, None, 0, 0)])
    assert repeated_passages.remove_repeats(docs.limit(0), 3).count() == 0
