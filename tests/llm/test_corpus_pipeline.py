"""What each stage of the corpus pipeline keeps, on made-up documents."""

import os
import random

import pytest

import corpus_pipeline

EXTRA = "score double, home string, repeats int, n_words string, n_removed string, n_chars int"


def documents(spark, rows: list[tuple]):
    """Rows of (doc_id, text) with columns named like those that the stages use."""
    filled = [(doc_id, text, 0.5, "h", 7, "w", "r", None if text is None else len(text)) for doc_id, text in rows]
    return spark.createDataFrame(filled, f"doc_id long, text string, {EXTRA}")


def texts(df) -> dict:
    assert all((r.score, r.home, r.repeats, r.n_words, r.n_removed) == (0.5, "h", 7, "w", "r") for r in df.collect())
    assert df.where("n_chars <> char_length(text)").count() == 0
    return {r.doc_id: r.text for r in df.collect()}


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_bad_texts_go(spark, tmp_path):
    rng = random.Random(1)
    rows = [(k, words(rng, 30) + (" fine prose" if k % 2 else " buy now")) for k in range(200)]
    docs = documents(spark, rows)
    spark.createDataFrame([(k, k % 2) for k in range(150)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert texts(kept) == {k: text for k, text in rows if k % 2}


def test_one_of_each_group_stays(spark):
    rng = random.Random(2)
    a, b = words(rng, 60), words(rng, 60)
    rows = [(5, a), (3, a + " end"), (9, f"start {a}"), (4, b), (4, b), (7, None), (8, ""), (None, a)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("text is not null").collect()) == [(0, a), (3, a + " end"), (4, b), (8, "")]
    assert kept.where("text is null").count() == 1


def test_passages_are_cut_once(spark):
    rng = random.Random(3)
    passage, own = words(rng, 20), [words(rng, 9) for _ in range(3)]
    rows = [(1, f"{own[0]} {passage}"), (2, f"{passage} {own[1]}"), (3, passage), (4, own[2]), (5, None)]
    kept = corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")
    assert texts(kept) == {1: rows[0][1], 2: own[1], 4: own[2], 5: None}


def test_personal_data_is_blanked(spark):
    rows = [(1, "write to a.b@example.org now"), (2, "nothing here"), (3, None)]
    assert texts(corpus_pipeline.blank_personal_data(spark, documents(spark, rows), "")) == {1: "write to [EMAIL] now", 2: "nothing here", 3: None}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(4)
    good, passage = [words(rng, 40) + " fine prose" for _ in range(60)], words(rng, 20)
    rows = [(k, text) for k, text in enumerate(good)] + [(100 + k, text + " end") for k, text in enumerate(good[:20])]
    rows += [(200 + k, f"{words(rng, 30)} {passage} fine prose") for k in range(5)] + [(300 + k, words(rng, 40) + " buy now") for k in range(60)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 300)) for k, _ in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(60), *range(200, 205)}
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(length for _, length in places) <= 1024 for places in sequences.values())
    assert len(sequences) <= -(-sum(r.length for r in packed) // 1024) + 1
