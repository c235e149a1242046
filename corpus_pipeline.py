"""Turns a table of raw documents into packed training sequences.

The stages, in order: drop texts of low quality, keep one of each group of near
copies, cut passages that earlier documents hold, blank out personal data, and
pack the tokens. Each stage takes (spark, docs, folder of tables) and works on
what the stage before it has written.

    run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import packing, personal_data, quality_classifier, repeated_passages, shingle_join
from tickflow.llm.queries import LEAST_QUALITY, tokenizer_file
from tickflow.llm.texts import spare_name
from tickflow.session import work_dir
from tickflow.sources.tables import table


def _measured(docs: DataFrame) -> DataFrame:
    """Brings n_chars, if there is one, in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.

    Null and empty texts are scored like others. Repeated rows share their fate.
    """
    weights = quality_classifier.train(docs, table(spark, root, "labels"))
    own = spare_name(docs, "score")
    scored = quality_classifier.score(docs.withColumnRenamed("score", own), weights).filter(F.col("score") >= LEAST_QUALITY)
    return scored.drop("score").withColumnRenamed(own, "score").select(*docs.columns) if own != "score" else scored.drop("score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that are linked by similarity, keeps the one with the smallest id.

    Of rows that share an id, one stays. Rows without an id all stay, and so do null
    and blank texts, which are similar to nothing.
    """
    groups, repeats = shingle_join.similar_groups(spark, docs), spare_name(docs, "repeats")
    first = groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias(repeats))
    kept = docs.join(first, "doc_id").select(*docs.columns, repeats)
    once = kept.filter(F.col(repeats) == 1).union(kept.filter(F.col(repeats) > 1).dropDuplicates(["doc_id"]))
    return once.drop(repeats).union(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that an earlier document holds, and drops documents of which nothing is left.

    Null and blank texts stay. Rows without an id stay as they are.
    """
    counts = {name: spare_name(docs, name) for name in ("n_words", "n_removed")}
    cut = repeated_passages.remove_repeats(docs.withColumnsRenamed(counts)).filter("n_removed = 0 or n_removed < n_words")
    kept = cut.drop(*(name for name, own in counts.items() if own != name)).withColumnsRenamed({own: name for name, own in counts.items() if own != name})
    return _measured(kept.select(*docs.columns))


def blank_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the kind of personal data in its place. All rows stay; null text stays null."""
    return _measured(personal_data.redact(docs, personal_data.train(docs)).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each piece of a document, and its place in a sequence of at most 1024 tokens.

    Null text is packed as an empty one, which has its end token only.
    """
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)
    return packing.pack(spark, pieces, 1024)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", blank_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        found = stage(spark, docs, sf_dir)
        found.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(found.schema).parquet(f"{folder}/{number}")
    return docs
