"""The operations of this package applied to a folder of tables.

Each function takes the session and the folder and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import (
    benchmark_leaks, centroid_clusters, host_reputation, host_rules, packing, periodic_runs, personal_data, piece_encoding,
    quality_classifier, repeated_passages, shingle_join, toxicity, vantage_search)
from tickflow.sources.tables import table

#: Where pages are blocked or allowed whatever their host's reputation.
PLACES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Characters between words.
BLANKS = " \t\n\x0b\f\r"

#: Documents with a lower quality score count as bad.
LEAST_QUALITY = 0.3
#: Documents with at least this probability count as toxic.
LEAST_TOXIC = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.similar_groups(spark, table(spark, root, "documents"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    return piece_encoding.round_trip_digests(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the others."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs, join_all=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document's tokens in sequences of at most 1024."""
    pieces = packing.tokenized_pieces(
        table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2, keep_ids=False)
    return packing.pack(spark, pieces.drop("ids"), 1024)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to block, by rules and by how many pages of their host have unwanted words in their address or are full of symbols."""
    pages = table(spark, root, "pages")
    junk = F.regexp_count("html", F.lit("[#*$%|]")) * 50 > F.length("html")
    rules = [host_reputation.Rule(place, verdict) for place, verdict in PLACES.items()]
    return host_reputation.judge(pages, host_reputation.has_unwanted_words("url") | F.coalesce(junk, F.lit(False)), rules)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document and whether it and its source pass the quality rules."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return host_rules.judge(spark, docs, host="source").drop("source")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every twentieth vector."""
    return vantage_search.nearest(table(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)


def _held_out() -> Column:
    """Whether a document is kept from training, one in five by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt from the labels of four fifths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    weights = quality_classifier.train(docs, table(spark, root, "labels").filter(~_held_out()))
    good = (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return quality_classifier.score(docs, weights).select("doc_id", _held_out().alias("held_out"), "score", good)


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is abusive in English, in another language, and at all."""
    docs = table(spark, root, "documents")
    toxic, english = F.col("toxic") == 1, F.coalesce(F.col("lang") == "en", F.lit(False))
    labels = table(spark, root, "labels").filter(~_held_out()).join(docs.select("doc_id", "lang"), "doc_id").select(
        "doc_id", (toxic & english).cast("int").alias("abusive_english"), (toxic & ~english).cast("int").alias("abusive_other"),
        toxic.cast("int").alias("toxic"))
    return toxicity.score(docs, toxicity.train(docs, labels)).select(
        "*", _held_out().alias("held_out"), (F.col("toxic") >= LEAST_TOXIC).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document: strict matches by kind, and all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs)).drop("text")
    strict = F.filter("spans", lambda x: x["strict"])
    kinds = F.transform(strict, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(strict), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How often words of each document repeat in a row, its most repetitive run, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Least first: most repeats, then the earliest, then the shortest period.
    best = F.array_min(F.transform("runs", lambda x: F.struct(-(x["length"] / x["period"]), x["start"], x["period"], x["length"])))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    words = F.regexp_replace(F.btrim("text", F.lit(BLANKS)), f"[{BLANKS}]+", " ")
    return found.select("*", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), F.col("best.length").alias("length"),
        F.col("best.period").alias("period"), F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.coalesce(words, F.lit("")), 256).alias("collapsed_sha256"))


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and a digest of the items they are from."""
    found = benchmark_leaks.find_leaks(spark, table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda total, x: total + x["until"] - x["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (F.size("leaks") > 0).alias("contaminated"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the vectors of 64 components, in steps of 1/1024, after ten rounds."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding").filter(
        (F.size("embedding") == 64) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < centroid_clusters.LARGEST / 1024)))
    points = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("point"))
    order = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    first = [row.point for row in points.orderBy(order.asc_nulls_last()).limit(8).collect()]
    found, clusters = centroid_clusters.cluster(spark, points, first, rounds=10)
    told = F.array(*(F.struct(
        F.lit(x["inertia"]).cast("long").alias("inertia"),
        F.sha2(F.lit(",".join(map(str, x["centroid"]))), 256).alias("digest")) for x in clusters)) if clusters else F.lit(None).cast("array<struct<inertia:bigint,digest:string>>")
    own = F.element_at(told, F.col("cluster") + 1)
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", own["inertia"].alias("cluster_inertia"),
        F.lit(sum(x["inertia"] for x in clusters)).cast("long").alias("inertia"), own["digest"].alias("centroid_sha256"))
