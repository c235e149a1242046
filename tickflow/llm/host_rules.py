"""Quality rules for texts, and for the hosts that they come from.

Each text is counted and put to a few rules. A host of which nearly every text
fails is not worth keeping even where a single text passes, so failures are
summed by host, shrunk, and the verdict on the host joined back to its texts.
Symbols, repeated lines and odd word lengths count against the host only.
All of it runs in built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shrinkage import lower_bound, posterior_mean, prior_strength
from tickflow.session import work_dir

BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_text(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) without the text, with the columns ``COUNTS`` and n_lines, the lines with a word.

    word_chars are code points in words, n_dup_lines lines with a word that equal
    an earlier one, and n_repeat_words the words in runs of three that occur twice
    or more. Runs are compared by 64-bit hash. Null text has no words.
    """
    kept = [name for name in docs.columns if name not in {"text", "n_lines", *COUNTS}]
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*kept, F.array_remove(F.split(text, BLANKS), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, k: F.struct(F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)).alias("run"), k.alias("at")))
    counted = split.select(
        *kept, "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.sort_array(runs).alias("runs"))
    again = F.filter("runs", lambda x, k: (x["run"] == F.get("runs", k + 1)["run"]) | (
        (k > 0) & (x["run"] == F.get("runs", F.greatest(k - 1, F.lit(0)))["run"])))
    placed = counted.withColumn("places", F.sort_array(F.transform(again, lambda x: x["at"]))).drop("runs")
    # A run covers three words, less those that the next one covers too.
    covered = F.transform("places", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - at, F.lit(3))))
    return placed.select(
        *kept, *COUNTS[:4], F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"), "n_lines")


def _speaks_against_host() -> Column:
    """Whether a text fails, has a symbol for every ten words, over 30% repeated lines, or words of under 3 or over 10 letters on average."""
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return (F.col("base_failed") | (10 * F.col("n_symbols") > F.col("n_words"))
            | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")) | ~length.between(3, 10))


def judge(spark: SparkSession, docs: DataFrame, host: str, most: float = 0.5, deviations: float = 3.0) -> DataFrame:
    """``docs`` without the text, with ``COUNTS``, base_failed, host_failure_rate and kept.

    A text fails with fewer than 50 words, or if over half of them repeat. It is
    kept if it passes and its host's failure rate doesn't exceed ``most`` by
    ``deviations`` standard deviations. That rate also counts texts with many
    symbols, repeated lines or odd word lengths. Texts of a null host are judged alone.
    Every row counts, repeated ones too. Columns of the names given are replaced.
    """
    docs = docs.drop("base_failed", "host_failure_rate", "kept", "n", "bad", "least")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = count_text(docs).withColumn("base_failed", failed)
    folder = work_dir(spark, "counted")
    counted.write.parquet(folder)
    counted = spark.read.schema(counted.schema).parquet(folder)
    hosts = counted.filter(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), F.sum(_speaks_against_host().cast("long")).alias("bad"))
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    hosts = hosts.withColumn("prior", F.lit((total[1] + 1) / (total[0] + 2) if total[0] else 0.5))
    strength = prior_strength(hosts, "n", "bad", "prior")
    rate = posterior_mean("n", "bad", "prior", strength)
    verdicts = hosts.select(host, rate.alias("host_failure_rate"), lower_bound(rate, "n", strength, deviations).alias("least"))
    passed = ~F.col("base_failed") & (F.coalesce("least", F.lit(0.0)) <= most)
    return counted.join(verdicts, host, "left").withColumn("kept", passed).drop("least", "n_lines")
