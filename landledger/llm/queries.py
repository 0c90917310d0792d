"""Queries that run each operator with production parameters on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    length,
    lit,
    nvl,
    regexp_replace,
    row_number,
    sha2,
    trim,
)

from landledger.llm import (
    contamination,
    language,
    licence_model,
    licences,
    lm_scoring,
    main_text,
    mixing,
    near_duplicates,
    pii,
    quality,
    repeats,
)
from landledger.llm.expressions import WHITE_SPACE
from landledger.settings import Setting

# HMAC secret for surrogates. The default allows dictionary attacks, so override it for real data.
SURROGATE_SECRET = Setting("spark.landledger.surrogateSecret", "not-a-secret")
TRAINING_MIX = mixing.MixConfig(size=1.5, max_epochs=2)

_WEIGHT_CYCLE = [5, 2, 1]


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    verdicts = quality.evaluate_quality(read(spark, data_dir))
    return verdicts.select(
        "doc_id", *quality.COUNT_COLUMNS[:5], "base_failed", "kept", "failed_signals"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its personal data replaced by surrogates."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return pii.pseudonymize(docs, SURROGATE_SECRET.get(spark))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text, training on the two thirds that are not ``held_out``."""
    held_out = _in_fold(1, of=3).alias("held_out")
    docs = read(spark, data_dir).select("doc_id", held_out, "lang", "text")
    filters = language.train(docs.where("NOT held_out"))
    return language.identify(docs.drop("lang"), filters).drop("text")


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families whose notices appear in each document."""
    docs = read(spark, data_dir)
    return licences.scan(docs, licence_model.train(docs))


def mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the training mix and their target shards."""
    docs = read(spark, data_dir)
    return mixing.report(docs, build_source_weights(docs), TRAINING_MIX)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = main_text.extract(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a trigram model trained on six of seven folds."""
    return lm_scoring.score(read(spark, data_dir), trains=~_in_fold(2, of=7))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return near_duplicates.classes(read(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 20+ words and hash the remaining text."""
    deduplicated = repeats.remove_repeats(
        read(spark, data_dir).select("doc_id", "text"), window=20
    )
    normalized_text = trim(regexp_replace(nvl("text", lit("")), WHITE_SPACE, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains."""
    return contamination.build_report(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def build_source_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 5, 2, 1 round-robin to the sources, in code point order with null last."""
    rank = row_number().over(
        Window.partitionBy(lit(0)).orderBy(asc_nulls_last("source"))
    )
    weight = lit(_WEIGHT_CYCLE)[(rank - 1) % len(_WEIGHT_CYCLE)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
