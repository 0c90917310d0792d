"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns.
The first stage drops null and empty texts, and the second removes duplicate rows. A null language
or source is passed through, and empty input produces empty output at every stage.

Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from landledger import scratch, session
from landledger.llm import (
    contamination,
    language,
    mixing,
    near_duplicates,
    pii,
    queries,
)
from landledger.llm.expressions import unpack_row


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labeled documents and drop texts in unknown languages.

    If no document has a label, only texts that contain no letters are dropped.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return near_duplicates.deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return contamination.decontaminate(docs, queries.read(spark, sf_dir, "benchmark"))


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for modified texts."""
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    secret = queries.SURROGATE_SECRET.get(spark)
    pseudonymized = pii.pseudonymize(
        docs.select("doc_id", "text", row_without_text), secret
    )
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(pseudonymized, text=col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and add ``shard, position, epoch``."""
    return mixing.mix(docs, queries.build_source_weights(docs), queries.TRAINING_MIX)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymize_pii),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the mix, with a subfolder per shard"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config(map=session.DEFAULTS).getOrCreate()
    mix = (
        run(spark, args.inputs)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )
    mix.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
