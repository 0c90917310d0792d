"""Logistic regression that predicts a paragraph's licence family from its word n-grams.

No labelled data is required. Each family's examples are its reference texts, augmented with noise
and corpus text. The unknown class uses that corpus text, other licences, and hard negatives that
resemble licence notices. A quarter of the examples is held out for probability calibration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    avg,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from landledger import scratch
from landledger.llm import licence_texts
from landledger.llm.expressions import (
    nested_literal,
    create_literal_df,
    let,
    extract_terms,
    uniform,
)
from landledger.llm.licence_texts import UNKNOWN

_N_VARIANTS = 24
_WORD_DROPOUT_RATE = 0.12
_LINE_WORDS = 8
# Paragraphs matching this pattern may be licence notices, so exclude them from negative examples.
_LEGAL_WORDS = (
    r"(?i)licen[cs]|copyright|rights|rechte|droits|derechos|redistribut|permission"
)
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 5)]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-4, 5)]


@dataclass(frozen=True)
class LicenceModel:
    """Parameters of a fitted licence classifier.

    ``weights`` has one row per ``vocabulary`` n-gram and one column per family; 0 is unknown.
    The vocabulary comes from the built-in licence texts, so its size is independent of the corpus.
    """

    families: Sequence[str]
    vocabulary: Sequence[int]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def logits(self, indices: Column) -> Column:
        """Compute per-family logits from the vocabulary indices of a paragraph's n-grams."""
        weights = nested_literal(self.weights, "array<array<double>>")
        return aggregate(
            indices,
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, index: zip_with(acc, weights[index], lambda a, b: a + b),
        )


def ngrams(words: Column) -> Column:
    """Return the unigram and bigram hashes of ``words``."""
    hashes = transform(words, lambda word: xxhash64(word))
    return let(hashes, lambda unigrams: concat(unigrams, bigram_hashes(unigrams)))


def bigram_hashes(hashes: Column) -> Column:
    next_hashes = F.slice(hashes, 2, size(hashes))
    return transform(
        next_hashes, lambda next_hash, index: xxhash64(hashes[index], next_hash)
    )


def probability(logits: Column, class_logit: Column) -> Column:
    """Return the softmax probability of the class whose logit is ``class_logit``."""
    odds = transform(logits, lambda logit: exp(least(logit - class_logit, lit(700.0))))
    return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)


def train(docs: DataFrame, max_background: int = 2000) -> LicenceModel:
    """Fit and calibrate a model using at most ``max_background`` paragraphs from ``docs``."""
    references = licence_texts.list_wordings()
    families = [
        UNKNOWN,
        *sorted({reference["family"] for reference in references} - {UNKNOWN}),
    ]
    reference_df = create_literal_df(
        docs.sparkSession, references, "family string, text string"
    ).select(
        (array_position(lit(families), col("family")) - 1).cast("int").alias("label"),
        extract_terms(col("text")).alias("words"),
    )
    ngrams_df = reference_df.select(explode(ngrams(col("words"))))
    vocabulary = sorted({ngram for (ngram,) in ngrams_df.collect()})
    examples_df = _build_examples(
        reference_df, _sample_background(docs, max_background)
    )
    known_ngrams = array_intersect(
        ngrams(col("words")), nested_literal(vocabulary, "array<bigint>")
    )
    examples_df = scratch.checkpoint(
        examples_df.select("label", "held_out", known_ngrams.alias("known"))
    )

    encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "known", "features"
    )
    train_df = examples_df.where("NOT held_out").select(
        "label", col("known").cast("array<string>")
    )
    estimator = LogisticRegression(regParam=2e-4, standardization=False, tol=1e-4)
    lr_model = estimator.fit(encoder.transform(train_df))
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    model = LicenceModel(
        families, vocabulary, weights, lr_model.interceptVector.toArray().tolist()
    )
    return _calibrate(model, examples_df.where("held_out"))


def _sample_background(docs: DataFrame, max_rows: int) -> list[list[str]]:
    """Sample documents by hash and return up to 100 words of one pseudorandom paragraph of each."""
    id_hash = xxhash64("doc_id")
    n_buckets = max(math.ceil(docs.count() / max_rows), 1)
    paragraph = let(
        split("text", r"\R+"), lambda arr: arr[pmod(F.hash("text"), size(arr))]
    )
    sampled_df = docs.where(id_hash % n_buckets == 0).select(
        id_hash.alias("lot"), paragraph.alias("text")
    )
    negatives_df = sampled_df.where(~col("text").rlike(_LEGAL_WORDS))
    words_df = negatives_df.select(
        "lot", F.slice(extract_terms(col("text")), 1, 100).alias("words")
    )
    return [row.words for row in words_df.orderBy("lot", "words").take(max_rows)]


def _build_examples(reference_df: DataFrame, background: list[list[str]]) -> DataFrame:
    """Build examples from background text and augmented variants of each reference text.

    Half of the variants get word dropout and a third are prefixed with background text. Long
    notices are often line-wrapped, so a quarter of their variants are cropped to a single line.
    """
    negatives = nested_literal([[], *background], "array<array<string>>")
    variant, words = col("variant"), col("words")
    seed = xxhash64(words, variant)
    skip_dropout = variant % 2 == 0
    line_start = (
        pmod(seed, greatest(size(words) - _LINE_WORDS, lit(0)) + 1).cast("int") + 1
    )
    is_wrapped = (variant % 4 == 2) & (size(words) > 2 * _LINE_WORDS)
    words = when(is_wrapped, F.slice(words, line_start, _LINE_WORDS)).otherwise(words)
    retained_words = F.filter(
        words, lambda _, i: skip_dropout | (uniform(seed, i) >= _WORD_DROPOUT_RATE)
    )
    prefix = negatives[
        when(variant % 3 == 0, pmod(seed, lit(len(background) + 1))).otherwise(0)
    ]
    variants_df = reference_df.withColumn(
        "variant", explode(lit(list(range(_N_VARIANTS))))
    )
    augmented_df = variants_df.select(
        "label", concat(prefix, retained_words).alias("words"), seed.alias("seed")
    )
    negatives_df = reference_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(negatives).alias("seed", "words"), lit(0).alias("label")
    )
    return augmented_df.unionByName(negatives_df).withColumn(
        "held_out", uniform(col("seed")) < 0.25
    )


def _calibrate(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    """Apply the temperature and unknown-class offset that minimize log loss on the holdout set."""
    vocabulary = nested_literal(model.vocabulary, "array<bigint>")
    indices = transform("known", lambda ngram: array_position(vocabulary, ngram) - 1)
    grid_df = (
        holdout_df.select(
            "label", explode(array(model.logits(indices))).alias("logits")
        )
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("offset", explode(lit(_UNKNOWN_OFFSETS)))
    )
    scaled = expr(
        "transform(logits, (logit, n) -> logit / temperature + if(n = 0, offset, 0))"
    )
    loss = let(scaled, lambda logits: -log(probability(logits, logits[col("label")])))
    losses_df = grid_df.groupBy("temperature", "offset").agg(
        F.round(avg(loss), 9).alias("loss")
    )
    temperature, offset, _ = losses_df.orderBy("loss", "temperature", "offset").first()
    intercepts = [value / temperature for value in model.intercepts]
    intercepts[0] += offset
    weights = [[value / temperature for value in row] for row in model.weights]
    return LicenceModel(model.families, model.vocabulary, weights, intercepts)
