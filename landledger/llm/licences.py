"""Detect licence notices in each paragraph and aggregate the results per document.

The classifier predicts a licence family, or ``unknown``, for each paragraph. A prediction is
confirmed if the paragraph also contains most of the bigrams of one of that family's templates.

A paragraph is a single line or several hard-wrapped lines, as in a source file header. Null and
empty texts produce no matches. IDs may be null, and duplicate rows get identical results. Ties are
broken by family, then by template, in descending code point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    nvl,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landledger import scratch
from landledger.llm import licence_texts
from landledger.llm.expressions import (
    nested_literal,
    create_literal_df,
    document_key,
    let,
    extract_terms,
)
from landledger.llm.licence_model import (
    LicenceModel,
    ngrams,
    bigram_hashes,
    probability,
)
from landledger.llm.licence_texts import UNKNOWN

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

# A line is hard-wrapped if it has a typical width, ends mid-sentence, and the next line has a word.
_FULL_LINE = r"(?:^|\n)[^\n]{49,119}[^.!?\r\n]\r?\n"
_WORDED_LINE = r"[^\p{L}\p{N}\n]*+[\p{L}\p{N}]"
_PARAGRAPH_BREAK = rf"\n(?:(?<!{_FULL_LINE})|(?!{_WORDED_LINE}))"


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return a licence summary for each row: ``doc_id``; the ``family`` (or ``unknown``),
    ``probability`` and ``similarity`` of the best confirmed match; all confirmed ``families``;
    and ``n_unconfirmed``, the number of predictions not confirmed by any template."""
    confirmed = col("confirmed")
    by_document = _match_notices(docs, model).groupBy("key")
    summaries = by_document.agg(
        F.max(when(confirmed, struct("similarity", "probability", "family"))).alias(
            "best"
        ),
        sort_array(collect_set(when(confirmed, col("family")))).alias("families"),
        count_if(~confirmed).alias("n_unconfirmed"),
    )
    joined = docs.select(document_key().alias("key")).join(
        scratch.checkpoint(summaries), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        nvl("best.family", lit(UNKNOWN)).alias("family"),
        "best.probability",
        "best.similarity",
        nvl("families", array()).alias("families"),
        nvl("n_unconfirmed", lit(0)).alias("n_unconfirmed"),
    )


def find_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return the paragraphs classified as licence notices: ``doc_id``, zero-based ``paragraph``,
    ``family``, ``probability``, the closest ``template``, its ``similarity``, and ``confirmed``.
    """
    matches = _match_notices(docs, model)
    return matches.select("key.doc_id", *matches.drop("key").columns)


def _match_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    def score_template(template: Column) -> Column:
        n_shared = size(array_intersect("entries", template["entries"]))
        similarity = (n_shared / size(template["entries"])).alias("similarity")
        return struct(similarity, n_shared, template["text"].alias("template"))

    predictions = _classify(docs, model).join(
        broadcast(_build_templates(docs, model)), "family"
    )
    scored = predictions.withColumn(
        "closest", array_max(transform("templates", score_template))
    )
    return scored.select(
        "key",
        "paragraph",
        "family",
        "probability",
        "closest.template",
        "closest.similarity",
        (col("closest.similarity") >= MIN_SIMILARITY).alias("confirmed"),
    )


def _classify(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict each paragraph's licence family, dropping unknown and low-probability predictions.

    Only in-vocabulary n-grams are shuffled. A paragraph without any is treated as unknown.
    """
    vocabulary = docs.sparkSession.range(1).select(
        posexplode(nested_literal(model.vocabulary, "array<bigint>")).alias(
            "entry", "ngram"
        )
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    indexed_paragraph = posexplode(split("text", _PARAGRAPH_BREAK))
    paragraphs = keyed_docs.select("key", indexed_paragraph.alias("paragraph", "text"))
    ngram = explode(ngrams(extract_terms(col("text"))))
    features = (
        paragraphs.select("key", "paragraph", ngram.alias("ngram"))
        .join(broadcast(vocabulary), "ngram")
        .groupBy("key.text_hash", "key.doc_id", "paragraph")
        .agg(sort_array(collect_set("entry")).alias("entries"))
    )

    def predict_family(logits: Column) -> Column:
        best = array_max(arrays_zip(logits, lit(model.families)))

        def build_prediction(top_class: Column) -> Column:
            top_probability = probability(logits, top_class["logit"]).alias(
                "probability"
            )
            return array(struct(top_class["family"].alias("family"), top_probability))

        return let(best.cast("struct<logit double, family string>"), build_prediction)

    predictions = features.select(
        struct("doc_id", "text_hash").alias("key"),
        "paragraph",
        "entries",
        inline(let(model.logits(col("entries")), predict_family)),
    )
    return predictions.where(
        (col("family") != UNKNOWN) & (col("probability") >= MIN_PROBABILITY)
    )


def _build_templates(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each family's ``templates`` with the vocabulary indices of their bigrams."""
    vocabulary = nested_literal(model.vocabulary, "array<bigint>")
    bigrams = let(
        transform(extract_terms(col("text")), lambda word: xxhash64(word)),
        bigram_hashes,
    )
    indices = transform(
        bigrams, lambda bigram: (array_position(vocabulary, bigram) - 1).cast("int")
    )
    texts = create_literal_df(
        docs.sparkSession, licence_texts.list_wordings(), "family string, text string"
    )
    template = struct("text", array_distinct(indices).alias("entries"))
    return texts.groupBy("family").agg(collect_list(template).alias("templates"))
