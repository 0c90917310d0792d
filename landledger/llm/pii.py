"""Pseudonymize personal data with realistic surrogates.

Masks such as [EMAIL] teach a model to generate masks and lose coreference. Instead, each entity
gets a synthetic value of the same kind and format, and names keep their script and gender.

- Keyed: each surrogate is seeded by an HMAC of the value. It cannot be reversed by brute force
  without the secret, and reruns with the same secret are deterministic.
- Coreference: all mentions of a value share one surrogate, regardless of formatting or document.
  Once a text names a person, standalone mentions of their given name or surname are replaced too.
- Uniqueness: a candidate that collides with a real value in the corpus, or with another value's
  surrogate, is regenerated. Given names are permuted among themselves instead. If a format has no
  unused values left, a tag such as ``[phone-1f3a…]`` is used as a fallback.

Null texts and texts without entities are unchanged. Ids may be null or duplicated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    format_string,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from landledger import scratch
from landledger.llm import person_names
from landledger.llm.expressions import (
    nested_literal,
    document_key,
    join_by_document,
    let,
    unpack_row,
)
from landledger.llm.identifiers import IDENTIFIER_KINDS

_ENTITY_KEY = ["value", "kind"]
_SURROGATE_COLUMNS = ["surrogate", "kind"]
_WORD_START = r"(?<![\p{L}\p{N}])"
_ANY_KIND = "|".join(kind.pattern for kind in IDENTIFIER_KINDS)
_IDENTIFIER = f"{_WORD_START}(?:{_ANY_KIND})"
_IDENTIFIER_OR_WORD = f"{_WORD_START}(?:{_ANY_KIND}|({person_names.NAME_WORD}))"


def pseudonymize(docs: DataFrame, secret: str, max_attempts: int = 12) -> DataFrame:
    """Replace the entities in ``text``, and add ``n_replaced`` and sorted ``replaced_kinds``."""
    hmac_key = hashlib.sha256(secret.encode()).digest()
    mentions = scratch.checkpoint(find_mentions(docs))
    entities = mentions.where("kind IS NOT NULL")
    surrogates = assign_surrogates(
        entities.select(*_ENTITY_KEY), hmac_key, max_attempts
    )
    replaced = entities.join(surrogates, _ENTITY_KEY).withColumn(
        "mention", _render_surrogate()
    )
    all_mentions = replaced.select(*mentions.columns).unionByName(
        mentions.where("kind IS NULL")
    )
    mentions_by_doc = all_mentions.groupBy("key", "names_people").agg(
        sort_array(collect_set(struct("place", "mention", "kind"))).alias("pieces")
    )

    text = col("row.text")
    replacements = col("pieces.mention")
    gaps = when(col("names_people"), split(text, _IDENTIFIER_OR_WORD))
    gaps = gaps.otherwise(split(text, _IDENTIFIER))
    rewritten = array_join(
        zip_with(gaps, replacements, lambda gap, mention: concat_ws("", gap, mention)),
        "",
    )
    kinds = coalesce(array_compact("pieces.kind"), array())
    return unpack_row(
        join_by_document(docs, scratch.checkpoint(mentions_by_doc)),
        text=when(replacements.isNull(), text).otherwise(rewritten),
        n_replaced=size(kinds).cast("bigint"),
        replaced_kinds=sort_array(array_distinct(kinds)),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per ``mention`` with its document ``key``, ``place``, ``kind`` and ``value``.

    If a text contains person names (``names_people``), every capitalised word is included. Words
    that are not part of a name have a null ``kind``.
    """
    text = col("text")

    def build_mention(match: Column, kind: Column, has_names: bool) -> Column:
        flag = lit(has_names).alias("names_people")
        return struct(match.alias("mention"), kind.alias("kind"), flag)

    def extract_mentions(name_words: Column) -> Column:
        def classify_match(match: Column, word: Column) -> Column:
            name_kind = when(person_names.is_given_name(word), "given_name").otherwise(
                "surname"
            )
            is_name = array_contains(name_words, lower(word))
            return build_mention(
                match,
                when(word == "", _classify_mention(match)).when(is_name, name_kind),
                True,
            )

        all_matches = regexp_extract_all(text, lit(_IDENTIFIER_OR_WORD), 0)
        words = regexp_extract_all(text, lit(_IDENTIFIER_OR_WORD), 1)
        identifiers = regexp_extract_all(text, lit(_IDENTIFIER), 0)
        return when(
            size(name_words) > 0, zip_with(all_matches, words, classify_match)
        ).otherwise(
            transform(
                identifiers,
                lambda match: build_mention(match, _classify_mention(match), False),
            )
        )

    exploded = posexplode(let(person_names.extract_name_words(text), extract_mentions))
    mentions = docs.select(
        document_key().alias("key"), exploded.alias("place", "found")
    )
    mention = col("found.mention")
    values = {kind.name: kind.value_of(mention) for kind in IDENTIFIER_KINDS}
    values.update(
        given_name=lower(mention), surname=person_names.normalize_surname(mention)
    )
    return mentions.select(
        "key", "place", "found.*", _dispatch_by_kind(values).alias("value")
    )


def assign_surrogates(
    entities: DataFrame, hmac_key: bytes, max_attempts: int
) -> DataFrame:
    """Return ``value, kind, surrogate`` for each distinct entity.

    If several values generate the same candidate, it is assigned to the smallest value.
    """
    value = col("value")
    attempt = col("attempt")
    seed = col("seed")
    candidate_exprs = {kind.name: kind.draw(value, seed) for kind in IDENTIFIER_KINDS}
    candidate_exprs["given_name"] = nested_literal(
        person_names.build_given_name_mapping(hmac_key), "map<string, string>"
    )[value]
    candidate_exprs["surname"] = person_names.generate_surname(value, seed, attempt)
    candidate = _dispatch_by_kind(candidate_exprs).alias("surrogate")

    def with_seed(df: DataFrame, attempt_number: int) -> DataFrame:
        message = concat_ws(":", lit(attempt_number), "kind", "value")
        return df.withColumns(
            {"attempt": lit(attempt_number), "seed": _hmac(hmac_key, message)}
        )

    pending, metrics = scratch.checkpoint_with_metrics(
        entities.distinct(), n=count("*")
    )
    real_values = pending.where("kind != 'given_name'").select(
        value.alias("surrogate"), "kind"
    )
    assignments, n_pending = [], metrics["n"]
    while n_pending and len(assignments) < max_attempts:
        reserved = reduce(
            DataFrame.union,
            [df.select(*_SURROGATE_COLUMNS) for df in assignments],
            real_values,
        )
        candidates = scratch.checkpoint(
            with_seed(pending, len(assignments)).select(*_ENTITY_KEY, candidate)
        )
        available = candidates.join(reserved, _SURROGATE_COLUMNS, "left_anti")
        assigned, metrics = scratch.checkpoint_with_metrics(
            available.groupBy(*_SURROGATE_COLUMNS).agg(F.min("value").alias("value")),
            n=count("*"),
        )
        assignments.append(assigned)
        pending = candidates.join(assigned, _ENTITY_KEY, "left_anti")
        n_pending = n_pending - metrics["n"]
    tag = format_string("[%s-%s]", "kind", left(seed, lit(32))).alias("surrogate")
    fallbacks = (
        with_seed(pending, max_attempts)
        .select(*_ENTITY_KEY, tag)
        .where(lit(n_pending > 0))
    )
    return scratch.checkpoint(reduce(DataFrame.unionByName, assignments, fallbacks))


def _render_surrogate() -> Column:
    mention = col("mention")
    surrogate = col("surrogate")
    rendered = {kind.name: kind.render(mention, surrogate) for kind in IDENTIFIER_KINDS}
    rendered["given_name"] = person_names.match_case(mention, surrogate)
    rendered["surname"] = person_names.match_inflection(mention, surrogate)
    return when(surrogate.startswith("["), surrogate).otherwise(
        _dispatch_by_kind(rendered)
    )


def _classify_mention(mention: Column) -> Column:
    cases = [
        when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in IDENTIFIER_KINDS[:-1]
    ]
    return coalesce(*cases, lit(IDENTIFIER_KINDS[-1].name))


def _dispatch_by_kind(cases: Mapping[str, Column]) -> Column:
    return coalesce(*(when(col("kind") == name, case) for name, case in cases.items()))


def _hmac(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA-256 hex digest. The key must fit in one 64-byte block."""
    block = key.ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    digest = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, digest), 256)
