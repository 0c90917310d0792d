"""Extract the main text of web pages by removing boilerplate shared across each host.

A host's pages are tokenised into tags and words and concatenated. A suffix array finds the
substrings repeated across many distinct pages, which make up the host's template. Blocks covered
by the template are removed regardless of markup, leaving the unique content between them.

Large hosts are partitioned, with one suffix array per partition. A substring that occurs in a given
fraction of the host's pages reaches that fraction in at least one partition, so the combined
candidates contain the whole template. They are then confirmed against host-wide counts.

Repetition cannot detect adverts, comments or menus that differ on every page, so unique content is
also removed if its markup identifies it as boilerplate. Articles quote each other, so within
article markup only substrings found on nearly all of the host's pages count as template.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    nvl,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    when,
    xxhash64,
)

from landledger import scratch
from landledger.llm import batches, html_blocks
from landledger.llm.html_blocks import ARTICLE, UNMARKED
from landledger.llm.suffix_array import find_shared_runs
from landledger.llm.words import TokenizedTexts, start_offsets, window_hashes
from landledger.operators.joins import Lookup

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_PAGE_KEY = ["page_id", "url"]


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for classifying substrings and blocks as part of a host's template."""

    min_tokens: int = 5
    # Minimum number and fraction of distinct pages that must contain the substring. Both apply.
    min_pages: int = 2
    min_share: float = 0.3
    min_article_pages: int = 8
    min_article_share: float = 0.9
    # Minimum fraction of a block's words that template substrings must cover.
    min_covered: float = 0.6


def extract(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    part_pages: int = 200,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row, with one line per block.

    ``part_pages`` is an approximate limit on the pages per host partition, and ``part_bytes`` is
    an approximate limit on the HTML size per partition or task.

    Pages with no host, or from single-page hosts, are filtered by markup alone. Duplicate pages
    are counted once, but each gets its text. Null HTML and pages without main text return ''.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    df = pages.select(*_PAGE_KEY, col("html").alias("text"), host.alias("host"))
    candidates = _find_template_candidates(
        df.where("host IS NOT NULL"), config, part_pages, part_bytes
    )
    templates = _confirm_templates(
        candidates.attach(df, ["host"], salt_by=_PAGE_KEY), config
    )

    def remove_boilerplate(batch: pa.RecordBatch) -> batches.Columns:
        streams = _TokenStreams(
            map(_Page, batch["text"].to_pylist()), config.min_tokens
        )
        texts = []
        for page_index, page in enumerate(streams.pages):
            template_hashes = batch[
                "in_articles" if page.region == ARTICLE else "elsewhere"
            ][page_index]
            is_unique = (
                streams.covered_shares(page_index, template_hashes) < config.min_covered
            )
            texts.append(page.text_of(compress(page.blocks, is_unique)))
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    with_templates = templates.attach(df, ["host"], "left", salt_by=_PAGE_KEY)
    return batches.map_texts(
        with_templates, remove_boilerplate, "page_id bigint, url string, text string"
    )


def _find_template_candidates(
    df: DataFrame, config: TemplateConfig, part_pages: int, part_bytes: int
) -> Lookup:
    """Return, for each host, the hashes of substrings that are frequent in any of its partitions."""

    def find_frequent_substrings(partition: pa.Table) -> pa.Table:
        pages = sorted(
            map(_Page, partition["text"].to_pylist()), key=lambda page: page.blocks
        )
        streams = _TokenStreams(
            {page.content: page for page in pages}.values(), config.min_tokens
        )
        threshold = max(2, config.min_share * len(streams.pages))
        starts = find_shared_runs(
            streams.tokens, streams.owners, config.min_tokens, threshold
        )
        hosts = pa.repeat(partition["host"][0], len(starts))
        return pa.table({"host": hosts, "substring": streams.substrings[starts]})

    html = make_valid_utf8(nvl("text", lit("")))
    load = F.sum(octet_length(html)) / part_bytes
    n_partitions = ceil(greatest(count("*") / part_pages, load))
    host_stats, metrics = scratch.checkpoint_with_metrics(
        df.groupBy("host").agg(n_partitions.alias("n_parts"), load.alias("load")),
        n_tasks=ceil(F.sum("load")),
    )
    n_tasks = max(
        metrics["n_tasks"] or 0, df.sparkSession.sparkContext.defaultParallelism
    )
    partition_id = pmod(xxhash64(*_PAGE_KEY), nvl("n_parts", lit(1)))
    candidates = (
        Lookup.measured(host_stats.where("n_parts > 1"))
        .attach(df, ["host"], "left", salt_by=_PAGE_KEY)
        .select("host", partition_id.alias("part"), html.alias("text"))
        .repartition(n_tasks, "host", "part")
        .groupBy("host", "part")
        .applyInArrow(find_frequent_substrings, "host string, substring bigint")
    )
    sorted_hashes = sort_array(collect_set("substring"))
    return Lookup.measured(
        candidates.groupBy("host").agg(sorted_hashes.alias("candidates"))
    )


def _confirm_templates(df: DataFrame, config: TemplateConfig) -> Lookup:
    """Filter each host's ``candidates`` by page frequency into ``in_articles`` and ``elsewhere``."""

    def match_candidates(batch: pa.RecordBatch) -> batches.Columns:
        streams = _TokenStreams(
            map(_Page, batch["text"].to_pylist()), config.min_tokens
        )
        starts_by_page = map(streams.find, range(batch.num_rows), batch["candidates"])
        return {
            "host": batch["host"],
            "content": [page.content for page in streams.pages],
            "found": [
                np.unique(streams.substrings[starts]) for starts in starts_by_page
            ],
        }

    pages = batches.map_texts(
        df, match_candidates, "host string, content binary, found array<bigint>"
    )
    pages = scratch.checkpoint(
        pages.groupBy("content", "host").agg(F.max("found").alias("found"))
    )
    page_counts = Lookup.measured(
        pages.groupBy("host").agg(count("*").alias("n_pages"))
    )
    occurrences = pages.select("host", explode("found").alias("substring"))

    def collect_frequent(min_pages: int, min_share: float) -> Column:
        threshold = greatest(lit(min_pages), min_share * col("n_pages"))
        return sort_array(
            collect_list(when(col("count") >= threshold, col("substring")))
        )

    by_host = page_counts.attach(
        occurrences.groupBy("substring", "host").count(), ["host"]
    ).groupBy("host")
    return Lookup.measured(
        by_host.agg(
            collect_frequent(config.min_article_pages, config.min_article_share).alias(
                "in_articles"
            ),
            collect_frequent(config.min_pages, config.min_share).alias("elsewhere"),
        )
    )


class _Page:
    """A parsed page: its blocks and the ``region`` that contains its main text."""

    def __init__(self, html: str):
        self.blocks = list(html_blocks.blocks(html))
        self.region = max(UNMARKED, *(block.region for block in self.blocks))

    @property
    def content(self) -> bytes:
        """Deduplication digest, equal for pages that differ only outside their main region."""
        return xxhash.xxh3_128_digest(self.text_of(self.blocks).encode())

    def text_of(self, blocks: Iterable[html_blocks.Block]) -> str:
        return "\n".join(block.text for block in blocks if block.region == self.region)


class _TokenStreams:
    """The concatenated ``tokens`` of several pages, with a substring hash at each position."""

    def __init__(self, pages: Iterable[_Page], length: int):
        self.pages, self._length = list(pages), length
        segments = [
            segment
            for page in self.pages
            for tags, text, _ in page.blocks
            for segment in (tags, text)
        ]
        words = TokenizedTexts.of(pa.array(segments, pa.string()))
        n_blocks = np.array([len(page.blocks) for page in self.pages])
        self.tokens = words.ids
        self.owners = np.repeat(np.arange(len(n_blocks)), n_blocks)[words.rows // 2]
        self.substrings = window_hashes(words.hashes(), length).view(np.int64)
        self._page_starts = np.searchsorted(self.owners, np.arange(len(n_blocks) + 1))
        word_spans = np.stack([start_offsets(words.counts), np.cumsum(words.counts)])[
            :, 1::2
        ]
        self._word_spans = np.split(word_spans, np.cumsum(n_blocks), axis=1)

    def find(self, page_index: int, sorted_hashes: pa.ListScalar) -> np.ndarray:
        """Return the start positions of the page's substrings that match ``sorted_hashes``."""
        start, end = self._page_starts[page_index : page_index + 2]
        starts = np.arange(start, end - self._length + 1)
        hashes = np.asarray(
            sorted_hashes.values if sorted_hashes.is_valid else [], np.int64
        )
        page_hashes = self.substrings[starts]
        return starts[
            np.searchsorted(hashes, page_hashes)
            < np.searchsorted(hashes, page_hashes, "right")
        ]

    def covered_shares(
        self, page_index: int, sorted_hashes: pa.ListScalar
    ) -> np.ndarray:
        """Return the fraction of words covered by matching substrings in each block of the page."""
        covered = np.unique(
            self.find(page_index, sorted_hashes)[:, None] + np.arange(self._length)
        )
        starts, ends = self._word_spans[page_index]
        n_covered = np.searchsorted(covered, ends) - np.searchsorted(covered, starts)
        return n_covered / np.maximum(ends - starts, 1)
