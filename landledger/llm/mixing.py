"""Mix sources by target weight into shards that are each a representative sample of the mix.

1. Each source's documents form a stream of words, in a random order that repeats every epoch. The
   stream is truncated at the source's target, giving an exact quota of equal-sized blocks.
2. A binary tree allocates the quotas to shards. Each node samples its left child's blocks from its
   own without replacement, so shards are equal in size, every quota is met exactly, and a shard's
   sources have the same distribution as after a global shuffle of the blocks.
3. Shards take disjoint ranges of a permutation of each source's blocks, and shuffle their
   documents locally. No step sorts or numbers a whole source in one task.

Documents are never split, so a source misses its target by at most half a document. Documents with
no words are never sampled. A null source is treated like any other, and duplicate rows each count.
All randomness is hash-based, so reruns and task retries are deterministic. The list of sources,
like the weights it comes from, is assumed to be small: each tree node stores it as one array.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from landledger import scratch
from landledger.llm import hypergeometric
from landledger.llm.expressions import let, unpack_row, word_count
from landledger.operators.joins import Lookup

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = (1 << 61) - 1
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixConfig:
    # Output word count as a multiple of the total input word count.
    size: float = 1.0
    # Maximum number of times a document is sampled. A source's shortfall goes to the other sources.
    max_epochs: int = 2
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``shard, position, epoch``.

    ``weights`` has ``source, weight``; sources without a positive weight are excluded. Each shard
    is in a single partition, sorted by position. If several rows have the same ID, source and text,
    the remaining columns of one of them are used for all.
    """
    assignments = _assign_shards(_SourceStreams(docs, weights, config)).select(
        "key", "epoch", "shard", "order"
    )
    rows = docs.select(_row_key().alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = rows.withColumn("repeat", row_number).where("repeat = 1")
    sampled = deduplicated.join(scratch.checkpoint(assignments), "key")
    position = F.row_number().over(Window.partitionBy("shard").orderBy("order")) - 1
    with_positions = sampled.select("row", "shard", position.alias("position"), "epoch")
    return unpack_row(
        with_positions, **{name: col(name) for name in ("shard", "position", "epoch")}
    )


def report(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Report how ``mix`` samples each row: ``doc_id``, ``size`` in words, its source's size and
    ``target``, the number of words sampled (``taken``), and the assigned ``shards``."""
    streams = _SourceStreams(docs, weights, config)
    shards = sort_array(collect_list("shard")).alias("shards")
    assignments = (
        _assign_shards(streams).groupBy("origin", "offset", "size").agg(shards)
    )
    rows = streams.rows.join(assignments, ["offset", "origin", "size"], "left")
    return rows.withColumn("shards", coalesce("shards", array())).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * F.size("shards")).alias("taken"),
        "origin.source",
        "shards",
    )


def compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, given its ``source_size`` and ``weight``.

    Uses water-filling: each target is the weight times a common level, capped at ``max_epochs``
    times the size. Sources reach their cap in order of size-to-weight ratio. Capping each prefix of
    that order gives a level for the remaining sources, and the highest one uses the full budget.
    """
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, config.max_epochs * size).otherwise(0)
    global_window = Window.partitionBy(lit(0))
    ratio_window = global_window.orderBy(try_divide(size, weight), "origin")
    capped_words = (
        F.sum(cap).over(ratio_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = F.sum(weight).over(
        ratio_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = try_divide(
        config.size * F.sum(size).over(global_window) - capped_words, remaining_weight
    )
    max_level = nvl(F.max("level").over(global_window), lit(0.0))
    with_levels = sources.withColumn("level", level)
    return with_levels.withColumn("target", least(cap, weight * max_level)).drop(
        "level"
    )


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split ``origin, quota`` rows totalling ``n_blocks`` into ``shard, origin, n_blocks`` rows."""
    sorted_quotas = sort_array(collect_list(struct("origin", "quota")))
    nodes = quotas.agg(
        sorted_quotas["origin"].alias("origins"), sorted_quotas["quota"].alias("counts")
    )
    nodes = nodes.withColumns({"first": lit(0), "end": lit(n_shards)})
    blocks_per_shard, remainder = divmod(n_blocks, n_shards)

    def get_block_offset(shard: Column) -> Column:
        return shard.cast("bigint") * blocks_per_shard + least(shard, lit(remainder))

    def build_node(first: Column, end: Column, counts: Column) -> Column:
        return struct(first.alias("first"), end.alias("end"), counts.alias("counts"))

    first = col("first")
    end = col("end")
    counts = col("counts")
    midpoint = shiftright(first + end, 1)
    sampled_counts = hypergeometric.sample_multivariate(
        counts,
        get_block_offset(midpoint) - get_block_offset(first),
        xxhash64(lit(seed), first, end),
    )

    def split_node(left_counts: Column) -> Column:
        right_counts = zip_with(
            counts, left_counts, lambda count, left_count: count - left_count
        )
        return array(
            build_node(first, midpoint, left_counts),
            build_node(midpoint, end, right_counts),
        )

    children = F.filter(
        let(sampled_counts, split_node), lambda child: child["first"] < child["end"]
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select("origins", inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("first")
    leaves = nodes.select(first.alias("shard"), inline(arrays_zip("origins", "counts")))
    return leaves.toDF("shard", "origin", "n_blocks").where("n_blocks > 0")


class _SourceStreams:
    """Per-source word streams. ``rows`` holds each row's word ``offset`` within its ``origin``."""

    def __init__(self, docs: DataFrame, weights: DataFrame, config: MixConfig):
        self.recipe = config
        # Wrap the source in a struct to get a null-safe join key.
        origin = struct("source").alias("origin")
        doc_sizes = scratch.checkpoint(
            docs.select(
                _row_key().alias("key"), origin, word_count(col("text")).alias("size")
            )
        )
        source_stats = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), ceil(sqrt(F.count("*"))).alias("n_bins")
        )
        source_weights = (
            weights.where("weight > 0")
            .groupBy(origin)
            .agg(F.sum("weight").alias("weight"))
        )
        sources = compute_targets(
            source_stats.join(source_weights, "origin", "left").fillna({"weight": 0}),
            config,
        )
        quota = ceil(col("target") / config.block_words)
        self.sources = Lookup.measured(sources.withColumn("quota", quota))
        self.rows = scratch.checkpoint(
            self._with_offsets(self.sources.attach(doc_sizes, ["origin"]))
        )

    def _with_offsets(self, df: DataFrame) -> DataFrame:
        """Add word offsets, using sqrt(n) bins per n-row source to keep windows near sqrt(n) rows."""
        sort_key = xxhash64(lit(self.recipe.seed), "key")
        binned = df.withColumn("bin", pmod(sort_key, "n_bins"))
        bin_sizes = binned.groupBy("bin", "origin").agg(F.sum("size").alias("size"))
        bin_starts = bin_sizes.select(
            "bin", "origin", _exclusive_cumsum("size", ["origin"], "bin").alias("start")
        )
        offset_in_bin = _exclusive_cumsum("size", ["bin", "origin"], sort_key, "key")
        df = binned.withColumn("within", offset_in_bin).join(
            bin_starts, ["bin", "origin"]
        )
        offset = (col("start") + col("within")).alias("offset")
        return df.select("key", "origin", "size", "source_size", "target", offset)


def _assign_shards(streams: _SourceStreams) -> DataFrame:
    """Return each row once per ``epoch`` it is sampled in, with its ``shard`` and ``order``."""
    config = streams.recipe
    quotas = streams.sources.select("origin", "quota")
    n_blocks = quotas.rows.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(math.ceil(n_blocks / config.shard_blocks), 1)
    shard_quotas = split_quotas(quotas.rows, n_blocks, n_shards, config.seed)

    first_slot = _exclusive_cumsum("n_blocks", ["origin"], "shard")
    slot_ranges = scratch.checkpoint(
        shard_quotas.withColumn("first", first_slot).repartition("shard")
    )
    slots = quotas.attach(slot_ranges, ["origin"]).withColumn(
        "slot", explode(expr("sequence(first, first + n_blocks - 1)"))
    )
    shift = xxhash64(lit(config.seed), "origin")
    block = pmod(col("slot").cast("decimal(19)") * _STRIDE + shift, "quota").cast(
        "bigint"
    )
    blocks = slots.select(block.alias("block"), "origin", "shard")

    # Assign each document to the block that contains its middle word.
    epochs = explode(sequence(lit(0), lit(config.max_epochs - 1)))
    midpoint = expr("epoch * source_size + offset + size / 2")
    epoch_rows = streams.rows.where("size > 0").withColumn("epoch", epochs)
    sampled = epoch_rows.where(midpoint < col("target"))
    sort_key = xxhash64(lit(config.seed), "origin", "offset", "epoch")
    sampled = sampled.withColumns(
        {"block": floor(midpoint / config.block_words), "order": sort_key}
    )
    return sampled.join(blocks.hint("merge"), ["block", "origin"])


def _row_key() -> Column:
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("content")
    )


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], *order: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)
