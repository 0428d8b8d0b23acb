"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

For a small benchmark, the seed index is broadcast and matched against each document map-side.
For a large one, the seeds stay in a DataFrame and a join produces the same result:

1. A size-bounded Bloom filter drops most document seeds before the shuffle.
2. The remaining seeds are joined with the benchmark seeds. Each carries a one-byte fingerprint of
   every surrounding word, so the join itself discards matches that are only a common phrase.
3. Candidate texts are deduplicated, then verified against the benchmark items they matched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import build_bloom_filter
from tillhouse.llm.spaced_seeds import OverlapRule, SeedFilter, SeedIndex, probes
from tillhouse.llm.tasks import make_batch_udf, make_text_udf, sanitize_text
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import materialize

BLOCK_CHARACTERS = 4_000_000
# Minimum size counted per item, to account for the index overhead of short items.
_MIN_ITEM_CHARACTERS = 50
_OVERLAP_FIELDS = ("item_id", "start", "end", "n_words", "n_equal")
_OVERLAPS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}:long' for name in _OVERLAP_FIELDS)}>>"
)
_PROBES_SCHEMA = "array<struct<seed:long, around:array<tinyint>>>"


def _deduplicate_items(
    benchmark: DataFrame, block_characters: int
) -> tuple[DataFrame, int]:
    """Return materialized, distinct, non-empty items keyed by `item`, and their block count."""
    texts = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    distinct_items = texts.where(F.col("text") != "").distinct()
    items = materialize(
        distinct_items.withColumn("item", F.monotonically_increasing_id())
    )
    (n_chars,) = items.agg(
        F.sum(F.greatest(F.length("text"), F.lit(_MIN_ITEM_CHARACTERS)))
    ).first()
    return items, math.ceil((n_chars or 0) / block_characters)


def _broadcast_overlaps(items: DataFrame, rule: OverlapRule) -> Column:
    """Find overlaps in `text` using a broadcast index. The items must fit in one block."""
    index = SeedIndex(items.select("item_id", "text").collect(), rule)
    return make_text_udf(items.sparkSession, index.overlaps, _OVERLAPS_SCHEMA)("text")


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256))


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return (`digest`, `item`) pairs that share a seed and enough context words to overlap."""

    def extract_seeds(
        df: DataFrame, key: str, seed_filter: SeedFilter | None = None
    ) -> DataFrame:
        probes_udf = make_batch_udf(
            df.sparkSession,
            partial(probes, rule=rule, wanted=seed_filter),
            _PROBES_SCHEMA,
        )
        return df.select(key, F.inline_outer(probes_udf("text")))

    item_seeds = materialize(
        extract_seeds(items, "item").withColumnRenamed("around", "expected")
    )
    doc_seeds = extract_seeds(
        texts, "digest", build_bloom_filter(item_seeds, "seed").may_hold
    )
    doc_context = F.col("around")
    item_context = F.col("expected")
    positions = range(len(rule.surroundings))
    n_matches = sum(
        F.when(doc_context[i] == item_context[i], 1).otherwise(0) for i in positions
    )
    min_matches = F.least(
        F.lit(rule.window - rule.substitutions), F.size(F.array_compact(item_context))
    )
    candidates = doc_seeds.join(
        item_seeds.withColumn("needed", min_matches), "seed"
    ).where(n_matches >= F.col("needed"))
    return materialize(candidates.select("digest", "item").distinct())


def _verify_candidates(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    overlaps_type = pa.list_(pa.struct({name: pa.int64() for name in _OVERLAP_FIELDS}))
    for batch in batches:
        overlaps = []
        for text, items in zip(batch["text"], batch["items"]):
            index = SeedIndex(
                [(item["item_id"], item["text"]) for item in items.as_py()], rule
            )
            overlaps.append(index.overlaps(text.as_py()))
        yield batch.select(["digest"]).append_column(
            "overlaps", pa.array(overlaps, overlaps_type)
        )


def _find_overlaps_by_join(
    docs: DataFrame, items: DataFrame, rule: OverlapRule, n_blocks: int
) -> DataFrame:
    """Find overlaps per distinct text `digest`, collecting at most one block of items per row."""
    texts = docs.select(
        _digest("text").alias("digest"), sanitize_text("text").alias("text")
    )
    candidates = _find_candidate_pairs(texts, items, rule)
    digests = broadcast_if_small(materialize(candidates.select("digest").distinct()))
    candidate_texts = texts.join(digests, "digest", "left_semi").distinct()
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).alias("block")
    item_list = F.collect_list(F.struct("item_id", "text")).alias("items")
    grouped = (
        candidates.join(items, "item")
        .groupBy("digest", block)
        .agg(item_list)
        .join(candidate_texts, "digest")
    )
    verified = grouped.mapInArrow(
        partial(_verify_candidates, rule), f"digest binary, overlaps {_OVERLAPS_SCHEMA}"
    )
    return materialize(verified.select("digest", F.inline("overlaps")))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row (`doc_id`, `item_id`, `start`, `end`, `n_words`, `n_equal`) per overlap.

    `benchmark` must have `item_id` and `text` columns. It is broadcast if its size is at most
    `block_characters`, and joined otherwise. Offsets are in document code points, with `end`
    exclusive. Null and empty texts never match, and null IDs are preserved. Duplicate items are
    counted once, while duplicate documents are each reported. Other columns are ignored.
    """
    items, n_blocks = _deduplicate_items(benchmark, block_characters)
    if n_blocks <= 1:
        overlaps = docs.select(
            "doc_id", F.inline_outer(_broadcast_overlaps(items, rule))
        )
        return overlaps.where(F.col("start").isNotNull())
    doc_digests = docs.select("doc_id", _digest("text").alias("digest"))
    return doc_digests.join(
        _find_overlaps_by_join(docs, items, rule, n_blocks), "digest"
    ).drop("digest")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop rows whose `text` overlaps the benchmark per `find_overlaps`; keep the rest unchanged."""
    items, n_blocks = _deduplicate_items(benchmark, block_characters)
    if n_blocks <= 1:
        return docs.where(F.size(_broadcast_overlaps(items, rule)) == 0)
    contaminated = materialize(
        _find_overlaps_by_join(docs, items, rule, n_blocks).select("digest").distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated),
        _digest(docs["text"]) == contaminated["digest"],
        "left_anti",
    )
