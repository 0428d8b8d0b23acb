"""Exact stratified sampling that does not depend on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.sequences import explode_range
from tillhouse.session import materialize

_SAMPLE_KEY_RANGE = 2**53


def _lot(columns: Sequence[str], duplicate_index: Column, seed: int) -> Column:
    """Hash a row's values and duplicate index to a sample key in [0, 1)."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    null_flags = [F.isnull(name) for name in columns]
    return (
        F.pmod(
            F.xxhash64(F.lit(seed), *columns, *null_flags, duplicate_index),
            F.lit(_SAMPLE_KEY_RANGE),
        )
        / _SAMPLE_KEY_RANGE
    )


def _with_sample_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's duplicate index (`_copy`) and sample key (`_lot`)."""
    # Group by a struct so that Spark cannot reuse a partitioning on a single skewed column.
    row_counts = df.groupBy(F.struct(*df.columns).alias("_row")).agg(
        F.count("*").alias("_n")
    )
    indexed = explode_range(row_counts.select("_row.*", "_n"), "_n", "_copy")
    sample_key = _lot(df.columns, F.col("_copy"), seed)
    return indexed.select(*df.columns, "_copy", sample_key.alias("_lot"))


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    downsample_factor: int,
    seed: int,
    margin: int = 32,
) -> DataFrame:
    """Sample ceil(N / `downsample_factor`) of each stratum's N rows, with `weight` summing to N.

    Rows with the lowest sample keys are selected, and each duplicate has its own key. Only about
    twice the quota plus `margin` rows are materialized and ranked. If a stratum has too few
    candidates (less than a one in a million chance), sampling retries with a larger margin. The
    margin never affects which rows are selected.

    For most rows only a fingerprint is shuffled: unique rows are filtered during the scan.
    """
    size, quota = F.col("_size"), F.col("_quota")
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("_size"))
    quotas = materialize(
        stratum_sizes.withColumn("_quota", F.ceil(size / downsample_factor))
    )
    hashed = df.withColumn("_print", F.xxhash64(*df.columns))
    hash_counts = hashed.groupBy("_print").agg(F.count("*").alias("_n"))
    duplicate_hashes = broadcast_if_small(
        materialize(hash_counts.where(F.col("_n") > 1))
    )
    annotated = join_null_safe(
        hashed.join(duplicate_hashes, "_print", "left"), quotas, strata
    )
    first_sample_key = _lot(df.columns, F.lit(1).cast("long"), seed)
    while True:
        threshold = (2 * quota + margin) / size
        prefiltered = annotated.where(
            (first_sample_key < threshold) | F.col("_n").isNotNull()
        ).select(*df.columns)
        keyed = join_null_safe(_with_sample_keys(prefiltered, seed), quotas, strata)
        candidates = materialize(keyed.where(F.col("_lot") < threshold))
        candidate_counts = join_null_safe(
            quotas, candidates.groupBy(*strata).count(), strata, "left"
        )
        if candidate_counts.where(F.zeroifnull("count") < quota).isEmpty():
            break
        margin = 8 * margin + 1
    return (
        with_row_number(candidates, strata, ["_lot", "_copy", *df.columns], "_position")
        .where(F.col("_position") <= quota)
        .select(*df.columns, (size / quota).alias("weight"))
    )
