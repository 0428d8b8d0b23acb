"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Hashable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tasks import sanitize_text

MAX_LABELS = 1_000


@dataclass(frozen=True)
class LabelledSample:
    """Deduplicated texts with their ids and labels, plus per-label row counts before sampling."""

    ids: list[int]
    texts: list[str]
    labels: list[Hashable]
    population: dict[Hashable, int]


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> LabelledSample:
    """Sample untruncated texts, splitting the `max_docs` and `max_bytes` limits evenly by label.

    `labels` has `doc_id` and `label`; rows with a null in either are ignored. Documents are sampled
    by a hash of their id, so the result does not depend on how the tables are partitioned.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    population = dict(
        valid_labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(population) > min(MAX_LABELS, max_docs):
        raise ValueError(
            f"There are more than {min(MAX_LABELS, max_docs)} different labels."
        )
    if not population:
        return LabelledSample([], [], [], {})
    docs_per_label = max_docs // len(population)
    bytes_per_label = max_bytes // len(population)

    # Downsample each label to about twice its quota first, so no task has to rank all its rows.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    label_counts = F.create_map(
        *(F.lit(part) for entry in population.items() for part in entry)
    )
    candidates = valid_labels.where(
        sample_key < 2 * docs_per_label / label_counts[F.col("label")]
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    sampled_labels = candidates.withColumn("place", rank).where(
        F.col("place") <= docs_per_label
    )

    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    grouped = texts.groupBy("label", sanitize_text("text").alias("text"))
    deduplicated = grouped.agg(F.min("place"), F.min_by("doc_id", "place"))
    deduplicated = deduplicated.toDF("label", "text", "place", "doc_id")
    num_bytes = F.octet_length("text")
    window = Window.partitionBy("label").orderBy("place", "text")
    within_quota = (F.sum(num_bytes).over(window) <= bytes_per_label) & (
        F.row_number().over(window) <= docs_per_label
    )
    sample = (
        deduplicated.where(num_bytes <= bytes_per_label)
        .withColumn("fits", within_quota)
        .where("fits")
    )
    rows = sorted(sample.select("place", "label", "text", "doc_id").collect())
    columns = ([row[name] for row in rows] for name in ("doc_id", "text", "label"))
    return LabelledSample(*columns, population)
