"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

A single bucket may hold a third of the corpus, so all-pairs comparison within buckets is avoided:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader, which resolves nearly all buckets.
3. If the other members still span several components, they are regrouped by their rarest shingles
   (prefix filtering, Xiao et al., 2008). This loses no matches and separates documents that only
   share a passage. Each document is compared with the most central member of each of its groups.
4. Documents still outside a group's largest component are compared with the candidates that pass
   a positional filter on the shared shingle and a parity bitmap filter (Sandes et al., 2020).

Every match is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.expressions import bit_mask
from tillhouse.llm.superminhash import compute_band_keys, shingle_set
from tillhouse.llm.tasks import make_batch_udf, sanitize_text
from tillhouse.llm.union_find import find_components
from tillhouse.operators.joins import broadcast_if_small, allow_skew_join
from tillhouse.session import materialize

Count = int | Column
_PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings.

    Two texts match if their shingles of `words` words have a Jaccard similarity of at least
    `percent` percent. With `bands` bands of `rows` rows, a pair with similarity s shares no band
    with probability about (1 - s**rows)**bands. With the defaults, this false negative rate is 5
    in a million at the threshold and much lower above it.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle hashes of each text as signed integers."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [shingle_set(text, self.words).view(np.int64) for text in encoded]

    def sketch(self, texts: pa.Array) -> list[tuple]:
        """Return the size, digest and LSH band keys of each text's shingle set."""
        shingle_sets = [shingles.view(np.uint64) for shingles in self.sets(texts)]
        band_keys = compute_band_keys(shingle_sets, self.bands, self.rows)
        return [
            (len(s), xxh3_128_digest(s), bands)
            for s, bands in zip(shingle_sets, band_keys)
        ]

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the id pairs (`one`, `other`) whose texts meet the similarity threshold."""
        for batch in batches:
            # Cache shingle sets because a leader's text appears in many pairs.
            get_shingles, is_match = (
                lru_cache(8)(partial(shingle_set, words=self.words)),
                [],
            )
            for text_pair in zip(batch["one_text"], batch["other_text"]):
                left, right = (get_shingles(text.as_py()) for text in text_pair)
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                is_match.append(self.reaches(overlap, len(left), len(right)))
            yield batch.select(["one", "other"]).filter(pa.array(is_match, pa.bool_()))

    def reaches(
        self, overlap: Count, left_size: Count, right_size: Count
    ) -> bool | Column:
        """Check whether two sets with the given overlap and sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (`one`, `other`) whose full shingle sets meet the threshold."""
    ordered = pairs.select(F.least("one", "other"), F.greatest("one", "other")).toDF(
        "one", "other"
    )
    encoded = texts.select("doc_id", F.col("text").cast("binary"))
    text_pairs = (
        ordered.distinct()
        .join(encoded.toDF("other", "other_text"), "other")
        .join(encoded.toDF("one", "one_text"), "one")
    )
    return materialize(text_pairs.mapInArrow(config.confirm, "one long, other long"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _filter_unresolved_groups(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Keep rows whose `group` spans multiple components, adding the given per-group aggregates."""
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    groups = (
        members.groupBy("group").agg(is_mixed, *agg_exprs).where("mixed").drop("mixed")
    )
    return members.join(allow_skew_join(groups), "group")


def _parity_bitmap(shingle: Column) -> Column:
    """Aggregate shingles into a bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    bit = bit_mask(shingle)
    word = F.pmod(F.shiftright(shingle, 6), F.lit(_PARITY_WORDS))
    return F.array(
        *(F.bit_xor(F.when(word == n, bit).otherwise(0)) for n in range(_PARITY_WORDS))
    )


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each text by its rarest shingles, using each shingle as a `group` key.

    The prefix is long enough that matching texts must share a key. `rest` counts the shingles from
    the current one onwards, which bounds the overlap if it is the first shared shingle.
    `centrality` is the mean frequency of the text's shingles.
    """
    shingle_sets = make_batch_udf(texts.sparkSession, config.sets, "array<long>")(
        "text"
    )
    versioned = texts.select(
        "doc_id", "component", F.xxhash64("text").alias("version"), "text"
    )
    shingles = materialize(
        versioned.withColumn("group", F.explode_outer(shingle_sets)).drop("text")
    )
    with_counts = shingles.join(
        allow_skew_join(shingles.groupBy("group").count()), "group"
    )
    # Unique shingles would sort first and never match, so count them without collecting them.
    shared_shingle = F.when(F.col("count") > 1, F.struct("count", "group"))
    doc_stats = with_counts.groupBy("doc_id", "component", "version").agg(
        F.count("*").alias("size"),
        F.avg("count").alias("centrality"),
        _parity_bitmap(F.col("group")).alias("parity"),
        F.sort_array(F.collect_list(shared_shingle), asc=False).alias("shared"),
    )
    doc_cols = ["doc_id", "component", "size", "centrality", "parity"]
    exploded = doc_stats.select(
        *doc_cols, F.posexplode("shared.group").alias("commoner", "group")
    )
    members = exploded.select(
        "group", *doc_cols, (F.col("commoner").cast("long") + 1).alias("rest")
    )
    return materialize(
        members.where(100 * F.col("rest") >= config.percent * F.col("size"))
    )


def _filter_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep unresolved groups' members that could match the group's smallest set, adding `leader`."""
    leader = F.max(F.struct("centrality", "doc_id", "component")).alias("leader")
    unresolved = _filter_unresolved_groups(
        members, F.min("size").alias("least"), leader
    )
    may_match = config.reaches(F.col("rest"), F.col("size"), F.col("least"))
    return materialize(unresolved.where(may_match).drop("least"))


def _get_cross_component_pairs(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair members outside their group's largest component with candidates in other components."""
    component_sizes = members.groupBy("group", "component").count()
    largest = F.max(F.struct("count", "component")).component.alias("component")
    largest_components = allow_skew_join(component_sizes.groupBy("group").agg(largest))
    remaining = materialize(
        members.join(largest_components, ["group", "component"], "left_anti")
    )
    sizes = (F.col("a.size"), F.col("b.size"))
    parity_a = F.col("a.parity")
    parity_b = F.col("b.parity")
    hamming = sum(
        F.bit_count(parity_a[n].bitwiseXOR(parity_b[n])) for n in range(_PARITY_WORDS)
    )
    may_match = config.reaches(
        F.least("a.rest", "b.rest", (sum(sizes) - hamming) / 2), *sizes
    )
    is_cross_component = (F.col("a.group") == F.col("b.group")) & (
        F.col("a.component") != F.col("b.component")
    )
    pairs = remaining.alias("a").join(
        members.alias("b"), is_cross_component & may_match
    )
    return pairs.select(
        F.col("a.doc_id").alias("one"), F.col("b.doc_id").alias("other")
    )


def _resolve_components(
    ids: DataFrame, texts: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the remaining matches among the given documents and merge their components."""
    texts = materialize(
        _with_component(texts.join(ids, "doc_id", "left_semi"), components)
    )
    if texts.isEmpty():
        return components
    members = _filter_candidates(_build_prefix_index(texts, config), config)
    if members.isEmpty():
        return components
    unmerged = members.where(F.col("component") != F.col("leader.component"))
    pairs = unmerged.select(
        F.col("leader.doc_id").alias("one"), F.col("doc_id").alias("other")
    )
    if not (edges := _verify_pairs(pairs, texts, config)).isEmpty():
        components = find_components(components.union(edges))
        relabelled = _with_component(members.drop("component", "leader"), components)
        members = _filter_candidates(materialize(relabelled), config)
    edges = _verify_pairs(_get_cross_component_pairs(members, config), texts, config)
    return components if edges.isEmpty() else find_components(components.union(edges))


def _find_duplicate_components(
    banded: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return rows (`node`, `root`) for near-duplicates among documents with distinct shingle sets."""
    bucketed = banded.select("doc_id", F.explode("bands").alias("group"))
    buckets = bucketed.groupBy("group").agg(
        F.min("doc_id").alias("one"), F.count("*").alias("n")
    )
    leaders = materialize(buckets.where(F.col("n") > 1).drop("n"))
    members = materialize(
        bucketed.join(leaders, "group").where(F.col("doc_id") != F.col("one"))
    )

    candidate_ids = members.select(
        F.explode(F.array("doc_id", "one")).alias("doc_id")
    ).distinct()
    candidates = docs.join(
        broadcast_if_small(materialize(candidate_ids)), "doc_id", "left_semi"
    )
    texts = materialize(
        candidates.select("doc_id", sanitize_text("text").alias("text")).distinct()
    )
    pairs = members.select("one", F.col("doc_id").alias("other"))
    components = find_components(_verify_pairs(pairs, texts, config))
    unresolved = _filter_unresolved_groups(
        materialize(_with_component(members.drop("one"), components))
    )
    return _resolve_components(unresolved.select("doc_id"), texts, components, config)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component. A text shorter than
    the shingle size counts as one shingle. Null texts and texts without words have no shingles and
    never match. Rows with a null `doc_id` never match either, and get a null component. Rows that
    share an id are treated as one document, which can match through any of its texts. Other
    columns are ignored. Shingles are compared by their 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "struct<n_shingles:long, digest:binary, bands:array<long>>"
    sketch = make_batch_udf(docs.sparkSession, config.sketch, schema)("text").alias(
        "sketch"
    )
    sketches = materialize(docs.select("doc_id", sketch).select("doc_id", "sketch.*"))

    valid_sketches = sketches.where(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    agg_exprs = F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")
    unique_sets = materialize(valid_sketches.groupBy("digest").agg(*agg_exprs))
    members = valid_sketches.join(unique_sets, "digest").select("doc_id", "first")
    exact_edges = materialize(members.where(F.col("doc_id") != F.col("first")))
    near_edges = _find_duplicate_components(
        unique_sets.select(F.col("first").alias("doc_id"), "bands"), docs, config
    )

    components = find_components(near_edges.union(exact_edges))
    labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumnRenamed("component", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept, as are rows with distinct ids whose texts have no words.
    """
    id_counts = (
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_root = F.col("doc_id") == F.col("component_id")
    duplicates = materialize(id_counts.dropna().where(~is_root | (F.col("count") > 1)))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_root_ids = duplicates.where(is_root).select("doc_id")
    if not repeated_root_ids.isEmpty():
        rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
        by_id = rows.join(repeated_root_ids, "doc_id", "left_semi").groupBy("doc_id")
        first_rows = by_id.agg(F.min_by("row", sanitize_text("text")).alias("row"))
        deduplicated = deduplicated.unionByName(first_rows.select("row.*"))
    return deduplicated.to(docs.schema.toNullable())
