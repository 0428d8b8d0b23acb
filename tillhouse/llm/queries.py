"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_overlaps
from tillhouse.llm.language import fit_languages, identify_languages
from tillhouse.llm.multi_index import (
    build_index,
    estimate_candidates_for_recall,
    search,
)
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.packing import tokenize_and_chunk, pack_pieces
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.quality import QualityModel, fit_quality, score_quality
from tillhouse.llm.secret_scan import GENERIC_RULES, scan_secrets
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.operators.joins import join_null_safe

MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
NEIGHBOURS = 10
TARGET_RECALL = 0.96
MIN_CANDIDATES = 1000
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PSEUDONYM_KEY_SETTING = "spark.tillhouse.pseudonyms.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on an 80% split of the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the Spark config, or a public fallback suitable only for testing."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can reverse these pseudonyms.", PSEUDONYM_KEY_SETTING
    )
    return "public trial key"


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents, adding a CRC-32 checksum of each piece's token ids."""
    pieces = tokenize_and_chunk(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", checksum, "ids")


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
    )
    return F.array_join(formatted, ",")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. `held_out` marks the 20% excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic-rule spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(
            _format_spans(filter_by_kind(*generic_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 4,096 tokens and return their positions."""
    pieces = build_checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and spans. `held_out` marks the 20% excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= MIN_TOXICITY).cast("int").alias("predicted"),
        _format_spans(F.col("toxicity.spans"), "start", "end").alias("spans"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII replaced."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonymize(docs, get_pseudonym_key(spark), kinds="kinds").select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        F.array_join("kinds", ",").alias("kinds"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours (excluding self) of vectors with ids divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    num_candidates = max(
        estimate_candidates_for_recall(index, NEIGHBOURS, TARGET_RECALL), MIN_CANDIDATES
    )
    return search(
        index, vectors.where(F.col("vec_id") % 100 == 0), NEIGHBOURS, num_candidates
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group. `kept` marks the group's representative."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matched item count and spans."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end", "item_id")))
    spans_by_doc = overlaps.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    spans = F.coalesce("spans", F.array())
    return join_null_safe(
        docs.select("doc_id"), spans_by_doc, ["doc_id"], "left"
    ).select(
        "doc_id",
        (F.size(spans) > 0).alias("contaminated"),
        F.size(F.array_distinct(spans.item_id)).cast("long").alias("n_items"),
        _format_spans(spans, "item_id", "start", "end").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` marks the 25% excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~_in_fold(2, 4)))
    return identify_languages(docs, model).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        F.col("language.nearest").alias("lang_pred"),
        F.col("language.cosine").alias("score"),
        "language.rejected",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents with more than 1,024 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
