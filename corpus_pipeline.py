"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Every stage except
the last preserves its input columns, regardless of their names. All stages accept nulls, duplicate
rows and empty input; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    build_checksummed_pieces,
    get_pseudonym_key,
    train_quality_model,
    read_table,
)
from tillhouse.session import build_session, scratch_folder, scratch_space
from tillhouse.sources.folders import escape_glob


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null and blank
    texts are dropped.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in every row, preserving text length and nulls."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token `ids` and position in a packed sequence.

    A null or empty text yields only the end token. Input columns other than `doc_id` are dropped.
    """
    return pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Each output is nearly as large as the corpus, so only the final one is kept after the run.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_names, final_name = (name for name, _ in STAGES)
    output_dir = scratch_folder(spark, final_name)
    with scratch_space(spark):
        stage_dirs = [
            *(scratch_folder(spark, name) for name in intermediate_names),
            output_dir,
        ]
        for (_, stage), stage_dir in zip(STAGES, stage_dirs):
            with scratch_space(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
            docs = spark.read.parquet(escape_glob(stage_dir))
    return docs


def main() -> None:
    """Clean a corpus and write it as sequences of token ids."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sequences as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
