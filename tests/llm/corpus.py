"""Small test corpora. All texts, names, numbers and keys are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ke lo mi nu ra se ti vo zu an el or".split()
# Fragments that tokenizers split differently, used to build random texts.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aé語1'.",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]

# Column names that the operators use for outputs and intermediate values.
CONFLICTING_COLUMNS = """score label count group item place data component component_id bands digest sketch
n n_tokens n_bytes language toxicity secrets kinds start end length offset piece ids sequence_id
first item_id trigram cell shard rank query_id row one other version""".split()


def prose(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a text of `n_words` random words, each with one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = prose(-1, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 ?!",
    "ÄİΣς straße ǰ J̌ é ́x 日本語　 テキスト 😀👍🏽",
    "a  \nb \n\nc\x85 \x1c d\x00e",
    "It's   they'll\r\n\r\n 'S \n",
    "one\n\n<|endoftext|> two<|endoftext|><|endoftext|> <|startoftext|> <|ENDOFTEXT|>",
    "z" * 20_000,
    LONG_TEXT,
]
# The texts above, plus a duplicate row, a duplicate id with different text, and two null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "x"),
    (4, "other"),
    (None, "nameless"),
    (None, None),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in CONFLICTING_COLUMNS that is missing from `df`."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str]:
    """Return the sample document texts keyed by `doc_id`."""
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
