"""Test that the shared text splitting and hashing helpers do not lose data."""

import itertools

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tillhouse.llm.expressions import cumulative_sums
from tillhouse.llm.hashing import WORD_CHARACTER, WordSpans, lower_case, split_passages
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    BATCH_SETTING,
    make_text_udf,
    slice_by_bytes,
)

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.text("ab "), st.integers(1, 6))
def test_split_passages_is_lossless_and_respects_max_length(text, max_length):
    passages = list(split_passages(text, max_length))
    assert "".join(passages) == text and max(map(len, passages)) <= max_length


@hypothesis_settings
@given(st.lists(st.text()), st.integers(1, 300))
def test_slice_by_bytes_preserves_texts_and_order(texts, max_bytes):
    batches = slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    assert [text for batch in batches for text in batch.to_pylist()] == texts


@hypothesis_settings
@given(st.text("abİΣ語1 ,😀") | st.text())
def test_word_spans_preserve_offsets_and_hash_without_collisions(text):
    lowered = lower_case(text)
    spans = WordSpans(lowered)
    words = [lowered[start:end] for start, end in zip(spans.starts, spans.ends)]
    assert len(lowered) == len(text) and words == regex.findall(
        f"{WORD_CHARACTER}+", lowered
    )
    assert (
        len(set(zip(words, spans.hashes())))
        == len(set(words))
        == len(set(spans.hashes()))
    )


def test_cumulative_sums_carry_across_block_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 3, 4, 10)]
    df = table(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    sums = [
        row[0]
        for row in df.select(cumulative_sums(F.col("numbers"), block=3)).collect()
    ]
    assert sums == [list(itertools.accumulate(numbers)) for numbers in arrays]


def test_text_udf_decodes_invalid_utf8_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert (
        docs.select(make_text_udf(spark, str.upper, "string")("text")).first()[0]
        == "A�B"
    )


def test_text_udf_uses_small_batches_unless_session_overrides_size(spark):
    def get_max_batch_bytes(session):
        size_udf = F.arrow_udf(
            lambda batch: pa.repeat(batch.nbytes, len(batch)), "long"
        )
        df = session.range(0, 120, 1, 1).select(
            F.rpad("id", 100_000, "x").alias("text")
        )
        return df.agg(
            F.max(size_udf(make_text_udf(session, str.upper, "string")("text")))
        ).first()[0]

    session = spark.newSession()
    assert get_max_batch_bytes(session) < 1.1 * BATCH_BYTES
    session.conf.set(BATCH_SETTING, "64m")
    assert get_max_batch_bytes(session) >= 12_000_000
