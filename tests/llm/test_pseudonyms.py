"""Tests that pseudonymization is format-preserving, deterministic and reversible with the key."""

import ipaddress
import itertools
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    read_sample_texts,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.feistel import permute
from tillhouse.llm.pseudonyms import pseudonymize, depseudonymize
from tillhouse.llm.queries import get_pseudonym_key, pseudonymized_documents
from tillhouse.session import materialize

# The key and all PII values are synthetic test data.
PSEUDONYM_KEY = "made-up key"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "bank_account",
    "GB82WEST12345698765432": "bank_account",
    "+1 (013) 555-0199": "phone",
    "013-555-0199": "phone",
    "+49 30 1234567": "phone",
    "+442079460000": "phone",
    "192.0.2.45": "ip_address",
    "010.200.03.255": "ip_address",
    "667-01-0001": "social_security",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "Jörg.Doe+7@mail.example.org": "email",
}
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "256.1.1.1",
    "1.2.3.4.5",
    "666-12-3456",
    "2001-02-29",
    "1899-12-31",
    "a4111111111111111",
    "version 2.0, +3 points, me@home",
]


def shape(text):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", text))


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def rewritten(spark):
    values = [*VALID_PII, *INVALID_PII]
    docs = table(
        spark, [(doc_id, f"See {value}.") for doc_id, value in enumerate(values)]
    )
    rows = pseudonymize(docs, PSEUDONYM_KEY, kinds="kinds").collect()
    return {values[row.doc_id]: (row.text[4:-1], row.kinds) for row in rows}


def test_feistel_network_permutes_mixed_radix_domain(spark):
    radices = [3, 1, 7, 10]
    domain = [list(symbols) for symbols in itertools.product(*map(range, radices))]
    domain_df = table(spark, [(symbols,) for symbols in domain], "symbols array<long>")
    permuted_df = domain_df.withColumn(
        "image", permute(F.col("symbols"), F.lit(radices), F.lit(PSEUDONYM_KEY))
    )
    inverse = permute(
        F.col("image"), F.lit(radices), F.lit(PSEUDONYM_KEY), backwards=True
    )
    rows = permuted_df.withColumn("back", inverse).collect()
    assert sorted(row.image for row in rows) == domain
    assert all(row.back == row.symbols for row in rows)
    assert sum(row.image == row.symbols for row in rows) < 8


@pytest.mark.parametrize("value", VALID_PII)
def test_replaces_valid_pii_and_preserves_format(rewritten, value):
    pseudonym, kinds = rewritten[value]
    assert (shape(pseudonym), kinds) == (shape(value), [VALID_PII[value]])
    assert pseudonym != value


@pytest.mark.parametrize("value", INVALID_PII)
def test_leaves_invalid_pii_unchanged(rewritten, value):
    assert rewritten[value] == (value, [])


def test_pseudonyms_are_valid_and_consistent_across_formats(rewritten):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in rewritten.items()}
    assert passes_luhn(pseudonyms["4111111111111111"]) and passes_luhn(
        pseudonyms["3782-822463-10005"]
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (013) 555-0199"]) == "1" + pseudonyms[
        "013-555-0199"
    ].replace("-", "")
    iban = pseudonyms["GB82WEST12345698765432"]
    assert pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "") == iban
    assert (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.45"]).version == 4
    expected_date = date.fromisoformat(pseudonyms["2000-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.2000"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/2000"], "%m/%d/%Y").date() == expected_date
    )


def test_different_keys_produce_different_pseudonyms(spark, rewritten):
    row = pseudonymize(
        table(spark, [(1, "4111111111111111")]), "another made-up key"
    ).first()
    assert row.text != rewritten["4111111111111111"][0]


def test_edge_cases_round_trip_without_python_udfs(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} 192.0.2.45"),
        (21, "; ".join([*VALID_PII, *INVALID_PII] * 3)),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    pseudonymized_df = materialize(pseudonymize(docs, PSEUDONYM_KEY))
    assert {row.doc_id for row in pseudonymized_df.exceptAll(docs).collect()} == {
        20,
        21,
    }
    restored_df = depseudonymize(pseudonymized_df, PSEUDONYM_KEY)
    assert_same_rows(restored_df, docs)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(restored_df))


def test_accepts_empty_input_and_rejects_empty_key(no_docs):
    assert pseudonymize(no_docs, PSEUDONYM_KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(no_docs, "")


def test_query_replaces_all_pii_in_sample_documents(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    result = materialize(pseudonymized_documents(spark, sample_dir))
    pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b\d{16}\b"
    for row in result.collect():
        matches = re.findall(pattern, texts[row.doc_id])
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values)
        assert not any(value in row.text for value in pii_values)
        assert pii_values or row.text == texts[row.doc_id]
    restored_df = depseudonymize(result, get_pseudonym_key(spark)).select(
        "doc_id", "text"
    )
    assert_same_rows(restored_df, texts.items())
