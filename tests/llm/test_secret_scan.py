"""Tests that the trigram-indexed secret scan matches a brute-force regex scan."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    read_sample_texts,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.queries import secret_findings
from tillhouse.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    scan_secrets,
)
from tillhouse.llm.trigrams import MATCH_ALL, build_trigram_index, build_trigram_query
from tillhouse.session import materialize

RULES = GENERIC_RULES + FORMAT_RULES
OTHER_PATTERNS = ["a(bc|de)+f", "ab{2,5}c?d", "x[^a]yz[0-2]é.*end", "(ab){4}c"]
# All of these credentials are synthetic test data.
DOCS_WITH_SECRETS = [
    (20, "😀é PassWord = 'hunter22' and API_KEY:abcdef, apikey\": \"x1/+_.=-"),
    (21, "secret=token: abcdefgh token=short toKen=abcdefgh"),
    (22, f"token={'ab12' * 6} {'f' * 23} AKIA{'A' * 15} AKIAAKIA{'7' * 24}"),
    (
        23,
        f"-----BEGIN RSA PRIVATE KEY----- ghp_{'x' * 36} https://me:made-up@example.invalid",
    ),
    (24, f"{LONG_TEXT} passwd=at-the-end"),
    (25, "token=abcdefg " * 700),
    (25, "the same id without a secret"),
    (None, "secret: nameless"),
]


def find_spans_brute_force(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


def collect_spans(scanned_df):
    return [
        (row.doc_id, [tuple(span) for span in row.secrets])
        for row in scanned_df.collect()
    ]


def matches_trigram_query(query, text):
    term_matches = (
        t in text.lower() if isinstance(t, str) else matches_trigram_query(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


@pytest.mark.parametrize("pattern", [rule.pattern for rule in RULES] + OTHER_PATTERNS)
@settings(deadline=None, database=None, max_examples=15)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_trigram_query(build_trigram_query(pattern), text)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("abcd|x") == MATCH_ALL
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert not matches_trigram_query(
        build_trigram_query(GENERIC_RULES[0].pattern), "pass the sword"
    )


def test_scans_edge_cases_without_python_udfs(spark):
    rows = EDGE_CASE_ROWS + DOCS_WITH_SECRETS
    scanned_df = scan_secrets(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(
        collect_spans(scanned_df),
        [(doc_id, find_spans_brute_force(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))


def test_scan_tolerates_bitmap_collisions_and_avoids_shuffling_text(cluster):
    rows = [
        *DOCS_WITH_SECRETS,
        *((n, f"token={'x' * (n % 9)}" if n % 2 else "plain") for n in range(30, 300)),
    ]
    scanned_df = scan_secrets(table(cluster, rows), bitmap_words=2)
    assert_same_rows(
        collect_spans(scanned_df),
        [(doc_id, find_spans_brute_force(text)) for doc_id, text in rows],
    )
    assert "hashpartitioning" not in get_physical_plan(scanned_df)


def test_prebuilt_index_determines_candidate_documents(spark):
    docs = table(spark, DOCS_WITH_SECRETS[:3])
    rules = GENERIC_RULES[:1]
    postings = materialize(build_trigram_index(docs.where("doc_id < 22")))
    expected = [
        (20, find_spans_brute_force(DOCS_WITH_SECRETS[0][1], rules)),
        (21, []),
        (22, []),
    ]
    assert_same_rows(collect_spans(scan_secrets(docs, rules, postings)), expected)


def test_handles_empty_input_and_no_indexed_rules(spark, no_docs):
    assert scan_secrets(no_docs, GENERIC_RULES).collect() == []
    scanned_df = scan_secrets(table(spark, [(1, "0" * 24)]), GENERIC_RULES[2:])
    assert collect_spans(scanned_df) == [(1, [("hex", 0, 24)])]


def test_rejects_rule_that_matches_empty_string():
    with pytest.raises(ValueError, match="empty"):
        SecretRule("anything", "x*")


def test_query_returns_span_digest_for_every_sample_document(spark, sample_dir):
    reference_rules = [
        GENERIC_RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
        SecretRule("hex", "[0-9a-f]+", min_length=24),
    ]

    def serialize_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in read_sample_texts(sample_dir).items():
        generic_spans = find_spans_brute_force(text, reference_rules)
        counts = [
            sum(span[0] == rule.kind for span in generic_spans)
            for rule in reference_rules
        ]
        digest = hashlib.sha256(serialize_spans(generic_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, serialize_spans(find_spans_brute_force(text)))
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(secret_findings(spark, sample_dir), expected)
