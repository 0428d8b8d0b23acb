"""Finding credentials in documents through a trigram index, with built-in functions only.

Each rule's expression is turned into a trigram query. The postings of those trigrams are
intersected per document, and an expression then runs only on the documents that satisfy its query.
A rule without mandatory trigrams runs on all of them.

The candidates reach the texts as a broadcast bitmap of bounded size, so no text is ever shuffled.
A document that shares its bit with a candidate is verified too, which changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, bit_mask, cumulative_sums
from tillhouse.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    min_match_length,
    build_trigram_index,
    build_trigram_query,
)
from tillhouse.operators.joins import MAX_BROADCAST_KEYS
from tillhouse.session import materialize

_WORD = "_candidate_word"
_BITS = "_candidate_bits"


@dataclass(frozen=True)
class SecretRule:
    """The leftmost non-overlapping matches of `pattern`, in the syntax that Java and Python share.

    A match is dropped if its `group` (0: all of it) has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if min_match_length(self.pattern) == 0:
            raise ValueError(f"The pattern of {self.kind} can match an empty text.")


# Secrets that are known by their general form.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Secrets that are known by the published prefix of their format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def _word(words: int) -> Column:
    """The word of the bitmap that holds a document's bits."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(words))


def _candidate_bit(number: int) -> Column:
    """The bit of that word which makes the document a candidate for a rule."""
    return bit_mask(F.xxhash64(F.col("doc_id").cast("long"), F.lit(number)))


def _build_trigram_flags(
    postings: DataFrame, wanted: list[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """A row of flags per document that has any wanted trigram, and the test for each trigram."""
    place = F.array_position(F.lit(wanted).cast("array<string>"), F.col("trigram")) - 1
    lists = postings.where(F.col("trigram").isin(wanted)).select(
        "doc_id", place.alias("place")
    )
    names = [f"flags_{number}" for number in range(len(wanted) // 64 + 1)]
    word = F.shiftright("place", 6)
    bit = bit_mask(F.col("place"))
    flags = (
        F.bit_or(F.when(word == number, bit).otherwise(0))
        for number in range(len(names))
    )
    tests = {
        t: F.bit_get(names[at // 64], F.lit(at % 64)) == 1
        for at, t in enumerate(wanted)
    }
    return lists.groupBy("doc_id").agg(*flags).toDF("doc_id", *names), tests


def _build_candidate_bitmap(
    postings: DataFrame, queries: dict[int, TrigramQuery], words: int
) -> DataFrame:
    """A bitmap of at most `words` rows, with a bit set for each document and query it satisfies."""
    wanted = sorted(set().union(*(query.trigrams() for query in queries.values())))
    flagged, present = _build_trigram_flags(postings, wanted)
    met = (
        F.when(query.holds(present), _candidate_bit(n)).otherwise(0)
        for n, query in queries.items()
    )
    bits = reduce(Column.bitwiseOR, met, F.lit(0).cast("long"))
    marks = flagged.select(_word(words).alias(_WORD), bits.alias(_BITS)).where(
        F.col(_BITS) != 0
    )
    return materialize(marks.groupBy(_WORD).agg(F.bit_or(_BITS).alias(_BITS)))


def _find_rule_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """The rule's spans, or null if it has no match. Offsets add up the matches and the gaps."""

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = cumulative_sums(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        judged = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(number).alias("rule"),
                end.alias("end"),
            ),
        )
        return F.zip_with(
            spans, judged, lambda s, j: F.when(F.length(j) >= rule.min_length, s)
        )

    found = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return let(found, lambda matches: F.when(F.size(matches) > 0, located(matches)))


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    postings: DataFrame | None = None,
    bitmap_words: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """The rows with `secrets`: the spans (`kind`, `start`, `end`) in their whole `text`.

    Spans are ordered by start, ties as the rules are listed. Offsets are code points, the end
    exclusive. `postings` is a stored `trigram_postings` of the same documents, if there is one.
    A null or empty text has no spans. Every row is kept and judged by its own text, also if its
    `doc_id` is null or repeated. A column named `secrets` is replaced.
    """
    queries = {
        number: build_trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    postings = build_trigram_index(docs) if postings is None else postings
    bitmap = F.broadcast(_build_candidate_bitmap(postings, indexed, bitmap_words))
    by_rule = [
        F.when(
            (
                F.col(_BITS).bitwiseAND(_candidate_bit(number)) != 0
                if number in indexed
                else F.lit(True)
            ),
            _find_rule_spans(F.col("text"), rule, number),
        )
        for number, rule in enumerate(rules)
    ]
    found = F.array(*by_rule).cast(
        "array<array<struct<start:long, rule:int, end:long>>>"
    )
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    secrets = F.transform(
        F.sort_array(F.array_compact(F.flatten(F.array_compact(found)))),
        lambda s: F.struct(
            kinds[s.rule].alias("kind"), s.start.alias("start"), s.end.alias("end")
        ),
    )
    marked = (
        docs.drop(_BITS)
        .withColumn(_WORD, _word(bitmap_words))
        .join(bitmap, _WORD, "left")
    )
    return marked.withColumn("secrets", secrets).drop(_WORD, _BITS)
