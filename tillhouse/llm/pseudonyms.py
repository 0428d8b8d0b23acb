"""Replacing personal data by pseudonyms of the same format, with built-in functions only.

A valid value is read as a mixed-radix number, permuted under a key, and written back between the
same separators. So a card number stays a valid card number and a date a real date, a text keeps
its length, equal values get equal pseudonyms in all documents, and different ones never do. There
is no lookup table and no shuffle, and the holder of the key can restore the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let
from tillhouse.llm.feistel import permute

Permutation = Callable[[Column, Column], Column]

# The days of the years 1900 to 2099 number 73,049, which is 17 times 4,297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
# The first and last character of each alphabet within which an address is permuted.
_ALPHABETS = ["09", "AZ", "az", "ÀÖ", "ØÞ", "ßö", "øÿ", "Āſ", "αω", "АЯ", "ая"]


@dataclass(frozen=True)
class PiiFormat:
    """A kind of personal data. `rewrite` gives a match's pseudonym, or null if it is invalid.

    `pattern` may ask for classes of characters only, so that it finds a pseudonym again. A match
    must hold a digit or an at sign, since texts without either are not searched.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


def _extract_numbers(value: Column, pattern: str = "[0-9]+") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<long>")


def _extract_digits(value: Column) -> Column:
    return _extract_numbers(value, "[0-9]")


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, x: F.concat_ws("", gap, x)), ""
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    return _interleave(F.split(value, "[0-9]"), digits)


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda d, at: F.when(at % 2 == 1, doubled[d.cast("int")]).otherwise(d),
    )
    return (
        F.aggregate(terms, F.lit(0).cast("long"), lambda total, term: total + term) % 10
    )


def _permute_tail(digits: Column, count: Column, permutation: Permutation) -> Column:
    kept = F.size(digits) - count
    tail = permutation(
        F.slice(digits, kept + 1, count), F.array_repeat(F.lit(10), count)
    )
    return F.concat(F.slice(digits, 1, kept), tail)


def _rewrite_card(value: Column, permutation: Permutation) -> Column:
    """Keeps the first digit, which names the network, and computes a new check digit."""

    def checked(body: Column) -> Column:
        remainder = _luhn_remainder(F.array_append(body, F.lit(0).cast("long")))
        return _replace_digits(value, F.array_append(body, (10 - remainder) % 10))

    def rewritten(digits: Column) -> Column:
        body = F.slice(digits, 1, F.size(digits) - 1)
        moved = _permute_tail(body, F.size(digits) - 2, permutation)
        return F.when(
            digits[0].between(2, 6) & (_luhn_remainder(digits) == 0),
            let(moved, checked),
        )

    return let(_extract_digits(value), rewritten)


def _rewrite_iban(value: Column, permutation: Permutation) -> Column:
    """Permutes the digits of an IBAN's account, and computes new check digits."""

    def check_digits(account: Column) -> Column:
        symbols = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        remainder = F.aggregate(
            symbols,
            F.lit(0),
            lambda rest, x: F.concat(rest, F.conv(x, 36, 10)).cast("int") % 97,
        )
        return F.format_string("%02d", 98 - remainder)

    country, check, account = (
        F.substring(value, *place) for place in ((1, 2), (3, 2), (5, 50))
    )
    moved = let(
        _extract_digits(account), lambda d: _permute_tail(d, F.size(d), permutation)
    )
    whole = let(
        _replace_digits(account, moved),
        lambda new: F.concat(country, check_digits(new), new),
    )
    return F.when(check == check_digits(account), whole)


def _rewrite_phone(value: Column, permutation: Permutation) -> Column:
    """Permutes the last ten digits, but never the first after a plus."""

    def rewritten(digits: Column) -> Column:
        count = F.least(F.lit(10), F.size(digits) - value.startswith("+").cast("int"))
        moved = _replace_digits(value, _permute_tail(digits, count, permutation))
        return F.when(F.size(digits).between(8, 15), moved)

    return let(_extract_digits(value), rewritten)


def _rewrite_ssn(value: Column, permutation: Permutation) -> Column:
    """Areas run from 001 to 899 without 666; neither group nor serial is zero."""

    def written(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    def rewritten(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return F.when(valid, let(permutation(ranks, F.lit([898, 99, 9999])), written))

    return let(_extract_numbers(value), rewritten)


def _rewrite_ip_address(value: Column, permutation: Permutation) -> Column:
    """Each octet stays among those of its width; one padded with zeros stays padded."""

    def rewritten(texts: Column) -> Column:
        octets = texts.cast("array<long>")
        lows = F.transform(
            octets, lambda n: F.when(n < 10, 0).when(n < 100, 10).otherwise(100)
        )
        sizes = F.transform(
            octets, lambda n: F.when(n < 10, 10).when(n < 100, 90).otherwise(156)
        )
        ranks = permutation(F.zip_with(octets, lows, lambda n, low: n - low), sizes)
        moved = F.zip_with(ranks, lows, lambda rank, low: (rank + low).cast("string"))
        padded = F.zip_with(
            moved, texts, lambda new, old: F.lpad(new, F.length(old), F.lit("0"))
        )
        return F.when(F.array_max(octets) <= 255, F.array_join(padded, "."))

    return let(F.split(value, r"\."), rewritten)


def _rewrite_date(order: str, value: Column, permutation: Permutation) -> Column:
    """Moves a day of the years 1900 to 2099 to another, the same one in every layout."""
    rows, columns = _DAY_RADICES

    def day_number(parts: Column) -> Column:
        year, month, day = (parts[order.index(field)] for field in "yMd")
        return F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), F.lit(_FIRST_DAY)
        )

    def written(ranks: Column) -> Column:
        day = F.date_add(F.lit(_FIRST_DAY), (ranks[0] * columns + ranks[1]).cast("int"))
        fields = F.split(day.cast("string"), "-")
        ordered = F.array(*(fields["yMd".index(field)] for field in order))
        return _interleave(F.split(value, "[0-9]+"), ordered)

    def rewritten(number: Column) -> Column:
        ranks = F.array(F.floor(number / columns), number % columns)
        moved = let(permutation(ranks, F.lit(_DAY_RADICES)), written)
        return F.when(number.between(0, rows * columns - 1), moved)

    return let(let(_extract_numbers(value), day_number), rewritten)


def _rewrite_email(value: Column, permutation: Permutation) -> Column:
    """Permutes the letters and digits before the top-level domain, each within its alphabet."""

    def alphabet_of(point: Column) -> Column:
        spelled = (
            F.when(point.between(low, high), "".join(map(chr, range(low, high + 1))))
            for low, high in (map(ord, ends) for ends in _ALPHABETS)
        )
        return F.coalesce(*spelled)

    def rewritten(alphabets: Column) -> Column:
        ranks = F.zip_with(alphabets, characters, lambda a, c: F.position(c, a) - 1)
        moved = let(
            F.transform(alphabets, lambda a: F.length(a)), partial(permutation, ranks)
        )
        picked = F.zip_with(
            alphabets, moved, lambda a, at: a.substr(at.cast("int") + 1, F.lit(1))
        )
        return F.concat(
            F.array_join(picked, ""), F.regexp_extract(value, r"\.[^.]+$", 0)
        )

    characters = F.regexp_extract_all(value, F.lit(r".(?=.*\.)"), 0)
    return let(
        F.transform(characters, lambda c: F.coalesce(alphabet_of(F.ascii(c)), c)),
        rewritten,
    )


def _whole_word_pattern(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})(?![A-Za-z0-9])"


_CARD_PATTERN = _whole_word_pattern(
    r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"
)
_IBAN_PATTERN = _whole_word_pattern(
    r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
)
_PHONE_PATTERN = _whole_word_pattern(
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+\d{8,15}",
    r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]\d{1,8}){1,5}",
)
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}\.){1,8}\p{L}{2,}",
        _rewrite_email,
    ),
    PiiFormat("card", _CARD_PATTERN, _rewrite_card),
    PiiFormat("bank_account", _IBAN_PATTERN, _rewrite_iban),
    PiiFormat(
        "ip_address",
        _whole_word_pattern(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"),
        _rewrite_ip_address,
    ),
    PiiFormat(
        "social_security", _whole_word_pattern(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn
    ),
    PiiFormat("date", r"\d{4}-\d\d-\d\d(?!\d)", partial(_rewrite_date, "yMd")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}(?!\d)", partial(_rewrite_date, "dMy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}(?!\d)", partial(_rewrite_date, "Mdy")),
    PiiFormat("phone", _PHONE_PATTERN, _rewrite_phone),
)


def _rewrite_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], backwards: bool
) -> Column:
    if not key or not formats:
        raise ValueError("Pseudonyms need a key and at least one format.")
    anything = (
        "(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{f.pattern})" for f in formats) + ")"
    )

    def attempt(form: PiiFormat, value: Column) -> Column:
        subkey = hashlib.sha256(f"{form.kind}:{key}".encode()).hexdigest()
        permutation = partial(permute, key=F.lit(subkey), backwards=backwards)
        outcome = F.struct(
            F.lit(form.kind).alias("kind"),
            form.rewrite(value, permutation).alias("new"),
        )
        return F.when(value.rlike(f"^(?:{form.pattern})$"), outcome)

    def assembled(values: Column, outcomes: Column) -> Column:
        fillings = F.zip_with(
            outcomes, values, lambda outcome, old: F.coalesce(outcome.new, old)
        )
        changed = _interleave(F.split(text, anything), fillings)
        return F.struct(
            F.when(F.size(values) > 0, changed).otherwise(text).alias("text"),
            F.filter(outcomes, lambda outcome: outcome.new.isNotNull()).kind.alias(
                "kinds"
            ),
        )

    def replaced(values: Column) -> Column:
        outcomes = F.transform(
            values, lambda v: F.coalesce(*(attempt(f, v) for f in formats))
        )
        return let(outcomes, partial(assembled, values))

    searched = F.when(text.rlike("[0-9@]"), text).otherwise("")
    return let(F.regexp_extract_all(searched, F.lit(anything), 0), replaced)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    kinds: str | None = None,
) -> DataFrame:
    """The rows with pseudonyms in their whole `text`, whose kinds go to a column named `kinds`.

    Where formats overlap, the leftmost match wins, then the first listed. A match that fails its
    check, such as a wrong check digit or the 30th of February, stays as it is. A null text stays
    null and has no kinds. Every row is kept, repeated or not, and no other column is touched.
    Keys derived from `key` stand in the query plan, so guard event logs as you guard the key.
    """
    outcome = _rewrite_pii(F.col("text"), key, formats, backwards=False)
    if kinds is None:
        return docs.withColumn("text", outcome.text)
    both = F.col(kinds)
    return docs.withColumn(kinds, outcome).withColumns(
        {"text": both.text, kinds: both.kinds}
    )


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Undo `pseudonymize`, given the same key and formats."""
    return docs.withColumn(
        "text", _rewrite_pii(F.col("text"), key, formats, backwards=True).text
    )
