"""Generate candidate PII spans and extract their format and context features.

The patterns target the JVM regex engine. They match only from the start of a character run and
avoid backtracking into groups, so very long runs take linear time and cannot overflow the stack.
"""

from collections.abc import Callable
from functools import partial
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.llm.expressions import let, extract_matches, running

CONTEXT_LENGTH = 30

# Preceding words that indicate a non-personal number, and trailing units that indicate a quantity.
NON_PII_CUES = (
    "order|invoice|isbn|version|build|serial|ticket|tracking|part|item|page|total|score"
)
UNITS = "km|kg|ms|bytes|usd|eur|dollars|euros|people|times|views|units"


class CandidateGenerator(NamedTuple):
    """A regex for one kind of span, applied only to texts that match the `trigger` prefilter.

    `check` validates a match's format, and `cues` are words that often precede a true positive.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column]
    cues: str = ""


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def has_digits(least: int, most: int, value: Column) -> Column:
    """Check whether the digit count is between `least` and `most`, inclusive."""
    return F.length(extract_digits(value)).between(least, most)


def is_card_number(min_digits: int, value: Column) -> Column:
    """Check whether a value has a valid card number length and Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        scaled = digit.cast("int") * (position % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(extract_matches(F.reverse(value), "[0-9]"), luhn_term)
    return has_digits(min_digits, 19, value) & (
        F.aggregate(terms, F.lit(0), add) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: 1 modulo 97 after moving the first four characters to the end."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    chars = extract_matches(F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), "[A-Z0-9]")
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    octet_pattern = r"^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_ipv6(value: Column) -> Column:
    is_complete = (F.regexp_count(value, F.lit(":")) == 7) | value.contains("::")
    return is_complete & value.rlike(r"^\p{XDigit}{4}:")


def _has_known_domain(value: Column) -> Column:
    return value.rlike(
        r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$"
    ) & value.rlike(r"(?i)[\[(]at[\])]|\b(?:com|org|net|edu|gov)$")


def _is_issued_ssn(value: Column) -> Column:
    return extract_digits(value).rlike("^(?!000|666|9)...(?!00)..(?!0000)")


# Formats that are always treated as PII when they pass validation.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", partial(is_card_number, 16)
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", partial(has_digits, 8, 15)
    ),
)

# Ambiguous formats that overlap and often match non-PII, so the detector classifies their matches.
# If it accepts the same span as two kinds, the one listed first takes precedence.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        r"(?i)[\[(]at[\])]| dot ",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: at | ?[\[(]at[\])] ?)[\w-]++"
        r"(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _has_known_domain,
        "e-?mail|write|contact|reach",
    ),
    CandidateGenerator(
        "other_card",
        "[0-9]",
        r"(?<!\w)[3-6]\d{3}([ .-]?)(?:\d{6}\1\d{4,5}|\d{4}\1\d{4}\1\d{1,4})(?!\w)",
        partial(is_card_number, 13),
        "card|visa|amex|credit|debit",
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]",
        r"(?<!\w)\d{3}([ -]?)\d{2}\1\d{4}(?!\w)",
        _is_issued_ssn,
        "ssn|social security|taxpayer",
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
        is_iban,
        "iban|account|transfer|bank",
    ),
    CandidateGenerator(
        "long_ip",
        ":",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        _is_ipv6,
        "ip|ipv6|client|host|login",
    ),
    CandidateGenerator(
        "local_phone",
        "[0-9]",
        r"(?<![\w+])"
        r"(?:(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{2,8}(?:[ .-]\d{2,4}){0,3}|\d{10,11})(?!\w)",
        partial(has_digits, 9, 12),
        "call|phone|tel|mobile|cell|fax|reach",
    ),
)


def find_strict_spans(text: Column) -> Column:
    """Return the `kind`, `start` and `end` of each valid match from the strict generators."""

    def find_valid_spans(generator: CandidateGenerator) -> Column:
        valid_matches = F.filter(
            _locate_matches(text, generator),
            lambda match: generator.check(match["value"]),
        )
        return F.transform(valid_matches, lambda match: match["span"])

    return _apply_generators(text, STRICT_GENERATORS, find_valid_spans)


def find_loose_candidates(text: Column) -> Column:
    """Return the `span` and `features` of every match from the loose generators."""

    def find_candidates(generator: CandidateGenerator) -> Column:
        def build_candidate(match: Column) -> Column:
            return F.struct(
                match["span"].alias("span"),
                _extract_features(generator, match).alias("features"),
            )

        return F.transform(_locate_matches(text, generator), build_candidate)

    return _apply_generators(text, LOOSE_GENERATORS, find_candidates)


def _apply_generators(
    text: Column,
    generators: tuple[CandidateGenerator, ...],
    find_fn: Callable[[CandidateGenerator], Column],
) -> Column:
    """Concatenate the candidates from all generators, evaluating each trigger only once."""
    candidate_arrays = (
        F.when(
            text.rlike(trigger),
            F.concat(*(find_fn(gen) for gen in generators if gen.trigger == trigger)),
        ).otherwise(F.array())
        for trigger in dict.fromkeys(gen.trigger for gen in generators)
    )
    return F.concat(*candidate_arrays)


def _locate_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return each match's `span`, `value`, and `before` and `after` context up to adjacent matches.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(end: Column, i: Column) -> Column:
            kind = F.lit(generator.kind)
            start = end - F.length(values[i])
            return F.struct(
                F.struct(
                    kind.alias("kind"), start.alias("start"), end.alias("end")
                ).alias("span"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_LENGTH)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_LENGTH)).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(running(offset_deltas, add), build_match)

    values = extract_matches(text, generator.pattern)
    gaps = F.split(text, generator.pattern)
    return let(F.struct(values.alias("values"), gaps.alias("gaps")), build_matches)


def _extract_features(generator: CandidateGenerator, match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    format_features = [
        F.lit(LOOSE_GENERATORS.index(generator)),
        generator.check(value),
        F.length(extract_digits(value)),
        F.regexp_count(value, F.lit(r"\w+")),
        F.length(F.regexp_extract(value, r"\w+", 0)),
        F.length(F.regexp_extract(F.reverse(value), r"\w+", 0)),
        value.rlike(r"[\[(]"),
        value.rlike(r"^\(?0"),
    ]
    context_features = [
        before.rlike(rf"(?i)\b(?:{generator.cues})\b"),
        before.rlike(rf"(?i)\b(?:{NON_PII_CUES})\b|[#$€£=] ?$"),
        after.rlike(rf"(?i)^ ?(?:%|(?:{UNITS})\b)"),
        before.rlike(r"\d[ .:-]$") | after.rlike(r"^[ .:-]\d"),
    ]
    return F.array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
