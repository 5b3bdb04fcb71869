"""Propose stretches of text that may be personal data, and describe them as features."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.llm.batches import add_text_columns

CONTEXT_CHARS = 32

_CANDIDATES_SCHEMA = """candidates array<struct<
    kind: string, start: int, end: int, value: string, before: string, after: string,
    has_checksum: boolean
>>"""


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in "0123456789"]


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _passes_mod_97(value: str) -> bool:
    rearranged = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1


def _is_valid_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


# Formats that count as PII whenever a leftmost match passes its validator. (*SKIP) does not affect
# the matches; it stops the regex engine from retrying inside a run that has just failed.
_VALIDATED_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda v: 16 <= len(_extract_digits(v)) <= 19 and _passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
# High-recall patterns, tried at the start of every word. Matches can overlap, and many are false
# positives.
_AMBIGUOUS_PATTERNS = {
    "mailbox": r"[\w.%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[\w-]{1,63}+"
    r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,8}",
    "telephone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{3,4}){2}",
    "account": r"[0-9](?:[ -]?[0-9]){12,18}",
    "ssn": r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    "ipv6": r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    "birthday": r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
VALIDATED_KINDS = tuple(_VALIDATED_PATTERNS)
AMBIGUOUS_KINDS = tuple(_AMBIGUOUS_PATTERNS)
# Every format contains a match for this pattern, so texts without one are skipped.
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]|:[A-Fa-f:]"

# Context keywords that typically precede PII, and those that precede other numbers.
_PII_KEYWORDS = """account birth birthday born call card cell client contact dob fax host iban ip
    mail mobile pay phone reach security ssn tel telephone transfer visa write""".split()
_NON_PII_KEYWORDS = """build commit doi duration install invoice isbn item order part population price
    published ref released serial sku ticket timestamp total tracking updated version""".split()


def _find_ambiguous_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _VALIDATED_PATTERNS.items():
        yield from (
            (kind, *m.span()) for m in regex.finditer(pattern, text) if is_valid(m[0])
        )
    for kind, pattern in _AMBIGUOUS_PATTERNS.items():
        for match in regex.finditer(
            rf"(?<!\w)(?:{pattern})(?!\w)", text, overlapped=True
        ):
            yield kind, *match.span()


def _extract_candidates(text: str) -> list[tuple]:
    candidates = []
    for kind, start, end in _find_ambiguous_spans(text):
        value = text[start:end]
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        has_checksum = _passes_mod_97(value) if kind == "iban" else _passes_luhn(value)
        after = text[end : end + CONTEXT_CHARS]
        candidates.append((kind, start, end, value, before, after, has_checksum))
    return candidates


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Explode `text` into one row per candidate, with `kind`, `start`, `end`, `value` and context."""

    def extract_batch(texts: pa.StringArray) -> list[list]:
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return [
            [
                _extract_candidates(text.as_py()) if matched else []
                for text, matched in zip(texts, prefilter_mask)
            ]
        ]

    candidates_df = add_text_columns(
        docs, extract_batch, _CANDIDATES_SCHEMA, keep_text=False
    )
    return candidates_df.select("*", F.inline("candidates")).drop("candidates")


def build_candidate_features() -> Column:
    """Build a numeric array column of each candidate's format and context features."""
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def distance_to_keyword(keywords: list[str]) -> Column:
        prefix_pattern = rf"(?s)^.*\b(?:{'|'.join(keywords)})\b"
        distance = F.length(F.regexp_replace(before, prefix_pattern, ""))
        return F.when(before.rlike(prefix_pattern), distance).otherwise(CONTEXT_CHARS)

    format_features = [
        *[F.col("kind") == kind for kind in AMBIGUOUS_KINDS],
        *[
            count_matches(value, p)
            for p in ("[0-9]", r"\p{L}", " ", "-", r"\.", ":", "::", r"[+(]", "0")
        ],
        F.length(value),
        F.size(F.array_distinct(F.split(value, ""))),
        F.col("has_checksum"),
        value.rlike(r"\p{L}{2}$"),
    ]
    context_features = [
        distance_to_keyword(_PII_KEYWORDS),
        distance_to_keyword(_NON_PII_KEYWORDS),
        before.rlike(r"(?:[\w)][.,:/-]|[$€£#+(])\z"),
        before.rlike(r"[0-9)] \z"),
        after.rlike(r"^[.,:/-]\w"),
        after.rlike(r"^ [0-9]"),
        count_matches(F.concat(before, after), "[0-9]"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )
