"""PII detection and redaction using regex patterns, validators and context-word scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from ipaddress import AddressValueError, IPv6Address
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.corpus import text_column
from tallyhouse.llm.findings import (
    FINDINGS_TYPE,
    Finding,
    to_findings_array,
    mask_findings,
    iter_matching_texts,
    drop_nested_findings,
)

DEFAULT_MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
# Context words that suggest a matched number is a false positive.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)
_WORD = regex.compile(r"\b\p{L}+\b")


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN, given without spaces, has valid check digits (ISO 7064)."""
    rotated = iban[4:] + iban[:4]
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], int]:
    def validate(match: str) -> int:
        digits = _extract_digits(match)
        return (
            len(match)
            if min_digits <= len(digits) <= max_digits and passes_luhn(digits)
            else 0
        )

    return validate


def _validate_phone(match: str) -> int:
    return len(match) if 8 <= len(_extract_digits(match)) <= 15 else 0


def _validate_ipv4(match: str) -> int:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return (
        len(match)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else 0
    )


def _validate_ipv6(match: str) -> int:
    try:
        IPv6Address(match)
    except AddressValueError:
        return 0
    return len(match)


def _validate_iban(match: str) -> int:
    """Return the length of the longest prefix that is a valid IBAN, or 0.

    Shorter prefixes are tried because a trailing uppercase word can match as an extra group.
    """
    for prefix in reversed(list(accumulate(match.split(" "), "{} {}".format))):
        iban = prefix.replace(" ", "")
        if 15 <= len(iban) <= 34 and passes_mod97(iban):
            return len(prefix)
    return 0


def _validate_ssn(match: str) -> int:
    area, group, serial = map(int, match.split("-"))
    return len(match) if 0 < area < 900 and area != 666 and group and serial else 0


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII.

    ``confirm`` returns the length of a match's valid prefix, or 0. ``score`` is the initial score
    of a validated span, boosted when a ``context`` word appears nearby. Findings from a ``base``
    recognizer bypass the score threshold. ``hint`` is an RE2 prefilter pattern that every match
    must contain.
    """

    kind: str
    pattern: str
    hint: str
    confirm: Callable[[str], int]
    score: float
    context: str
    base: bool = False


_CARD_CONTEXT_WORDS = (
    "amex card carte credit cvc cvv debit karte kreditkarte mastercard tarjeta visa"
)
_IP_CONTEXT_WORDS = "address client host ip server"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon teléfono telephone téléphone"
)

# `++(*SKIP)` skips the whole run when the rest of the pattern fails. This avoids quadratic time
# on long runs without changing the matches.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirm=len,
        score=0.7,
        context="contact correo courriel email kontakt mail mailto",
        base=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        hint=r"[0-9](?:\.[0-9]+){3}",
        confirm=_validate_ipv4,
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9](?:[ -]?[0-9]){15}",
        confirm=_make_card_validator(16, 19),
        score=0.7,
        context=_CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        confirm=_validate_phone,
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=r"[A-Z]{2}[0-9]{2}",
        confirm=_validate_iban,
        score=0.8,
        context="account bank banco banque compte cuenta iban konto",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        confirm=_make_card_validator(13, 15),
        score=0.3,
        context=_CARD_CONTEXT_WORDS,
    ),
    # Catches a card next to its expiry date or security code, where the full digit run is invalid.
    Recognizer(
        kind="card",
        pattern=r"(?<![0-9])[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}(?![0-9])",
        hint=r"[0-9](?:[ -]?[0-9]){16}",
        confirm=_make_card_validator(16, 16),
        score=0.4,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?i)(?<!\w)[23f][0-9a-f]{3}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}(?!:?\w)",
        hint=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        confirm=_validate_ipv6,
        score=0.6,
        context=_IP_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,}+){1,4}+(?!\w)",
        hint=r"[0-9](?:[ )./-]{0,2}[0-9]){7}",
        confirm=_validate_phone,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        confirm=_validate_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Scan each full text for PII and return ``doc_id`` with ``findings`` sorted by position.

    Each recognizer finds its leftmost non-overlapping matches and drops those that fail validation.
    Spans of different kinds may overlap; for equal starts, the longer comes first. A null or empty
    text has no findings. Returns one row per input row regardless of id and ignores other columns.
    Empty input gives empty output. Requires no shuffle.
    """

    @arrow_udf(FINDINGS_TYPE)
    def find_pii_udf(texts: pa.Array) -> pa.Array:
        return to_findings_array(_scan(texts, recognizers, min_score))

    return docs.select("doc_id", find_pii_udf(text_column()).alias("findings"))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Replace the spans detected by ``find_pii`` with placeholders such as ``<EMAIL>``.

    Null texts stay null. All rows and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return mask_findings(texts, _scan(texts, recognizers, min_score))

    return docs.withColumn("text", redact_udf(text_column()))


def _scan(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Finding]]:
    findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
    candidates = list(
        iter_matching_texts(
            texts, "|".join(recognizer.hint for recognizer in recognizers)
        )
    )
    candidate_texts = pa.array([text for _, text in candidates], pa.large_string())
    for recognizer in recognizers:
        pattern = regex.compile(recognizer.pattern)
        for candidate_index, text in iter_matching_texts(
            candidate_texts, recognizer.hint
        ):
            for match in pattern.finditer(text):
                if length := recognizer.confirm(match[0]):
                    finding = _score_match(
                        recognizer, text, match.start(), match.start() + length
                    )
                    if finding.base or finding.score >= min_score:
                        findings_by_row[candidates[candidate_index][0]].append(finding)
    return [drop_nested_findings(findings) for findings in findings_by_row]


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> Finding:
    context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
    words = set(_WORD.findall(context.lower()))
    context_score = bool(words.intersection(recognizer.context.split())) - bool(
        words & _NEGATIVE_CONTEXT_WORDS
    )
    score = min(max(recognizer.score + _CONTEXT_WEIGHT * context_score, 0.0), 1.0)
    return Finding(recognizer.kind, start, end, round(score, 6), recognizer.base)
