"""Rule-based PII matching, candidate span generation and feature extraction.

Each pattern matches only at the start of a run of its characters, so a search takes linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from shelfscore.llm.boosting import MAX_FEATURE_VALUE


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int


RULE_BASED_KINDS = ("email", "ip", "card", "phone")
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE = re.compile(_EMAIL)
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[({]at[\])}] ?| @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
# These patterns favour recall over precision, and their matches may overlap. The card and phone
# patterns catch values that the rule-based patterns miss when more digits follow.
CANDIDATE_PATTERNS = {
    "masked_email": re.compile(
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}"
    ),
    "card_number": re.compile(
        r"(?<![0-9])[0-9]{4}([ -]?)(?:[0-9]{4}\1){2}[0-9]{3,4}(?![0-9])"
    ),
    "phone_number": re.compile(r"\+[0-9]{1,3}(?:[ ().-]{0,2}[0-9]{2,4}){3}(?![0-9])"),
    "number": re.compile(r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,22}(?![0-9])"),
    "account": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    "device": re.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "secret": re.compile(
        r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[\w+/-]{12,}"
    ),
}
PII_KINDS = (*RULE_BASED_KINDS, *CANDIDATE_PATTERNS)
# A line that does not match this pattern cannot contain a span of any kind.
PREFILTER_PATTERN = r"[0-9@:]|[\[({][Aa][Tt][\])}]"

# Keywords that indicate the type of the following value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "contact": (
        "call phone tel telephone mobile cell fax telefon handy téléphone portable teléfono móvil"
    ),
    "identity": (
        "ssn social passport licence born dob birth ausweis geboren passeport né dni nacido"
    ),
    "payment": "card visa mastercard iban account karte konto carte compte tarjeta cuenta",
    "credential": "token key secret password passwd pwd bearer passwort clé clave contraseña",
    "impersonal": (
        "order invoice isbn sku version build commit sha checksum ticket total "
        "bestellung commande pedido"
    ),
}
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_CONTEXT_CHARS = 40
_TRIGGER = re.compile(PREFILTER_PATTERN)
_DIGITS = re.compile("[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d"
)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the rule-based spans in ``text`` and the candidate spans in the gaps between them."""
    rule_spans, candidate_spans, line_end = [], [], 0
    while match := _TRIGGER.search(text, line_end):
        position = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        line_end = len(text) if end < 0 else end
        for span in sorted(
            _find_rule_based_spans(text, position, line_end),
            key=lambda span: span.start,
        ):
            rule_spans.append(span)
            candidate_spans += find_candidate_spans(text, position, span.start)
            position = max(position, span.end)
        candidate_spans += find_candidate_spans(text, position, line_end)
    return rule_spans, candidate_spans


def find_candidate_spans(text: str, start: int, end: int) -> list[Span]:
    """Return all matches of the candidate patterns between ``start`` and ``end``."""
    return [
        Span(kind, *match.span())
        for kind, pattern in CANDIDATE_PATTERNS.items()
        for match in pattern.finditer(text, start, end)
    ]


def describe(text: str, span: Span) -> list[int]:
    """Extract a candidate span's format and context features as small integers."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 4]
    digit_groups = _DIGITS.findall(value) or [""]
    digits = "".join(digit_groups)
    preceding_words = _LETTERS.findall(before.lower())[:-5:-1]
    features = [
        *(span.kind == kind for kind in CANDIDATE_PATTERNS),
        len(value),
        len(digits),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[len(digit_groups) // 2]),
        len(digit_groups[-1]),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        len(set(value.lower()) - set("0123456789abcdef")),
        *map(value.count, " -.(/:_"),
        passes_luhn(digits),
        span.kind == "account" and iban_remainder(value) == 1,
        _DATE.fullmatch(value) is not None,
        *(
            next((4 - i for i, w in enumerate(preceding_words) if w in keywords), 0)
            for keywords in _CONTEXT_KEYWORD_SETS
        ),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.rstrip().endswith(tuple("$€£#"))
        or after.lstrip().startswith(tuple("€£%")),
    ]
    return [min(int(feature), MAX_FEATURE_VALUE) for feature in features]


def passes_luhn(digits: str) -> bool:
    """Return whether a string of digits ends in a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _find_rule_based_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield leftmost matches per kind. Matches that fail validation are dropped, not retried."""
    position = start if text.find("@", start, end) >= 0 else end
    while match := _EMAIL_HERE.match(text, position, end) or _NEXT_EMAIL.search(
        text, position, end
    ):
        yield Span("email", *match.span())
        position = match.end()
    for match in _IP.finditer(text, start, end):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text, start, end):
        digits = "".join(_DIGITS.findall(match[0]))
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield Span("phone", *match.span())
