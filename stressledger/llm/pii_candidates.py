"""Rule-based PII matching, candidate span generation and feature extraction."""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "ssn",
    "secret",
    "birthdate",
    "address",
)
RULE_BASED_KINDS = PII_KINDS[:4]

# Patterns for rule-based matches, written to avoid quadratic backtracking on any input.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_SEQUENCE_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose candidate patterns favor recall and rely on the model to reject false positives.
_AT_PATTERN = r"(?:@| ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_EMAIL_HINTS = ("@", "at]", "at)", "at}", " dot ", "dot]", "dot)", "dot}")
_LOOSE_EMAIL_PATTERN = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++", re.I
)
_CAPITALIZED_WORD_PATTERN = r"[A-ZÀ-Þ][\w'-]{1,30}"
_STREET_PATTERNS = (
    rf"[0-9]{{1,5}}[A-Za-z]? (?:{_CAPITALIZED_WORD_PATTERN} ){{1,3}}"
    r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd)",
    rf"{_CAPITALIZED_WORD_PATTERN}(?:straße|strasse|str\.|weg|gasse|platz|allee) [0-9]{{1,4}}[a-z]?",
    rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard) (?:de la |des? |du )?{_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN})?",
    rf"(?:Calle|Avenida|Plaza) (?:de la |del? )?{_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN})?,? [0-9]{{1,4}}",
)
_LOOSE_PATTERNS_BY_KIND = {
    "ip": re.compile(
        r"(?<![\w:])(?:(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}|\d{1,3}(?:\[\.\]\d{1,3}){3})\b"
    ),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "birthdate": re.compile(
        r"\b(?:\d{4}-\d\d-\d\d"
        r"|(?:\d\d?[./-]\d\d?[./-]|\d\d?\.? \w{3,10}+ |\w{3,9}+ \d\d?, )\d{4})\b"
    ),
    "address": re.compile(rf"\b(?:{'|'.join(_STREET_PATTERNS)})\b"),
}

# Prefixes of API keys for well-known services, JWTs and PEM private keys.
API_KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "glpat-")
_SECRET_PREFIXES = (*API_KEY_PREFIXES, "eyJ", "-----BEGIN ")
_LOOSE_SECRET_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|(?:\s++[\w+/=]{16,}+)++)"
    r"|(?<![\w+/-])(?:eyJ[\w-]++(?:\.[\w-]++){2,4}"
    rf"|(?=(?:{'|'.join(API_KEY_PREFIXES)})[a-z_-]*+[A-Z]|[A-Za-z_+/-]*+[0-9])"
    r"[\w+/-]{16,}+={0,2})",
    re.ASCII,
)

# Passwords have no fixed format, so match them by context: after a label or inside a URL.
_PASSWORD_HINTS = ("passw", "pwd", "://")
_PASSWORD_PATTERN = re.compile(
    r"""(?:passw(?:or[dt]|d)|pwd)["']? ?[:=] ?["']?([^\s"']{3,}[^\s"'.,;])"""
    r"|://[^\s:/@]++:([^\s/@]++)@",
    re.I,
)
_NUMBER_PART_PATTERN = re.compile(
    r"\+?(?:\([0-9]++\)|[0-9]++)(?:[./-]?(?:\([0-9]++\)|[0-9]++))*+"
)
_MAX_NUMBER_PARTS = 6
_DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_DIGIT_PATTERN = re.compile("[0-9]")
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")

# Context keywords that typically precede each PII kind, or non-PII numbers and codes.
PII_KEYWORDS = {
    "email": "email mail contact write reach courriel correo",
    "ip": "ip ipv6 host client address addr server",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon tél téléphone teléfono móvil",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security taxpayer",
    "secret": "token key secret password passwd pwd apikey bearer auth passwort",
    "birthdate": "born birth birthday dob geboren geburtsdatum naissance nacimiento",
    "address": "lives living resides home street wohnt anschrift adresse habite domicilio",
}
NON_PII_KEYWORDS = (
    "order invoice tracking isbn ean sku serial part ref version build commit checksum hash sha"
    " uuid id ticket total timestamp population page patent doi bestellung facture pedido"
)
_KIND_BY_KEYWORD = {
    word: kind for kind, words in PII_KEYWORDS.items() for word in words.split()
}
_KIND_BY_KEYWORD |= dict.fromkeys(NON_PII_KEYWORDS.split(), "harmless")
_CONTEXT_CHARACTERS = 48
_MAX_KEYWORD_DISTANCE = 5

_DATE_PATTERN = re.compile(
    r"(19|20)\d\d[./-](\d\d?[./-]\d\d?|(19|20)\d\d)\b|(\d\d?[./-]){2}(19|20)\d\d\b"
)


class Span(NamedTuple):
    """A text span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(text))


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan back for the local part without overlapping the previous email."""
    prev_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, prev_end := domain.end())


def find_rule_based_spans(text: str) -> Iterator[Span]:
    """Find emails, IPv4 addresses, Luhn-valid card numbers and phone numbers with a country code.

    Each kind is matched left to right without overlap. Matches that fail validation are dropped.
    """
    yield from _find_email_spans(text)
    if not _has_digit(text):
        return
    for match in _IPV4_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _DIGIT_SEQUENCE_PATTERN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _INTERNATIONAL_PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield each run of single-space-separated numbers once per kind that allows its digit count."""
    run: list[tuple[int, int]] = []
    last_end = None
    for part in _NUMBER_PART_PATTERN.finditer(text):
        continues_run = last_end == part.start() - 1 and text[last_end] == " "
        run = [
            *(run[1 - _MAX_NUMBER_PARTS :] if continues_run else []),
            (part.start(), 0),
        ]
        n_part_digits, last_end = len(_extract_digits(part[0])), part.end()
        run = [(start, n_digits + n_part_digits) for start, n_digits in run]
        for start, n_digits in run:
            for kind, valid_lengths in _DIGIT_COUNTS_BY_KIND.items():
                if n_digits in valid_lengths:
                    yield Span(kind, start, last_end)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and many are false positives."""
    lowercase_text = text.lower()
    if any(hint in lowercase_text for hint in _EMAIL_HINTS):
        yield from (
            Span("email", *match.span())
            for match in _LOOSE_EMAIL_PATTERN.finditer(text)
        )
    if any(hint in lowercase_text for hint in _PASSWORD_HINTS):
        yield from (
            Span("secret", *match.span(match.lastindex))
            for match in _PASSWORD_PATTERN.finditer(text)
        )
    if (has_digit := _has_digit(text)) or any(
        prefix in text for prefix in _SECRET_PREFIXES
    ):
        yield from (
            Span("secret", *match.span())
            for match in _LOOSE_SECRET_PATTERN.finditer(text)
        )
    if has_digit:
        yield from _find_number_candidates(text)
        for kind, pattern in _LOOSE_PATTERNS_BY_KIND.items():
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        try:
            return ipaddress.ip_address(value.replace("[.]", ".")) is not None
        except ValueError:
            return False
    if kind == "card":
        return passes_luhn(_extract_digits(value))
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "email":
        return " at " not in value.lower() or "dot" in value.lower()
    return value.startswith(_SECRET_PREFIXES)


def _compute_keyword_distances(left_context: str, kind: str) -> list[int]:
    """Return word distances to the nearest preceding same-kind, non-PII and other-kind keywords."""
    distances = [_MAX_KEYWORD_DISTANCE] * 3
    for distance, word in zip(
        range(_MAX_KEYWORD_DISTANCE),
        reversed(_ALPHANUMERIC_PATTERN.findall(left_context.lower())),
    ):
        if keyword_kind := _KIND_BY_KEYWORD.get(word):
            index = {kind: 0, "harmless": 1}.get(keyword_kind, 2)
            distances[index] = min(distances[index], distance)
    return distances


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate span's format and surrounding context."""
    value = text[span.start : span.end]
    right_context = text[span.end : span.end + 2].ljust(2)
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rjust(2)
    digits = _extract_digits(value)
    token_lengths = [len(token) for token in _ALPHANUMERIC_PATTERN.findall(value)] or [
        0
    ]
    n_letters = sum(map(str.isalpha, value))
    return [
        *(span.kind == kind for kind in PII_KINDS),
        _is_valid(span.kind, value),
        _DATE_PATTERN.search(value) is not None,
        len(value),
        len(digits),
        int(digits[:1] or -1),
        n_letters / len(value),
        sum(map(str.isupper, value)) / max(n_letters, 1),
        len(set(value)) / len(value),
        len(token_lengths),
        token_lengths[0],
        token_lengths[len(token_lengths) // 2],
        token_lengths[-1],
        min(token_lengths),
        max(token_lengths),
        *(value.count(char) for char in " -./:(+"),
        left_context[-1].isalnum() or right_context[0].isalnum(),
        left_context[-2].isdigit() or left_context[-2] == ")",
        right_context[1].isdigit(),
        left_context[-1] in "$€£#/",
        left_context[-1] in "\"'=",
        left_context[-1] == ":" and right_context[0] == "@",
        value[0] in "$<{[*%",
        *_compute_keyword_distances(left_context, span.kind),
    ]
