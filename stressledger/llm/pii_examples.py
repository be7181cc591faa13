"""Synthetic labelled text for training the PII detector, since real PII must not be stored.

All values are randomly generated and not taken from real people. PII values and non-PII
look-alikes (hard negatives) appear both with and without context keywords.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from stressledger.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    API_KEY_PREFIXES,
    PII_KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# Each placeholder in a template is replaced with one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "!": "123456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

_PRIVATE_KEY_TEMPLATE = "-----BEGIN PRIVATE KEY-----\n{}-----END PRIVATE KEY-----"

# Templates labelled as PII unless preceded by a non-PII keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~ [at] ~ [dot] com",
        "~(at)~(dot)org",
        "~.~ at ~ dot net",
        "~[at]~.de",
        "~é.##@~#.~.com",
        "ñ~@~.es",
        "~ @ ~.org",
        "~ü~@~.example",
        "~ {at} ~.fr",
        "~## AT ~ DOT com",
    ],
    "ip": [
        "2001:db8:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
        "2a0#:%%%%:%%::%%%",
        "2001:db8::%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
        "1##[.]!#[.]1##[.]!",
    ],
    "card": [
        "!" + "#" * 15,
        "!### #### #### ####",
        "!###-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "(!##) ###-####",
        "!##-###-####",
        "!##.###.####",
        "1-8##-###-####",
        "0! ## ## ## ##",
        "0!# #### ####",
        "0!### ######",
        "0!#/#######",
        "+!# ### ######",
        "+1 (!##) ###-####",
        "00!# !# ### ####",
        "(0!#) #### ####",
        "0!.##.##.##.##",
        "(!##)###-####",
    ],
    "iban": [
        "DE00 #### #### #### #### ##",
        "GB00 ^^^^ #### #### #### ##",
        "FR00" + "#" * 23,
        "ES00 #### #### #### #### ####",
        "DE00" + "#" * 18,
        "NL00^^^^" + "#" * 10,
    ],
    "ssn": ["###-##-####"],
    "secret": [
        *(
            prefix + suffix
            for prefix in API_KEY_PREFIXES
            for suffix in ("*" * 16, "*" * 36, "^" * 16)
        ),
        *(f"eyJ{'*' * 17}.eyJ{'*' * length}.{'*' * 43}" for length in (20, 60, 150)),
        *(
            _PRIVATE_KEY_TEMPLATE.format(f"{'*' * 64}\n" * n_lines)
            for n_lines in (1, 2, 4)
        ),
    ],
    "address": [
        "!## ^~ Street",
        "!# ^~ ^~ Road",
        "!### ^~ Ave",
        "!^ ^~ Lane",
        "^~straße !#",
        "^~weg !",
        "^~str. !#a",
        "!# rue de la ^~",
        "!, avenue ^~ ^~",
        "Calle ^~ !#",
        "Avenida de ^~, !##",
    ],
}

# Templates labelled as PII only when preceded by a matching PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ["!" + "#" * 14, "4" + "#" * 12],
    "phone": ["!" + "#" * 9, "!##-####", "!## ### ###", "!## ### ####", "0!" + "#" * 9],
    "ssn": ["#" * 9, "### ## ####"],
    "secret": [
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 23 + "#",
        "#" + "*" * 42 + "=",
        "*" * 15 + "#",
    ],
    "birthdate": [
        "19##-0!-1#",
        "2#.0!.19##",
        "!/1#/200#",
        "! March 19##",
        "May 1#, 19##",
    ],
}

# Password field values: realistic passwords, and negatives (placeholders, code or plain words).
_PASSWORD_TEMPLATES = ["~#", "^~##", "~##?", "*******#", "^~_#*", "~$~#", "#####*"]
_NON_PASSWORD_TEMPLATES = [
    "~~",
    "^~~",
    "${^^^^}",
    "$^^^^^^",
    "<~>",
    "{{~}}",
    "~.~()",
    "~_~",
    "[~]",
]

# Dates, times, amounts, lists, versions, product codes, paths and identifiers.
_NON_PII_TEMPLATES = [
    "20##-0!-1#",
    "1#.0!.19##",
    "0!/2#/20##",
    "20##-0!-2# 1#:3#:0#",
    "1#:2#:4#",
    "19##-20##",
    "19## 19## 20##",
    "19## 19## 20## 20##",
    "! ### ###",
    "!#.###.###",
    "$!######",
    "!###.####",
    "#.##########",
    "#." + "#" * 16,
    "! # # # # # # #",
    "!# !# !# !# !# !#",
    "!## !# !### ! !##",
    "!.#.####.###",
    "9##.3##.!#.7##",
    "978-#-###-#####-#",
    "978" + "#" * 10,
    "1!########",
    "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
    "^^##^^##^^##",
    "^^-####-####",
    "~/~/20##/~-~",
    "~_~_~#_~",
    "~ at ~.com",
    "#::#",
    "!" + "#" * 21,
    "!#.###### !.######",
    "!0000000",
    "+!#.##",
    "~~~#",
    "!###-!###",
    "1# June 20##",
    "April !, 19##",
    "sk-~-~-~-~",
]
_LABEL_SEPARATORS = [
    " ",
    " ",
    ": ",
    " = ",
    ' = "',
    "=",
    " is ",
    " number ",
    " no. ",
    " me at ",
    " #",
]


def _generate_word(rng: Random) -> str:
    n_syllables = rng.randint(1, 4)
    return "".join(
        rng.choice("bdhlmnrst") + rng.choice("aeiou") for _ in range(n_syllables)
    )


def _fill_template(template: str, rng: Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        return (
            _generate_word(rng)
            if match[0] == "~"
            else rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        )

    return re.sub("[#!%^*~]", replace_placeholder, template)


def _with_check_digits(kind: str, value: str, rng: Random) -> str:
    """Set valid check digits on all IBANs and half of the cards, and uppercase some secrets.

    The other cards are left as generated because a mistyped card number is still sensitive.
    """
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            card for card in candidates if passes_luhn(re.sub("[ -]", "", card))
        )
    use_uppercase = kind == "secret" and value.isalnum() and rng.random() < 0.2
    return value.upper() if use_uppercase else value


def _generate_password_mention(rng: Random) -> tuple[str, str, str | None, str]:
    is_password = rng.random() < 0.6
    value = _fill_template(
        rng.choice(_PASSWORD_TEMPLATES if is_password else _NON_PASSWORD_TEMPLATES), rng
    )
    if rng.random() < 0.3:
        kind = "secret" if is_password or value.isalpha() else None
        return _fill_template("~://~:", rng), value, kind, _fill_template("@~/~ ", rng)
    label = rng.choice(
        ["password", "Password", "DB_PASSWORD", "passwd", "pwd", "Passwort"]
    )
    separator = rng.choice([": ", "=", " = ", '="', '": "'])
    return (
        label + separator,
        value,
        "secret" if is_password else None,
        rng.choice([" ", '" ', "\n"]),
    )


def _generate_mention(rng: Random) -> tuple[str, str, str | None, str]:
    """Return a random `(prefix, value, kind, suffix)` tuple, with `kind` None for non-PII."""
    if rng.random() < 0.08:
        return _generate_password_mention(rng)
    kind = rng.choice(PII_KINDS)
    suffix = rng.choice([" ", " ", ". ", ", ", "\n", '" ', "! "])
    pii_prefix, non_pii_prefix = (
        rng.choice([str.lower, str.title, str.upper])(rng.choice(keywords.split()))
        + rng.choice(_LABEL_SEPARATORS)
        for keywords in (PII_KEYWORDS[kind], NON_PII_KEYWORDS)
    )
    if rng.random() < 0.3:
        prefix = rng.choice(
            [
                "",
                "",
                non_pii_prefix,
                f"{pii_prefix}{_generate_word(rng)} {_generate_word(rng)} ",
            ]
        )
        return prefix, _fill_template(rng.choice(_NON_PII_TEMPLATES), rng), None, suffix
    is_ambiguous = kind not in _UNAMBIGUOUS_TEMPLATES or (
        kind in _AMBIGUOUS_TEMPLATES and rng.random() < 0.5
    )
    template = rng.choice(
        (_AMBIGUOUS_TEMPLATES if is_ambiguous else _UNAMBIGUOUS_TEMPLATES)[kind]
    )
    can_be_non_pii = is_ambiguous or kind in ("card", "phone", "ssn")
    prefix = rng.choice(
        [pii_prefix, pii_prefix, "", "", *[non_pii_prefix] * can_be_non_pii]
    )
    is_pii = prefix == pii_prefix or not (prefix or is_ambiguous)
    value = _with_check_digits(kind, _fill_template(template, rng), rng)
    return prefix, value, kind if is_pii else None, suffix


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` short synthetic texts, each with its labelled PII spans."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            prefix, value, kind, suffix = _generate_mention(rng)
            text += (
                "".join(f"{_generate_word(rng)} " for _ in range(rng.randint(0, 8)))
                + prefix
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix
        yield text, spans
