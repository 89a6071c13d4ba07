"""Format and context features of candidate spans, used by the tree-based PII classifier."""

import ipaddress
import math
import re
from collections import Counter

from strayhit.llm.pii.spans import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Context keywords for each PII kind, in English, German, French and Spanish.
PII_CUES = {
    "email": "email mail contact write reach kontakt courriel correo".split(),
    "ip": "ip ipv6 address host client server adresse dirección".split(),
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon handy téléphone teléfono móvil".split(),
    "ssn": "ssn social security taxpayer".split(),
    "iban": "iban account bank transfer konto compte cuenta".split(),
    "secret": "password passwd pwd secret token key apikey bearer auth passwort contraseña".split(),
}
# Context keywords for numbers and codes that resemble PII but are not.
NON_PII_CUES = (
    "order invoice tracking serial isbn ean sku part ref reference ticket version build commit"
    " sha md5 checksum hash uuid id timestamp total bestellung rechnung commande facture pedido"
).split()
# Access key prefixes of widely used services.
SECRET_PREFIXES = ("AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "eyJ")

_SPECIAL_CHARACTERS = " -.:/(+@_"
_WORD_RE = re.compile(r"[^\W_]+")
_HEX_RE = re.compile(r"[0-9a-fA-F]+")
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4
_PII_CUE_SETS = {kind: frozenset(words) for kind, words in PII_CUES.items()}
_NON_PII_CUE_SET = frozenset(NON_PII_CUES)


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a span."""
    return [
        *(span.kind == kind for kind in KINDS),
        *_extract_format_features(span.kind, text[span.start : span.end]),
        *_extract_context_features(text, span),
    ]


def _extract_format_features(kind: str, value: str) -> list[float]:
    char_counts = Counter(value)
    digits = extract_digits(value)
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(n * math.log2(n / len(value)) for n in char_counts.values()) / len(value),
        max(map(len, _WORD_RE.findall(value)), default=0),
        int(digits[0]) if digits else -1,
        bool(_HEX_RE.fullmatch(value)),
        _is_well_formed(kind, value),
        *(char_counts[char] for char in _SPECIAL_CHARACTERS),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(extract_digits(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return value.startswith(SECRET_PREFIXES)
        case "email":
            return value[-2:].isalpha() and (" at " not in value or " dot " in value)
        case "ip":
            return _is_ip_address(
                value if ":" in value else ".".join(re.findall("[0-9]+", value))
            )
    return False


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _extract_context_features(text: str, span: Span) -> list[float]:
    left = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    right = text[span.end : span.end + _CONTEXT_CHARACTERS]
    words_before = _WORD_RE.findall(left.lower())[::-1]
    words_after = _WORD_RE.findall(right.lower())
    return [
        _cue_proximity(words_before, _PII_CUE_SETS[span.kind]),
        _cue_proximity(words_after, _PII_CUE_SETS[span.kind]),
        _cue_proximity(words_before, _NON_PII_CUE_SET),
        left.rstrip(" \"'").endswith(("=", ":")),
        left.endswith(('"', "'")),
        left[-2:-1].isdigit()
        and left[-1] != " "
        or right[1:2].isdigit()
        and right[0] != " ",
        sum(
            word.isdigit() and len(word) <= 4
            for word in words_before[:2] + words_after[:2]
        ),
    ]


def _cue_proximity(words: list[str], cues: frozenset[str]) -> int:
    """Score the nearest cue word: higher is closer to the span, and 0 means none is in range."""
    distances = (
        index for index, word in enumerate(words[:_CONTEXT_WORDS]) if word in cues
    )
    return _CONTEXT_WORDS - next(distances, _CONTEXT_WORDS)
