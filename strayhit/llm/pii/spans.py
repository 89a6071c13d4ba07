"""Strict PII matching rules and candidate span generators. Every pattern runs in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

# Prefilter: every span contains or directly follows a match, so lines without one are skipped.
TRIGGER_PATTERN = r"[0-9@=:]|[\[(](?:at|AT)[\])]| (?:dot|DOT) "

_TRIGGER_RE = re.compile(TRIGGER_PATTERN)
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]")

_AT_PATTERN = r"(?:@| ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) )"
_DOT_PATTERN = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) )"
_DOMAIN_LABEL_PATTERN = r"[\w-]{1,63}+"
_CANDIDATE_REGEXES = tuple(
    (kind, re.compile(rf"(?<![\w+]){prefix}(?P<span>{pattern})(?!\w)"))
    for kind, prefix, pattern in (
        (
            "email",
            r"(?<![.%-])",
            rf"[\w.%+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,5}}",
        ),
        ("ip", "", rf"[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}"),
        ("ip", "(?<!:)", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", "", r"[0-9]{13,19}"),
        ("card", "", r"[0-9]{4}(?:(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{5})"),
        (
            "phone",
            "",
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
        ),
        (
            "phone",
            "",
            r"(?:\+|00)[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){7,12}",
        ),
        ("phone", "", r"(?:\(0[0-9]{1,4}\)|0[0-9])(?:[ ./-]?[0-9]){6,10}"),
        ("ssn", "", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
        ("iban", "", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
        ("secret", "(?<![/-])", r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}"),
        ("secret", r"""\w{1,40}+["']? ?[:=] ?["']?""", r"""[^\s"',;]{6,200}"""),
    )
)


class Span(NamedTuple):
    """A text range in code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_trigger_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line containing a trigger. Spans never cross a newline."""
    end = 0
    while match := _TRIGGER_RE.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) + 1 or len(text)
        yield start, end


def find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield strict-rule spans in `text[start:end]`: each kind's leftmost matches that pass validation."""
    yield from _find_email_spans(text, start, end)
    for match in _IP_RE.finditer(text, start, end):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD_RE.finditer(text, start, end):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_RE.finditer(text, start, end):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield possible PII spans in `text[start:end]`. They may overlap, and most need context to classify."""
    for kind, pattern in _CANDIDATE_REGEXES:
        for match in pattern.finditer(text, start, end):
            yield Span(kind, *match.span("span"))


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return _NON_DIGIT_RE.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN gives 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_email_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Find emails by scanning back from each `@`; matching the local part first would be quadratic."""
    for domain_match in _DOMAIN_RE.finditer(text, start, end):
        email_start = start + len(
            text[start : domain_match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if email_start < domain_match.start():
            yield Span("email", email_start, domain_match.end())
            start = domain_match.end()
        else:
            start = domain_match.start() + 1
