"""Synthetic labelled examples for bootstrapping a PII detector when no annotated text is available.

Each example embeds a PII value or a non-PII lookalike in filler words, with or without a preceding
cue word. All values are randomly generated and contain no real personal data. The labelling policy
is that a distinctive format is PII unless its context indicates otherwise, while a bare number or
hash is PII only if its context indicates so.
"""

import string
from collections.abc import Callable, Iterator
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strayhit.llm.pii.features import PII_CUES, NON_PII_CUES, SECRET_PREFIXES
from strayhit.llm.pii.spans import Span, extract_digits, iban_remainder, passes_luhn

# Each template placeholder expands to one random character from its alphabet; `~` expands to a word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = "the of and to in is for with that on was der die und le la de el que en por".split()
_SYLLABLES = "an be ca do el fi ga ho in jo ka li mo nu or pa ri so tu ve mé jü".split()
_CUE_TEMPLATES = (
    "{} ",
    "{}: ",
    "{} is ",
    "{} number ",
    "{}=",
    '{} = "',
    "my {} ",
    "{} no. ",
)
_VALUE_SUFFIXES = (" ", " ", " ", ". ", ", ", ".\n", "!! ", "### ", " | ")


class _ValueFormat(NamedTuple):
    """Templates and labelling rules for one value format.

    `kind` is None for values that are never PII. `alone` is True if the value is PII without a cue.
    """

    kind: str | None
    layouts: tuple[str, ...]
    alone: bool = True
    can_be_harmless: bool = False
    finish: Callable[[str], str] = str


def _add_luhn_check_digit(number: str) -> str:
    candidates = (number[:-1] + digit for digit in string.digits)
    return next(
        candidate for candidate in candidates if passes_luhn(extract_digits(candidate))
    )


def _set_iban_checksum(iban: str) -> str:
    return f"{iban[:2]}{98 - iban_remainder(iban.replace(' ', '')):02}{iban[4:]}"


_CARD_TEMPLATES = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
)
_NATIONAL_PHONE_TEMPLATES = (
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0###/#######",
)
_IBAN_TEMPLATES = (
    "DE00" + "#" * 18,
    "FR00" + " ####" * 5 + " ###",
    "GB00 ^^^^ #### #### #### ##",
)
_VALUE_FORMATS = (
    _ValueFormat("email", ("~.~@~.com", "~##@~.~.org", "~ @ ~.net", "~_~@~.de")),
    _ValueFormat(
        "email",
        ("~ [at] ~ [dot] com", "~(at)~.org", "~ at ~ dot net", "~.~ AT ~ DOT fr"),
    ),
    _ValueFormat(
        "ip", ("1##[.]##[.]#[.]1#", "1# dot 1## dot # dot 2#", "2%%%:%%%::%%:%%%%")
    ),
    _ValueFormat("ip", ("2%%%" + ":%%%%" * 7, "fe80::%%%%:%%:%%%%", "1##.2#.#.1##")),
    _ValueFormat(
        "card",
        (*_CARD_TEMPLATES, "3### ###### #####", "4" + "#" * 12),
        finish=_add_luhn_check_digit,
    ),
    _ValueFormat("card", _CARD_TEMPLATES, can_be_harmless=True),
    _ValueFormat("card", ("#" * 16, "3" + "#" * 14), can_be_harmless=True),
    _ValueFormat(
        "card",
        ("#" * 13, "#" * 14, "#" * 18, "#" * 19),
        alone=False,
        can_be_harmless=True,
    ),
    _ValueFormat(
        "phone",
        ("(###) ###-####", "+1 (###) ###-####", "+1-###-###-####", "1-###-###-####"),
    ),
    _ValueFormat(
        "phone",
        ("+## ## #### ####", "+### #########", "00## ### #######", "(0##) ### ####"),
    ),
    _ValueFormat("phone", _NATIONAL_PHONE_TEMPLATES, can_be_harmless=True),
    _ValueFormat(
        "phone",
        ("#" * 10, "0" + "#" * 10, "### ### ####"),
        alone=False,
        can_be_harmless=True,
    ),
    _ValueFormat("ssn", ("###-##-####",), can_be_harmless=True),
    _ValueFormat("ssn", ("#" * 9, "### ## ####"), alone=False, can_be_harmless=True),
    _ValueFormat("iban", _IBAN_TEMPLATES, finish=_set_iban_checksum),
    _ValueFormat(
        "iban",
        ("^^##" + "#" * 12, "^^## ^^^^ #### ####"),
        alone=False,
        can_be_harmless=True,
    ),
    _ValueFormat(
        "secret", tuple(prefix + "#" + "*" * 27 for prefix in SECRET_PREFIXES)
    ),
    _ValueFormat(
        "secret", ("%" * 32, "%" * 40, "%" * 64), alone=False, can_be_harmless=True
    ),
    _ValueFormat(
        "secret",
        ("%" * 32, "%" * 40),
        alone=False,
        can_be_harmless=True,
        finish=str.upper,
    ),
    _ValueFormat(
        "secret",
        ("#" + "*" * 23, "#" + "*" * 42 + "="),
        alone=False,
        can_be_harmless=True,
    ),
    _ValueFormat(
        "secret",
        ("~##!**", "^~####", "#" + "*" * 11),
        alone=False,
        can_be_harmless=True,
    ),
    _ValueFormat(
        None,
        ("##:##:##", "%%:%%:%%:%%:%%:%%", "9##.#.#.###", "#.##.7##.#", "0#/##/20##"),
    ),
    _ValueFormat(
        None,
        (
            "~ at ~.com",
            "~ at #.##",
            "~ @ ##.##",
            "~ at ~.~",
            "0#.##.19##",
            "0#-##-20##",
        ),
    ),
    _ValueFormat(
        None,
        (
            "~: ~~",
            "~ = ~(~)",
            "~=~_~.~",
            "https://~.org/~/####",
            '~: "~~"',
            "~: ######",
        ),
    ),
    _ValueFormat(
        None, ("key: ~~", "token = ~_~()", "password = ~.~", "secret: ~~", "auth=~_~")
    ),
    _ValueFormat(
        None, ("~-~-~-~-####", "~/~/~_~/##", "%" * 8 + "-%%%%" * 3 + "-" + "%" * 12)
    ),
    _ValueFormat(
        None, (" ".join(["####"] * 7), " ".join(["0#", "##", "###", "####"] * 3))
    ),
    _ValueFormat(
        None, ("0." + "#" * 16, "#." + "#" * 15, "##." + "#" * 10, "97#-#-###-#####-#")
    ),
)


def synthetic_examples(
    spark: SparkSession, n: int = 12_000, seed: int = 42
) -> DataFrame:
    """Generate `n` rows of `text` with ground-truth `spans`, deterministically for a given seed."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(Random(f"{seed}:{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            texts = pa.array([text for text, _ in examples], pa.string())
            spans = pa.array(
                [text_spans for _, text_spans in examples], pa.list_(span_type)
            )
            yield pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])

    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
    examples_df = spark.range(n).mapInArrow(generate_batches, schema)
    # Without a shuffle, the downstream Python UDF would run in the same task. Each core would then
    # start a second Python worker and keep it for the rest of the session.
    return examples_df.repartition(spark.sparkContext.defaultParallelism)


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    """Generate a labelled text with one value, or occasionally two adjacent ones as in a contact list."""
    text, spans = _random_filler(rng), []
    for _ in range(rng.choice((1, 1, 1, 2))):
        value_format = rng.choice(_VALUE_FORMATS)
        cues = rng.choice((None, None, PII_CUES.get(value_format.kind), NON_PII_CUES))
        cue_prefix = rng.choice(_CUE_TEMPLATES).format(rng.choice(cues)) if cues else ""
        text += rng.choice((str, str, str.upper, str.capitalize))(cue_prefix)
        value = value_format.finish(
            _fill_template(rng.choice(value_format.layouts), rng)
        )
        if cues is NON_PII_CUES:
            is_pii = value_format.alone and not value_format.can_be_harmless
        else:
            is_pii = value_format.alone or bool(cues)
        if value_format.kind and is_pii:
            spans.append(Span(value_format.kind, len(text), len(text) + len(value)))
        text += value + '"' * cue_prefix.endswith('"') + rng.choice(_VALUE_SUFFIXES)
    return text + _random_filler(rng), spans


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        (
            _random_word(rng)
            if char == "~"
            else rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))
        )
        for char in template
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def _random_filler(rng: Random) -> str:
    n_words = rng.randrange(7)
    words = (
        rng.choice((_random_word(rng), rng.choice(_FILLER_WORDS)))
        for _ in range(n_words)
    )
    return "".join(f"{word} " for word in words)
