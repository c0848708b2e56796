"""Detect and mask PII (emails, IP addresses, card and phone numbers), including obfuscated forms.

Patterns first run on the raw text. A chain of transducers then normalises escapes, homoglyphs and
spelled-out digits and punctuation, and the patterns run again. Each transducer records its edits,
so matches in the normalised text can be mapped back to offsets in the original.
"""

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from starmart.llm.texts import map_text_chunks

# `(*SKIP)` avoids retrying a failed run from each of its characters without changing the matches.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PERSONAL_KINDS = tuple(_PATTERNS)

# Map Cyrillic letters, Greek letters and punctuation to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "асԁеһіјорѕхуАВСЕНІЈКМОРЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "·。−",
    "acdehijopsxyABCEHIJKMOPSTX" "aikvopuABEZHIKMNOPTYX" "..-",
)
# Letters used in place of digits within a number.
_DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")
# Replacements for invisible characters, dashes and spaces, keyed by Unicode category.
_REPLACEMENTS_BY_CATEGORY = {"Cf": "", "Pd": "-", "Zs": " "}
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT_WORD = f"(?:{'|'.join(_DIGITS)})"
_REPEATS = {"double": 2, "triple": 3}
_REPEAT_WORD = f"(?:{'|'.join(_REPEATS)})"
_NUMBER_WORD = f"(?:{_DIGIT_WORD}|{_REPEAT_WORD}|oh)"
_AT_WORD = "(?:at|arroba|arobase)"
_DOT_WORD = "(?:dot|punkt|point|punto)"
_OPEN = r" {0,3}[\[({<] ?"
_CLOSE = r" ?[\])}>] {0,3}"
_OBFUSCATED_AT = rf"{_OPEN}(?:{_AT_WORD}|@){_CLOSE}| ?@ |_at_| -{_AT_WORD}- "
_OBFUSCATED_DOT = (
    rf"{_OPEN}(?:{_DOT_WORD}|\.){_CLOSE}| (?:{_DOT_WORD}|-{_DOT_WORD}-|\.) |_dot_"
)
# Common generic top-level domains, and English words that could be mistaken for country codes.
_GENERIC_TLD = "(?:com|org|net|edu|gov|mil|int|info|biz|app|dev|xyz|online|tech|email)"
_SHORT_WORD = (
    "(?:am|an|as|at|be|by|do|go|he|if|in|is|it|me|my|no|of|on|or|so|to|up|us|we)"
)
_TOP_LEVEL_DOMAIN = rf"(?:{_GENERIC_TLD}|(?!{_SHORT_WORD}[ '’]\w)[a-z]{{2}})\b"
# Treat a bare "at" as "@" only if it precedes a domain with an obfuscated dot, follows a likely
# email local part, or is uppercase between lowercase words.
_PLAIN_AT = (
    rf" {_AT_WORD} (?=[a-z0-9.-]{{1,253}}(?:{_OBFUSCATED_DOT})"
    rf"(?:[a-z0-9-]{{1,63}}(?:\.|{_OBFUSCATED_DOT})){{0,8}}{_TOP_LEVEL_DOMAIN})"
    rf"|(?<=[a-z][._0-9][a-z0-9]{{1,64}}) {_AT_WORD} (?=[a-z0-9.-]{{1,253}}\.{_TOP_LEVEL_DOMAIN})"
    r"|(?-i: AT (?<=[a-z] AT )(?=[a-z]))"
)
# Any text with detectable PII matches this, so one fast pass per chunk filters out the rest.
_PREFILTER_PATTERN = (
    rf"[0-9@\[({{<_]|&#?\w+;|[^\x00-\x7F\xC0-\xFF]|(?i:\b{_NUMBER_WORD}\W+{_NUMBER_WORD}\b"
    rf"| (?:{_DOT_WORD}|-[a-z]+-|\.) | {_AT_WORD} \S+\.\S)"
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "hidden": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match with code point offsets (end exclusive) and whether it was obfuscated."""

    kind: str
    start: int
    end: int
    hidden: bool = False


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a `personal_data` array of `Span`s, sorted by start and then `PERSONAL_KINDS` order.

    IP addresses require octets up to 255, card numbers 14 to 19 digits that pass the Luhn check,
    and phone numbers a leading plus and 10 to 15 digits. Spans may overlap.

    Null or empty text yields no spans. Each row's full text is scanned independently in linear
    time, so duplicate rows get identical results and empty input gives empty output. An existing
    `personal_data` column is overwritten; other columns are unchanged, including nulls.
    """
    return_type = "array<struct<kind: string, start: long, end: long, hidden: boolean>>"
    spans = map_text_chunks(
        text, lambda texts: pa.array(_scan_chunk(texts), _SPANS_TYPE), return_type
    )
    return docs.withColumn("personal_data", spans)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace `find_personal_data` matches with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def mask_chunk(texts: list[str]) -> pa.Array:
        return pa.array(map(_mask_spans, texts, _scan_chunk(texts)), pa.string())

    return docs.withColumn(
        text, when(isnotnull(text), map_text_chunks(text, mask_chunk, "string"))
    )


def scan_text(text: str) -> list[Span]:
    """Return the PII spans in the raw text, plus any found or extended after normalisation."""
    spans = {span[:3]: span for span in _detect_identifiers(text)}
    normalized, edit_history = text, []
    for transducer in _TRANSDUCERS:
        normalized, edits = transducer.rewrite(normalized)
        edit_history.append(edits)
    for kind, start, end, _ in (
        _detect_identifiers(normalized) if any(edit_history) else ()
    ):
        if kind == "email" and not normalized[end - 2 : end].isalpha():
            continue
        for edits in reversed(edit_history):
            start = _get_source_range(edits, start)[0]
            end = _get_source_range(edits, end - 1)[1]
        # Treat a single number word (e.g. "one" or "un") after a complete number as ordinary text.
        if kind == "email" or (kind, start, text.rfind(" ", start, end)) not in spans:
            spans.setdefault((kind, start, end), Span(kind, start, end, hidden=True))
    return sorted(
        spans.values(), key=lambda s: (s.start, PERSONAL_KINDS.index(s.kind), s.end)
    )


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class _Transducer(NamedTuple):
    """A rewrite rule that replaces each `pattern` match with `output(match)` and records edits."""

    pattern: str
    output: Callable[[str], str]

    def rewrite(self, text: str) -> tuple[str, list[_Edit]]:
        edits: list[_Edit] = []

        def replace(match: regex.Match) -> str:
            replacement = self.output(match[0])
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return regex.sub(self.pattern, replace, text), edits


def _get_source_range(edits: Sequence[_Edit], position: int) -> tuple[int, int]:
    """Map an output character position to its start and end offsets in the input."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else _Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    position += edit.source_end - edit.end
    return position, position + 1


def _normalize_character(character: str) -> str:
    if character.isdigit():
        return str(unicodedata.digit(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    fallback = normalized if normalized.isascii() else character
    return _REPLACEMENTS_BY_CATEGORY.get(unicodedata.category(character), fallback)


def _expand_repeated_digit(phrase: str) -> str:
    return " ".join(phrase[-1] * _REPEATS.get(phrase[:-2].lower(), 1))


_TRANSDUCERS = (
    _Transducer(
        r"&#?\w{1,8};|%[2-7][0-9A-Fa-f]", lambda escape: html.unescape(unquote(escape))
    ),
    _Transducer(r"[^\x00-\x7F\xC0-\u024F\u3400-\uD7AF]", _normalize_character),
    _Transducer(
        r"(?<!\S)(?:[\w.+-] ){2,64}+@(?: [\w.-]){3,252} \w\b",
        lambda spaced_email: spaced_email.replace(" ", ""),
    ),
    _Transducer(
        rf"(?i)\b{_DIGIT_WORD}\b", lambda name: _DIGITS.get(name.lower(), name)
    ),
    _Transducer(
        rf"(?i)oh\b(?<=(?:[0-9]|{_REPEAT_WORD})(?:[ -]oh){{1,18}})", lambda _: "0"
    ),
    _Transducer(rf"(?i)\b{_REPEAT_WORD}[ -][0-9]\b", _expand_repeated_digit),
    _Transducer(rf"(?i){_OBFUSCATED_AT}|{_PLAIN_AT}", lambda _: "@"),
    _Transducer(rf"(?i){_OBFUSCATED_DOT}", lambda _: "."),
    # Only offsets are reported, so any ASCII letter can replace an accented one in an address.
    _Transducer(
        r"[\xC0-\u024F\u0300-\u036F](?:(?=[\w.+-]{0,64}+@)|(?<=@[\w.-]{1,253}))",
        lambda _: "a",
    ),
    _Transducer(
        r"\b(?=[OoIl]{0,3}[0-9])[0-9]{0,18}+[OoIl][0-9OoIl]{0,18}\b",
        lambda number: number.translate(_DIGIT_HOMOGLYPHS),
    ),
    _Transducer(r"(?i)\bplus ?(?=[0-9])", lambda _: "+"),
    _Transducer(r"(?<=\b[0-9])(?: |, )(?=[0-9]\b)", lambda _: ""),
)


def _detect_identifiers(text: str) -> Iterator[Span]:
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            if _is_valid(kind, match[0]):
                yield Span(kind, *match.span())


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split(".")
        )
    digits = [int(character) for character in candidate if character.isdigit()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _scan_chunk(texts: list[str]) -> list[list[Span]]:
    scan_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        scan_text(text) if needs_scan else []
        for text, needs_scan in zip(texts, scan_mask)
    ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
