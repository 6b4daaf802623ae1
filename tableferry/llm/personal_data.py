"""Detect personally identifiable information (PII) in text by expanding anchor matches.

A single Aho-Corasick pass finds candidate positions: at-signs, digits, plus signs, URL schemes and
keywords that precede an identifier. A small deterministic parser for each PII type then finds the
boundaries around its anchors and validates the candidate. No parser backtracks or scans a range
more than a few times, so runtime is linear in the text length for any input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters, digits, whitespace
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableferry.llm.batches import column, make_batched_udf, sanitize_text

_PHONE_SEPARATORS = " ().-"
_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_HANDLE_CHARS = _ALPHANUMERIC | set("_")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(_PHONE_SEPARATORS)
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#[]@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=.~!@#$%^&*")
_KEYWORD_SEPARATORS = frozenset(whitespace + ":=#.\"'")

# URL substrings that indicate a user identifier or credentials.
_PERSONAL_URL_PARTS = (
    "/~",
    "/user/",
    "/users/",
    "/profile/",
    "user=",
    "email=",
    "token=",
    "key=",
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class ParseResult(NamedTuple):
    """The span consumed at an anchor. Even if invalid, it is not reparsed as the same PII type."""

    start: int
    end: int
    valid: bool


@dataclass(frozen=True)
class PiiType:
    """A PII type, with its lowercase anchors and the parser to call on each anchor match.

    The parser receives the text, the anchor's start and end, and the earliest allowed span start.
    """

    name: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], ParseResult | None]


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and PII ``spans``, as structs of ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, then in ``PII_TYPES`` order. Spans of the same type never overlap, but spans of different
    types may.

    Runs in a single scan with no shuffle. Null and empty texts have no spans, and long texts are
    not truncated. Rows with null or duplicate ids are processed independently, other columns are
    ignored, and empty input produces an empty result.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        spans = [
            _find_spans(text, automaton) for text in pc.ascii_lower(texts).to_pylist()
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    spans_udf = make_batched_udf(
        detect_spans, "array<struct<kind:string,start:bigint,end:bigint>>"
    )
    return docs.select(
        column(id_col), spans_udf(sanitize_text(text_col)).alias("spans")
    )


def _build_automaton() -> ahocorasick.Automaton:
    type_ids_by_anchor = defaultdict(list)
    for type_id, pii_type in enumerate(PII_TYPES):
        for anchor in pii_type.anchors:
            type_ids_by_anchor[anchor].append(type_id)
    automaton = ahocorasick.Automaton()
    for anchor, type_ids in type_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), type_ids))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    min_starts, spans = [0] * len(PII_TYPES), []
    for last_index, (length, type_ids) in automaton.iter(text):
        start, end = last_index + 1 - length, last_index + 1
        for type_id in type_ids:
            min_start = min_starts[type_id]
            if start >= min_start and (
                result := PII_TYPES[type_id].parse(text, start, end, min_start)
            ):
                min_starts[type_id] = result.end
                if result.valid:
                    spans.append((result.start, type_id, result.end))
    return [
        (PII_TYPES[type_id].name, start, end) for start, type_id, end in sorted(spans)
    ]


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse an email address: a local part, ``@`` and two or more dot-separated domain labels."""
    start = _scan_backward(text, at, _EMAIL_LOCAL_CHARS, floor)
    end, num_labels = _scan_dotted_parts(text, after, _DOMAIN_LABEL_CHARS)
    return ParseResult(start, end, True) if start < at and num_labels > 1 else None


def _parse_ip_address(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets from 0 to 255."""
    end, num_parts = _scan_dotted_parts(text, start, _DIGITS, most=4)
    octets = (part.lstrip("0") for part in text[start:end].split("."))
    return ParseResult(
        start, end, num_parts == 4 and all((len(n), n) <= (3, "255") for n in octets)
    )


def _parse_card_number(text: str, start: int, after: int, _floor: int) -> ParseResult:
    """Parse 12 to 19 digits passing the Luhn check, optionally split by single spaces or hyphens."""
    end = _scan_forward(text, after, _DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in _DIGITS:
        end = _scan_forward(text, end + 1, _DIGITS)
    number = _extract_digits(text[start:end])
    return ParseResult(start, end, 12 <= len(number) <= 19 and _passes_luhn(number))


def _parse_phone_number(text: str, start: int, after: int, _floor: int) -> ParseResult:
    """Parse an international phone number: ``+`` and 9 to 15 digits, with optional separators."""
    number = text[start : _scan_forward(text, after, _PHONE_CHARS)].rstrip(
        _PHONE_SEPARATORS
    )
    return ParseResult(
        start, start + len(number), 9 <= len(_extract_digits(number)) <= 15
    )


def _parse_handle(text: str, at: int, after: int, _floor: int) -> ParseResult | None:
    """Parse ``@`` and a 3 to 30 character username, unless preceded by a word or email local part."""
    prev_char = text[at - 1 : at]
    if prev_char in _EMAIL_LOCAL_CHARS or prev_char.isalnum():
        return None
    end = _scan_forward(text, after, _HANDLE_CHARS)
    return ParseResult(
        at, end, 3 <= end - after <= 30 and not text[after:end].isdigit()
    )


def _parse_personal_url(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a URL that contains credentials, a user profile path or an identifying parameter."""
    start = _scan_backward(text, at, _ALPHANUMERIC, floor)
    rest = text[after : _scan_forward(text, after, _URL_CHARS)].rstrip(".,;:!?")
    is_personal = "@" in rest or any(part in rest for part in _PERSONAL_URL_PARTS)
    return ParseResult(start, after + len(rest), start < at and is_personal)


def _make_keyword_parser(
    parse_value: Callable[[str, int, str], ParseResult | None],
) -> Callable[..., ParseResult | None]:
    """Build a parser for the value that follows a whole-word keyword match.

    ``parse_value`` receives the text, the value's start and the separator after the keyword.
    """

    def parse_after_keyword(
        text: str, at: int, after: int, _floor: int
    ) -> ParseResult | None:
        start = _scan_forward(text, after, _KEYWORD_SEPARATORS)
        if start == after or text[at - 1 : at].isalnum():
            return None
        return parse_value(text, start, text[after:start])

    return parse_after_keyword


def _parse_iban(text: str, start: int, _filler: str) -> ParseResult | None:
    """Parse an IBAN: 15 to 34 letters and digits, optionally grouped, with a valid checksum."""
    iban, end = "", start - 1
    for group in text[start : start + 48].split(" "):
        length = _scan_forward(group, 0, _ALPHANUMERIC)
        iban = iban + group[:length]
        end = end + 1 + length
        if 15 <= len(iban) <= 34 and _passes_iban_checksum(iban):
            return ParseResult(start, end, True)
        if not 0 < length == len(group):
            break
    return None


def _number(fewest: int, most: int) -> Callable[[str, int, str], ParseResult | None]:
    """Build a parser for a number of ``fewest`` to ``most`` digits, with optional separators."""

    def parse(text: str, start: int, _filler: str) -> ParseResult | None:
        number = text[start : _scan_forward(text, start, _PHONE_CHARS)].rstrip(
            _PHONE_SEPARATORS
        )
        valid = fewest <= len(_extract_digits(number)) <= most
        return ParseResult(start, start + len(number), valid) if number else None

    return parse


def _parse_secret(text: str, start: int, filler: str) -> ParseResult | None:
    """Parse a value after ``:`` or ``=`` that has at least 8 characters and is not all letters."""
    if ":" not in filler and "=" not in filler:
        return None
    value = text[start : _scan_forward(text, start, _SECRET_CHARS)].rstrip(".")
    return ParseResult(
        start, start + len(value), len(value) >= 8 and not value.isalpha()
    )


def _scan_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_backward(
    text: str, position: int, allowed: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_dotted_parts(
    text: str, start: int, allowed: frozenset[str], most: int = -1
) -> tuple[int, int]:
    """Scan dot-separated parts from ``start`` and return the end offset and the part count."""
    end, num_parts = start, 0
    while (
        num_parts != most and (part_end := _scan_forward(text, start, allowed)) > start
    ):
        end = part_end
        num_parts = num_parts + 1
        start = part_end + 1
        if text[part_end:start] != ".":
            break
    return end, num_parts


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _passes_luhn(number: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _passes_iban_checksum(iban: str) -> bool:
    rotated = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return iban[:2].isalpha() and iban[2:4].isdigit() and int(rotated) % 97 == 1


PII_TYPES = (
    PiiType("email", ("@",), _parse_email),
    PiiType("ip", tuple(digits), _parse_ip_address),
    PiiType("card", tuple(digits), _parse_card_number),
    PiiType("phone", tuple(f"+{digit}" for digit in digits), _parse_phone_number),
    PiiType(
        "tel",
        ("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(_number(7, 15)),
    ),
    PiiType("handle", ("@",), _parse_handle),
    PiiType("url", ("://",), _parse_personal_url),
    PiiType("iban", ("iban",), _make_keyword_parser(_parse_iban)),
    PiiType(
        "account",
        ("account", "account no", "account number", "acct"),
        _make_keyword_parser(_number(6, 20)),
    ),
    PiiType(
        "ssn", ("ssn", "social security number"), _make_keyword_parser(_number(9, 9))
    ),
    PiiType(
        "secret",
        ("token", "password", "secret", "api_key", "apikey"),
        _make_keyword_parser(_parse_secret),
    ),
)
