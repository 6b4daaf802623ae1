"""Charset-specific validation and cleanup of raw text bytes.

``without_zeros`` preserves bytes that are invalid in their character set. This rules out most
Spark string functions, which would replace those bytes with U+FFFD and mask the corruption.
"""

import codecs
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    decode,
    is_valid_utf8,
    lit,
    octet_length,
    reflect,
    regexp_replace,
    replace,
    shiftright,
    translate,
    unhex,
    when,
)

from tableferry.errors import PlanError

HIGH_BYTES = bytes(range(0x80, 0x100))

# Maps source character set names to standard codec names.
_SOURCE_CHARSET_ALIASES = {
    "AL32UTF8": "utf-8",
    "AL16UTF16": "utf-16-be",
    "US7ASCII": "ascii",
    "WE8ISO8859P1": "iso8859-1",
    "EE8ISO8859P2": "iso8859-2",
    "WE8ISO8859P15": "iso8859-15",
    "EE8MSWIN1250": "cp1250",
    "CL8MSWIN1251": "cp1251",
    "WE8MSWIN1252": "cp1252",
    "EL8MSWIN1253": "cp1253",
    "CL8KOI8R": "koi8-r",
    "WE8PC850": "cp850",
    "RU8PC866": "cp866",
    "JA16SJIS": "shift_jis",
    "JA16EUC": "euc_jp",
    "ZHS16GBK": "gbk",
    "ZHT16BIG5": "big5",
    "KO16KSC5601": "euc_kr",
}


class Charset(ABC):
    """Base class for encodings. By default, NUL is 0x00 and no other character uses that byte."""

    def has_zero(self, value: Column) -> Column:
        return contains(value.cast("string"), lit("\0"))

    def without_zeros(self, value: Column) -> Column:
        """Strip NUL characters. Returns a binary or string column; other methods accept both."""
        return replace(value.cast("string"), lit("\0"))

    def zero_count(self, value: Column) -> Column:
        return octet_length(value) - octet_length(self.without_zeros(value))

    @abstractmethod
    def is_invalid(self, value: Column) -> Column:
        """Return whether the bytes are malformed, or null for null input."""

    @abstractmethod
    def decoded(self, value: Column) -> Column:
        """Decode bytes to text. Malformed input does not raise, but the result is undefined."""

    def is_undecodable(self, value: Column) -> Column:
        """Return whether the bytes are malformed or contain a character with no Unicode mapping."""
        return self.is_invalid(value)


@dataclass(frozen=True)
class Utf8(Charset):
    """UTF-8 without overlong forms, surrogates or code points above U+10FFFF."""

    def is_invalid(self, value: Column) -> Column:
        return ~is_valid_utf8(value.cast("string"))

    def decoded(self, value: Column) -> Column:
        return value.cast("string")


@dataclass(frozen=True)
class Utf16BigEndian(Charset):
    """UTF-16BE. Regex patterns match the hex-encoded value, with four digits per code unit."""

    _NONZERO_UNITS = "(?:(?!0000)....)*+"
    _WELL_FORMED = r"\A(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+\z"

    def has_zero(self, value: Column) -> Column:
        return self._may_have_zero(value) & F.hex(value).rlike(
            rf"\A{self._NONZERO_UNITS}0000"
        )

    def without_zeros(self, value: Column) -> Column:
        stripped_hex = regexp_replace(
            F.hex(value), rf"\G({self._NONZERO_UNITS})0000", "$1"
        )
        return when(self._may_have_zero(value), unhex(stripped_hex)).otherwise(value)

    def zero_count(self, value: Column) -> Column:
        return shiftright(super().zero_count(value), 1)

    def is_invalid(self, value: Column) -> Column:
        return ~F.hex(value).rlike(self._WELL_FORMED)

    def decoded(self, value: Column) -> Column:
        return when(F.hex(value).rlike(self._WELL_FORMED), decode(value, "UTF-16BE"))

    @staticmethod
    def _may_have_zero(value: Column) -> Column:
        """Prefilter by byte search so most values skip the regex, which also checks alignment."""
        return contains(value, lit(b"\0\0"))


@dataclass(frozen=True)
class SingleByteCharset(Charset):
    """Single-byte extension of ASCII, identified by its Python codec name."""

    codec: str

    @property
    def high_characters(self) -> str:
        """``HIGH_BYTES`` decoded with this codec, with U+FFFD for unassigned bytes."""
        return HIGH_BYTES.decode(self.codec, errors="replace")

    def is_invalid(self, value: Column) -> Column:
        return contains(self.decoded(value), lit("�"))

    def decoded(self, value: Column) -> Column:
        latin1_text = decode(value.cast("binary"), "ISO-8859-1")
        return translate(
            latin1_text, HIGH_BYTES.decode("latin-1"), self.high_characters
        )


@dataclass(frozen=True)
class MultiByteCharset(Charset):
    """Variable-width extension of ASCII in which the lead byte determines the character length.

    ``characters`` holds regex patterns for non-ASCII sequences, with one character class per byte.
    A value is well-formed if it parses from the start as ASCII and these sequences, even if some
    of them are unassigned.
    """

    java_name: str
    characters: tuple[str, ...]

    def is_invalid(self, value: Column) -> Column:
        latin1_text = decode(value.cast("binary"), "ISO-8859-1")
        return ~latin1_text.rlike(
            rf"\A(?:[\x00-\x7F]++|{'|'.join(self.characters)})*+\z"
        )

    def is_undecodable(self, value: Column) -> Column:
        return self.is_invalid(value) | contains(self.decoded(value), lit("�"))

    def decoded(self, value: Column) -> Column:
        # Spark's decode rejects these charsets, but URLDecoder accepts any JVM charset.
        percent_encoded = regexp_replace(F.hex(value.cast("binary")), "..", "%$0")
        decoder = lit("java.net.URLDecoder"), lit("decode")
        return when(
            value.isNotNull(), reflect(*decoder, percent_encoded, lit(self.java_name))
        )


UTF_8 = Utf8()
UTF_16BE = Utf16BigEndian()

# Multibyte charsets and their valid byte ranges, keyed by standard codec name.
_MULTIBYTE_CHARSETS = {
    "utf-8": UTF_8,
    "utf-16-be": UTF_16BE,
    "shift_jis": MultiByteCharset(
        "windows-31j", (r"[\xA1-\xDF]", r"[\x81-\x9F\xE0-\xFC][\x40-\x7E\x80-\xFC]")
    ),
    "euc_jp": MultiByteCharset(
        "EUC-JP", (r"\x8F?[\xA1-\xFE][\xA1-\xFE]", r"\x8E[\xA1-\xDF]")
    ),
    "gbk": MultiByteCharset("GBK", (r"[\x81-\xFE][\x40-\x7E\x80-\xFE]",)),
    "big5": MultiByteCharset("Big5", (r"[\x81-\xFE][\x40-\x7E\xA1-\xFE]",)),
    "euc_kr": MultiByteCharset("EUC-KR", (r"[\xA1-\xFE][\xA1-\xFE]",)),
}


def get_charset(name: str) -> Charset:
    """Look up a charset by source or standard name. Raise ``PlanError`` if it is unsupported."""
    try:
        codec = codecs.lookup(_SOURCE_CHARSET_ALIASES.get(name.upper(), name)).name
    except LookupError:
        codec = None
    if codec not in _SOURCE_CHARSET_ALIASES.values():
        raise PlanError(
            f"unsupported character set {name}; use one of {', '.join(_SOURCE_CHARSET_ALIASES)}"
        )
    return _MULTIBYTE_CHARSETS.get(codec) or SingleByteCharset(codec)
