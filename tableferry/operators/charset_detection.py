"""Detect the likely encoding of invalid text and propose repairs.

When a client declares the database's charset, its bytes are stored without validation, so a UTF-8
column can contain text in any legacy charset, even in only part of a value. Several candidate
decodings are scored for each value:

- the entire value in one of the candidate charsets;
- only the invalid bytes in such a charset, keeping the well-formed sequences around them;
- UTF-8 truncated mid-character or malformed in a known way, if that explains every invalid byte.

A decoding scores higher when its characters are common, both in general and in the table's own
valid text, and when they are plausible next to the adjacent characters.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tableferry.functions.charsets import (
    HIGH_BYTES,
    UTF_8,
    UTF_16BE,
    Charset,
    SingleByteCharset,
)
from tableferry.functions.sql import literal, format_literals, quote_identifier
from tableferry.operators.audit import audited_columns
from tableferry.plans.tables import PlannedTable
from tableferry.runtime import collect_metadata, union_all
from tableferry.sources.exports import row_address

UNKNOWN = "unknown"

# Each charset's prior probability and the non-ASCII letters of its languages, most frequent first.
CANDIDATE_CHARSETS = {
    "windows-1252": (0.55, "éäüöáóíàèñçãßêåøúõôâæòùìîûëïœÿ"),
    "windows-1250": (0.12, "íáéłěóřžčęąšýżśőüöůćńăşţúűźňťďľîâ"),
    "windows-1251": (0.15, "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфіъёїє"),
    "windows-1253": (0.06, "ατοενιπρσκμηυςλάίέόγήδύωχθφώβξζψ"),
    "koi8-r": (0.05, "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфъё"),
    "ibm850": (0.07, "éäüöáóíàèñçãßêåøúõôâæòùìîûëï"),
}
COMMON_SYMBOLS = "’–“”€°«»‘„—…£§ "
# Number of observed characters at which the table's own text has the same weight as the priors.
PRIOR_WEIGHT = 200

# Log-odds for a truncated value, a mixed-charset value, each well-formed multibyte character in
# the value, and each place where such a character is adjacent to an invalid byte.
_CUT_OFF = -2.0
_MIXED = -2.0
_WELL_FORMED = -4.0
_TOUCHING = -6.0

# These patterns match text decoded as one character per byte.
_CONTINUATION_BYTE = r"[\x80-\xBF]"
_MULTIBYTE_SEQUENCE = (
    rf"(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF]{_CONTINUATION_BYTE}|\xED[\x80-\x9F]"
    rf"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3]{_CONTINUATION_BYTE}|\xF4[\x80-\x8F]){_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"
)
_BEYOND_UNICODE = rf"(?:\xF0[\x80-\x8F]|\xF4[\x90-\xBF]|[\xF5-\xF7]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}{{2}}"
_SURROGATE_HEX_SQL = "hex(53248 + ascii(substr(piece, {0})) % 64 * 64 + ascii(substr(piece, {0} + 1)) % 64)"
# Known kinds of malformed UTF-8: (name, log-odds, pattern, SQL that repairs a matching ``piece``).
_MALFORMED_UTF8_RULES = (
    (
        UNKNOWN,
        -14.0,
        rf"\xE0[\x80-\x9F]{_CONTINUATION_BYTE}|\xED[\xA0-\xBF]{_CONTINUATION_BYTE}|{_BEYOND_UNICODE}",
        "'�'",
    ),
    (
        "cesu-8",
        -4.0,
        rf"\xED[\xA0-\xAF]{_CONTINUATION_BYTE}\xED[\xB0-\xBF]{_CONTINUATION_BYTE}",
        f"decode(unhex({_SURROGATE_HEX_SQL.format(2)} || {_SURROGATE_HEX_SQL.format(5)}), 'UTF-16BE')",
    ),
    ("modified utf-8", -4.0, r"\xC0\x80", "chr(0)"),
)
# Surrogate pairs must be matched before lone surrogates.
_MALFORMED_SEQUENCE = "|".join(
    pattern for _, _, pattern, _ in reversed(_MALFORMED_UTF8_RULES)
)
_TRUNCATED_SEQUENCE = rf"(?:[\xC2-\xF4]|[\xE0-\xF4]{_CONTINUATION_BYTE}|[\xF0-\xF4]{_CONTINUATION_BYTE}{{2}})\z"

_CHARACTER_CLASSES = list(
    product(("none", "ascii", "accented", "foreign", "symbol"), (False, True))
)


def propose_repairs(table: PlannedTable) -> DataFrame:
    """Return the most likely ``charset``, ``confidence`` and ``repaired_text`` per invalid value.

    The confidence is the best decoding's share of the total likelihood of all candidates. Values
    that no candidate explains are reported as ``unknown`` with a confidence of 0, and their
    malformed parts are replaced with U+FFFD. UTF-8 columns are scanned twice, once to count
    characters and once to repair, and no table rows are shuffled.
    """
    other_charsets = {
        column.charset for column in audited_columns(table, large_objects=True)
    } - {UTF_8}
    proposals = [_propose_utf8_repairs(_text_values(table, UTF_8))]
    for charset in other_charsets:
        invalid_df = _text_values(table, charset).filter(charset.is_invalid(col("raw")))
        proposals.append(
            _propose_utf16_repairs(invalid_df)
            if charset == UTF_16BE
            else _propose_replacement_characters(invalid_df, charset)
        )
    return union_all(proposals)


def _text_values(table: PlannedTable, charset: Charset) -> DataFrame:
    map_entries = ", ".join(
        f"{literal(column.plan.name)}, binary({quote_identifier(column.field.name)})"
        for column in audited_columns(table, large_objects=True)
        if column.charset == charset
    )
    unpivot_expr = expr(
        f"explode(CAST(map({map_entries}) AS MAP<STRING, BINARY>)) AS (column_name, raw)"
    )
    return table.source.rows.select(row_address(table.source.address), unpivot_expr)


def _select_proposals(
    df: DataFrame, charset_sql: str, confidence_sql: str, text_sql: str
) -> DataFrame:
    return df.selectExpr(
        "row_addr",
        "column_name",
        f"{charset_sql} AS charset",
        f"IF(charset = '{UNKNOWN}', 0d, round({confidence_sql}, 3)) AS confidence",
        f"{text_sql} AS repaired_text",
    )


def _propose_replacement_characters(
    invalid_df: DataFrame, charset: Charset
) -> DataFrame:
    decoded_df = invalid_df.withColumn("text", charset.decoded(col("raw")))
    return _select_proposals(decoded_df, f"'{UNKNOWN}'", "0", "text")


def _propose_utf16_repairs(invalid_df: DataFrame) -> DataFrame:
    """Drop a truncated final character and replace unpaired surrogates with U+FFFD."""
    code_units_sql = "left(hex(raw), octet_length(raw) DIV 2 * 4)"
    unpaired_pattern = r"\G((?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+)...."
    repaired_df = invalid_df.selectExpr(
        "*",
        rf"regexp_replace({code_units_sql}, r'D[89AB]..\z', '') AS finished",
        f"regexp_replace(finished, r'{unpaired_pattern}', '$1FFFD') AS paired",
    )
    charset_sql = f"IF(paired = finished, 'truncated utf-16', '{UNKNOWN}')"
    return _select_proposals(
        repaired_df, charset_sql, "1", "decode(unhex(paired), 'UTF-16BE')"
    )


def _propose_utf8_repairs(values_df: DataFrame) -> DataFrame:
    texts = values_df.selectExpr("*", "string(raw) AS text")
    observed_counts = _character_counts(texts.filter("is_valid_utf8(text)"))
    # Mask complete multibyte sequences, even malformed ones, with 0x01 to isolate invalid bytes.
    sequence_pattern = literal(f"{_MULTIBYTE_SEQUENCE}|{_MALFORMED_SEQUENCE}")
    malformed_penalty_sql = " + ".join(
        f"{log_odds - _WELL_FORMED} * size(filter(kept, piece -> {_piece_matches_sql(pattern)}))"
        for _, log_odds, pattern, _ in _MALFORMED_UTF8_RULES
    )
    scored_df = (
        texts.filter("NOT is_valid_utf8(text)")
        .selectExpr("row_addr", "column_name", "decode(raw, 'ISO-8859-1') AS bytes")
        .selectExpr(
            "*",
            f"regexp_extract_all(bytes, {sequence_pattern}, 0) AS kept",
            f"regexp_replace(bytes, {sequence_pattern}, chr(1)) AS strays",
        )
        .selectExpr(
            "*",
            f"double({_WELL_FORMED} * size(kept) + {malformed_penalty_sql}) AS kept_score",
            f"regexp_extract(strays, {literal(_TRUNCATED_SEQUENCE)}, 0) AS unfinished",
            f"{_codes_sql('bytes')} AS all_codes",
            f"{_codes_sql('strays')} AS stray_codes",
        )
        .selectExpr("*", "size(filter(stray_codes, code -> code > 127)) AS stray_count")
        .selectExpr(
            "*",
            f"array_compact(array({', '.join(_candidate_decodings_sql(observed_counts))})) AS readings",
        )
        .selectExpr("*", "array_max(readings) AS best")
    )
    normalizer_sql = "aggregate(readings, 0d, (sum, reading) -> sum + exp(reading.score - best.score))"
    return _select_proposals(
        scored_df, "best.charset", f"1 / {normalizer_sql}", _repair_sql()
    )


def _candidate_decodings_sql(observed_counts: Mapping[str, Counter]) -> Iterator[str]:
    """Yield a SQL expression for each candidate decoding, which is null where it does not apply.

    Each candidate specifies the ``alphabet`` used to decode invalid bytes, whether that alphabet
    also applies to well-formed sequences, and how many trailing bytes to drop.
    """

    def build_candidate(
        condition: str,
        score: str,
        charset: str,
        alphabet="",
        whole_value=False,
        drop_bytes="0",
    ) -> str:
        return f"""IF({condition}, struct({score} AS score, {charset} AS charset,
            {literal(alphabet)} AS alphabet, {whole_value} AS whole, {drop_bytes} AS dropped), NULL)"""

    adjacency_penalty = rf"{_TOUCHING} * regexp_count(strays, r'\x01(?=\P{{ASCII}})|(?<=\P{{ASCII}})\x01')"
    for name in CANDIDATE_CHARSETS:
        charset_args = literal(name), SingleByteCharset(name).high_characters
        yield build_candidate(
            "true",
            _log_likelihood_sql("all_codes", name, observed_counts),
            *charset_args,
            whole_value=True,
        )
        mixed_score = f"{_log_likelihood_sql('stray_codes', name, observed_counts)} + kept_score + {_MIXED} + {adjacency_penalty}"
        yield build_candidate(
            "size(kept) > 0 AND stray_count > 0", mixed_score, *charset_args
        )

    truncated_score = f"kept_score + {_CUT_OFF} + {_double_array_sql(_lead_byte_likelihoods(observed_counts))}[ascii(unfinished)]"
    is_truncated = "stray_count > 0 AND stray_count = length(unfinished)"
    yield build_candidate(
        is_truncated, truncated_score, "'truncated utf-8'", drop_bytes="stray_count"
    )
    charset_cases = (
        f"WHEN exists(kept, piece -> {_piece_matches_sql(p)}) THEN '{n}'"
        for n, _, p, _ in _MALFORMED_UTF8_RULES
    )
    yield build_candidate(
        "stray_count = 0", "kept_score", f"CASE {' '.join(charset_cases)} END"
    )


def _codes_sql(text_col: str) -> str:
    """Build SQL that converts ``text_col`` to an array of byte values for scoring.

    ASCII runs score the same under all candidates, so only their ends are kept as context.
    """
    collapsed_sql = rf"regexp_replace({text_col}, r'(?<=\p{{ASCII}})\p{{ASCII}}+(?=\p{{ASCII}})', '')"
    return (
        f"transform(split(concat(' ', {collapsed_sql}, ' '), ''), byte -> ascii(byte))"
    )


def _lead_byte_likelihoods(observed_counts: Mapping[str, Counter]) -> Iterator[float]:
    """Return each byte's log-likelihood of being the UTF-8 lead byte of a non-ASCII character."""
    probabilities = Counter()
    for name, (prior, letters) in CANDIDATE_CHARSETS.items():
        for letter in letters + COMMON_SYMBOLS:
            frequency = math.exp(_log_frequency(letter, letters, observed_counts[name]))
            probabilities[letter.encode()[0]] += prior * frequency
    return (math.log(probabilities[byte] + 0.002) for byte in range(256))


def _character_counts(valid_df: DataFrame) -> dict[str, Counter]:
    """Count non-ASCII characters, ignoring case, in the texts that each candidate can encode."""
    alphabets = (
        (name, SingleByteCharset(name).high_characters.replace("�", ""))
        for name in CANDIDATE_CHARSETS
    )
    compatible_charsets = (
        f"IF(btrim(high, {literal(alphabet)}) = '', '{name}', NULL)"
        for name, alphabet in alphabets
    )
    characters_df = (
        valid_df.filter("octet_length(text) > char_length(text)")
        .selectExpr(r"regexp_replace(text, r'\p{ASCII}+', '') AS high")
        .selectExpr(
            "high",
            f"explode(array_compact(array({', '.join(compatible_charsets)}))) AS name",
        )
        .selectExpr("name", "explode(split(high, '')) AS letter")
    )
    counts = {name: Counter() for name in CANDIDATE_CHARSETS}
    for name, letter, count in collect_metadata(
        characters_df.groupBy(characters_df.columns).count(), "characters"
    ):
        counts[name][letter.lower()] += count
    return counts


def _log_likelihood_sql(
    codes_col: str, charset_name: str, observed_counts: Mapping[str, Counter]
) -> str:
    """Build SQL for the log-likelihood of ``codes_col`` in a charset, using byte lookup tables."""
    prior, letters = CANDIDATE_CHARSETS[charset_name]
    characters = (
        bytes(range(0x80)).decode() + SingleByteCharset(charset_name).high_characters
    )
    class_ids = f"array({format_literals(_CHARACTER_CLASSES.index(_classify_character(character)) for character in characters)})"
    log_frequencies = _double_array_sql(
        _log_frequency(c, letters, observed_counts[charset_name]) for c in characters
    )
    transitions = _double_array_sql(
        _transition_log_odds(prev_class, next_class)
        for prev_class, next_class in product(_CHARACTER_CLASSES, _CHARACTER_CLASSES)
    )
    return f"""aggregate(sequence(1, size({codes_col}) - 1), {math.log(prior)}d, (sum, i) -> sum
        + {log_frequencies}[{codes_col}[i]]
        + {transitions}[{class_ids}[{codes_col}[i - 1]] * {len(_CHARACTER_CLASSES)} + {class_ids}[{codes_col}[i]]])"""


def _log_frequency(
    character: str, letters: str, observed_counts: Mapping[str, int]
) -> float:
    if character.isascii():
        return 0.0
    lowercase = character.lower()
    if lowercase in letters:
        prior = 0.5 / (letters.index(lowercase) + 5)
    else:
        prior = (
            0.02 if lowercase in COMMON_SYMBOLS else 1e-9 if lowercase == "�" else 1e-4
        )
    total = sum(observed_counts.values())
    # The prior keeps at least 10% of the weight, as the invalid text may be in another language.
    prior_weight = max(PRIOR_WEIGHT, total / 9)
    frequency = (prior * prior_weight + observed_counts.get(lowercase, 0)) / (
        prior_weight + total
    )
    return math.log(frequency / 5 if character.isupper() else frequency)


def _classify_character(character: str) -> tuple[str, bool]:
    if character.isascii():
        return "ascii" if character.isalpha() else "none", character.isupper()
    if not character.isalpha():
        return "symbol", False
    is_latin = unicodedata.name(character).startswith("LATIN")
    return "accented" if is_latin else "foreign", character.isupper()


def _transition_log_odds(
    prev_class: tuple[str, bool], next_class: tuple[str, bool]
) -> float:
    """Return the log-odds of one character class following another."""
    scripts = {prev_class[0], next_class[0]}
    if "none" in scripts or scripts == {"ascii"}:
        return 0.0
    if "symbol" in scripts:
        return 0.0 if "ascii" in scripts else -2.0
    has_mixed_scripts = "foreign" in scripts and len(scripts) > 1
    script_score = (
        -5.0 if has_mixed_scripts else -2.5 if scripts == {"accented"} else 0.0
    )
    case_score = (1.0 if prev_class[1] else -4.0) if next_class[1] else 0.0
    return script_score + case_score


def _repair_sql() -> str:
    """Build SQL that decodes ``bytes`` using the ``best`` candidate decoding."""
    segment_pattern = literal(
        rf"(?:\p{{ASCII}}|{_MULTIBYTE_SEQUENCE})++|{_MALFORMED_SEQUENCE}|\P{{ASCII}}"
    )
    segments_sql = rf"""IF(best.whole, regexp_extract_all(bytes, r'\p{{ASCII}}++|\P{{ASCII}}', 0),
        regexp_extract_all(left(bytes, length(bytes) - best.dropped), {segment_pattern}, 0))"""
    repair_cases = " ".join(
        f"WHEN {_piece_matches_sql(pattern)} THEN {repair}"
        for *_, pattern, repair in _MALFORMED_UTF8_RULES
    )
    return f"""array_join(transform({segments_sql}, piece -> CASE {repair_cases}
        WHEN length(piece) = 1 AND ascii(piece) >= {HIGH_BYTES[0]}
            THEN substr(best.alphabet, ascii(piece) - {HIGH_BYTES[0] - 1}, 1)
        ELSE string(encode(piece, 'ISO-8859-1')) END), '')"""


def _piece_matches_sql(pattern: str) -> str:
    return "piece RLIKE " + literal(rf"\A(?:{pattern})\z")


def _double_array_sql(numbers: Iterable[float]) -> str:
    return f"array({', '.join(f'{number:.3f}d' for number in numbers)})"
