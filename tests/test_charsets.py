"""Tests that byte-level charset checks match Python's codecs. All corrupted text is synthetic."""

from contextlib import suppress
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from tableferry.errors import PlanError
from tableferry.functions.charsets import UTF_8, UTF_16BE, get_charset
from tableferry.jobs import quality
from tableferry.jobs.ledger import Ledger
from tableferry.operators.audit import audit_in_charsets
from tableferry.operators.charset_detection import propose_repairs
from tableferry.plans.tables import ColumnPlan
from tableferry.runtime import union_all
from tableferry.storage.tables import TableGroup
from tests.builders import make_df, planned
from tests.support import assert_rows, get_physical_plan

# Byte values on both sides of each encoding's range boundaries.
EDGE_BYTES = {
    "utf-8": bytes.fromhex("00 41 80 8F 90 9F A0 BD BF C0 C2 E0 ED EF F0 F4 F5"),
    "utf-16-be": bytes.fromhex("00 41 D7 D8 DB DC DF FE FF"),
    "cp1252": bytes.fromhex("00 41 80 81 9D E4 FF"),
    "ascii": bytes.fromhex("00 7F 80"),
}

# Sentences held out from the detector's training data, keyed by the charset to encode them in.
HELD_OUT_TEXTS = {
    "cp1252": [
        "Die Gebühren für größere Aufträge wurden geändert",
        "Le reçu a été envoyé à la société mère",
        "El envío llegará mañana a Cádiz",
        "A correção das informações não é possível",
        "Räkningen är försenad på grund av väder",
        "The client’s “final” offer – 20 € per unit",
        "MÜLLER & SÖHNE",
    ],
    "cp1250": [
        "Zamówienie zostało wysłane pocztą w środę",
        "Příští splátka bude odečtena z účtu",
        "Należność wpłynęła na właściwe konto",
    ],
    "cp1251": [
        "Счёт оплачен полностью",
        "Договор продлён до конца года",
        "Рахунок сплачено вчора",
    ],
    "koi8-r": ["Платеж поступил на счет", "Склад закрыт на ремонт"],
    "cp1253": ["Η παραγγελία στάλθηκε σήμερα", "Το τιμολόγιο είναι έτοιμο"],
    "cp850": ["Zahlung für März überwiesen", "Dépôt reçu en février"],
}


@pytest.mark.parametrize("codec", EDGE_BYTES)
def test_short_byte_sequences_match_python_codec(spark, codec):
    charset = get_charset(codec)
    unit_width = 2 if codec == "utf-16-be" else 1
    raw_col = col("raw")
    values = [
        bytes(value)
        for size in range(5)
        for value in product(EDGE_BYTES[codec], repeat=size)
    ]

    def build_expected_row(value: bytes) -> tuple:
        units = [
            value[start : start + unit_width]
            for start in range(0, len(value), unit_width)
        ]
        nonzero = [unit for unit in units if unit != bytes(unit_width)]
        try:
            text = value.decode(codec)
        except UnicodeDecodeError:
            text = None
        return (
            value,
            nonzero != units,
            b"".join(nonzero),
            len(units) - len(nonzero),
            text is None,
            text,
        )

    actual_df = (
        make_df(spark, "raw binary", *zip(values), (None,))
        .repartition(4)
        .select(
            raw_col,
            charset.has_zero(raw_col),
            charset.without_zeros(raw_col).cast("binary"),
            charset.zero_count(raw_col),
            charset.is_invalid(raw_col),
            when(~charset.is_invalid(raw_col), charset.decoded(raw_col)),
        )
    )
    assert_rows(actual_df, [*map(build_expected_row, values), (None,) * 6])


def span(first: int, last: int) -> set[int]:
    return set(range(first, last + 1))


HIGH_BYTES = span(0xA1, 0xFE)
# Valid byte values at each position of a non-ASCII character.
MULTIBYTE_RANGES = {
    "JA16SJIS": [
        [span(0xA1, 0xDF)],
        [span(0x81, 0x9F) | span(0xE0, 0xFC), span(0x40, 0xFC) - {0x7F}],
    ],
    "gbk": [[span(0x81, 0xFE), span(0x40, 0xFE) - {0x7F}]],
    "EUC-JP": [
        [HIGH_BYTES, HIGH_BYTES],
        [{0x8F}, HIGH_BYTES, HIGH_BYTES],
        [{0x8E}, span(0xA1, 0xDF)],
    ],
    "big5": [[span(0x81, 0xFE), span(0x40, 0x7E) | HIGH_BYTES]],
    "euc_kr": [[HIGH_BYTES, HIGH_BYTES]],
}


@pytest.mark.parametrize("name", MULTIBYTE_RANGES)
def test_detects_truncated_and_invalid_multibyte_sequences(spark, name):
    def is_well_formed(value: bytes) -> bool:
        return not value or any(
            all(map(set.__contains__, pattern, value))
            and is_well_formed(value[len(pattern) :])
            for pattern in [[span(0, 0x7F)], *MULTIBYTE_RANGES[name]]
            if len(pattern) <= len(value)
        )

    boundary_bytes = bytes.fromhex(
        "00 0A 3F 40 7E 7F 80 81 85 8E 8F 9F A0 A1 DF E0 FC FD FE FF"
    )
    values = [
        bytes(value)
        for size in range(4)
        for value in product(boundary_bytes, repeat=size)
    ]
    raw_col = col("raw")
    df = make_df(spark, "raw binary", *zip(values), (None,)).repartition(4)
    expected = [(value, not is_well_formed(value)) for value in values]
    assert_rows(
        df.select(raw_col, get_charset(name).is_invalid(raw_col)),
        [*expected, (None, None)],
    )


def test_multi_charset_audit_scans_once_and_stores_counts(spark, small_dir, target):
    charsets = {name: get_charset(name) for name in MULTIBYTE_RANGES}
    plan = get_physical_plan(
        audit_in_charsets(Ledger(spark, small_dir).dossiers(), charsets)
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    audit_df = quality.audit_charsets(
        spark, small_dir, target.folder.path, ["gbk", "AL32UTF8"]
    )
    counts_df = (
        TableGroup(target.folder / "logs/charsets").read("counts").drop("schema_name")
    )
    assert_rows(counts_df, audit_df.groupBy("charset", "table_name").count())
    with pytest.raises(PlanError, match="unsupported character set"):
        quality.audit_charsets(spark, small_dir, national_charset="no such set")


def test_long_utf16_text_does_not_overflow_stack(spark):
    text = "aĀ😀" * 200_000
    raw_col = col("raw")
    actual_df = make_df(
        spark, "raw binary", (f"{text}\0{text}".encode("utf-16-be"),)
    ).select(
        UTF_16BE.has_zero(raw_col), UTF_16BE.decoded(UTF_16BE.without_zeros(raw_col))
    )
    assert_rows(actual_df, [(True, text * 2)])


def test_resolves_oracle_charset_names():
    assert get_charset("al32utf8") is UTF_8
    assert get_charset("AL16UTF16") is UTF_16BE


@pytest.mark.parametrize("name", ["ISO-2022-JP", "UTF-16LE", "no such set"])
def test_unsupported_charset_raises(spark, small_dir, name):
    with pytest.raises(PlanError, match="unsupported character set"):
        quality.invalid_encoding(spark, small_dir, charset=name)


def collect_repairs(spark, *values: bytes | None) -> dict:
    df = make_df(spark, "id bigint, note binary", *enumerate(values))
    repairs = propose_repairs(planned(df, ColumnPlan("NOTE", "CLOB"))).collect()
    return {values[int(row.row_addr)]: row for row in repairs}


def test_repairs_held_out_sentences(spark):
    text_by_bytes = {
        text.encode(codec): text
        for codec, texts in HELD_OUT_TEXTS.items()
        for text in texts
    }
    repairs = collect_repairs(spark, *text_by_bytes)
    assert {raw: row.repaired_text for raw, row in repairs.items()} == text_by_bytes
    assert all(0 < row.confidence <= 1 for row in repairs.values())


def test_classifies_malformed_utf8_and_preserves_valid_parts(spark):
    cases = {
        b"a\xed\xa0\xbd\xed\xb8\x81": ("cesu-8", "a😁"),
        b"a\xc0\x80b": ("modified utf-8", "a\0b"),
        "5 €".encode()[:-1]: ("truncated utf-8", "5 "),
        b"a\xf4\x90\x80\x80b": ("unknown", "a�b"),
        b"K\xe4se " + "語 é".encode(): ("windows-1252", "Käse 語 é"),
    }
    repairs = collect_repairs(spark, *cases, None, b"", "fine �".encode())
    assert {
        raw: (row.charset, row.repaired_text) for raw, row in repairs.items()
    } == cases


def test_distinguishes_trailing_legacy_characters_from_truncated_utf8(spark):
    cases = {
        "Вот и всё".encode("cp1251"): ("windows-1251", "Вот и всё"),
        "«Il est passé»".encode("cp1252"): ("windows-1252", "«Il est passé»"),
        "café".encode("cp1252"): ("windows-1252", "café"),
        "Вёрстка готова".encode("cp1251"): ("windows-1251", "Вёрстка готова"),
        "café".encode()[:-1]: ("truncated utf-8", "caf"),
        "Вот и всё".encode()[:-1]: ("truncated utf-8", "Вот и вс"),
        "ok 😀".encode()[:-1]: ("truncated utf-8", "ok "),
    }
    repairs = collect_repairs(spark, *cases)
    assert {
        raw: (row.charset, row.repaired_text) for raw, row in repairs.items()
    } == cases


def test_proposes_repairs_for_non_utf8_charsets_with_zero_confidence_if_unknown(spark):
    rows = [
        (1, b"a\x81", "né".encode("utf-16-be")[:-1]),
        (2, b"\xe4", "a😀".encode("utf-16-be")[:-2]),
        (3, None, b"\xdc\x07" + "😀".encode("utf-16-be") + b"\xd8\x3d\0b"),
    ]
    table = planned(
        make_df(spark, "id bigint, note binary, seal binary", *rows),
        ColumnPlan("NOTE", "CLOB"),
        ColumnPlan("SEAL", "NCHAR"),
        charset=get_charset("cp1252"),
    )
    expected = [
        ("1", "note", "unknown", 0, "a�"),
        ("1", "seal", "truncated utf-16", 1, "n"),
        ("2", "seal", "truncated utf-16", 1, "a"),
        ("3", "seal", "unknown", 0, "�😀�b"),
    ]
    assert_rows(propose_repairs(table), expected)


def test_repairs_sample_notes_across_legacy_charsets(spark, samples):
    notes_df = spark.read.parquet(f"{samples}/sf0.01/legacy_notes.parquet").selectExpr(
        "string(body)"
    )
    texts = sorted(
        text for (text,) in notes_df.filter("is_valid_utf8(body)").distinct().collect()
    )
    text_by_bytes = {}
    for text, codec in product(
        texts[::2], ("cp1250", "cp1251", "cp1252", "cp1253", "koi8-r")
    ):
        with suppress(UnicodeEncodeError):
            text_by_bytes[text.encode(codec)] = text
    repairs = collect_repairs(
        spark, *text_by_bytes, *(text.encode() for text in texts[1::2])
    )
    correct_count = sum(
        row.repaired_text == text_by_bytes[raw] for raw, row in repairs.items()
    )
    assert len(repairs) > 300 and correct_count > 0.95 * len(repairs)


def test_each_invalid_sample_value_gets_one_valid_proposal(spark, data_dir):
    proposals_df = quality.charset_detection(spark, data_dir)
    assert proposals_df.filter(
        "NOT is_valid_utf8(repaired_text) OR charset IS NULL"
    ).isEmpty()
    proposal_keys_df = proposals_df.filter("column_name <> 'form_xml'").select(
        "row_addr", "column_name"
    )
    audits = quality.invalid_encoding, quality.invalid_national_encoding
    assert_rows(proposal_keys_df, union_all(audit(spark, data_dir) for audit in audits))
