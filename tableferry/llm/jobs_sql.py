"""DuckDB SQL equivalents of selected jobs, run against views named after the input tables."""

import zlib

_LOWER_CASE = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# CRC-32 lookup table, indexed by the low byte that is shifted out.
_CRC_TABLE = [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)]


def crc32_sql(text_expr: str) -> str:
    """Build SQL for the unsigned CRC-32 of a string's UTF-8 bytes, as DuckDB has no built-in."""
    return f"""xor(4294967295, list_reduce(
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode({text_expr})), '..')],
        lambda crc, byte: xor(crc >> 8, {_CRC_TABLE}[(xor(crc, byte) & 255) + 1]), 4294967295))"""


def spelling_variants_sql(words_query: str) -> str:
    """Build SQL to find spelling variants in a query's ``word`` column using single-letter deletions."""
    return f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({words_query})
    GROUP BY word HAVING length(word) >= 6 AND n >= 5),
shortened AS (
    SELECT word, i, word[:i - 1] || word[i + 1:] AS rest
    FROM words, unnest(range(1, length(word) + 1)) AS places(i)),
deletions AS (SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (i, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions UNION SELECT rest, word FROM deletions),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other,
        max(n) AS other_n
    FROM near JOIN words ON words.word = other GROUP BY near.word),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        CASE WHEN other_n >= 5 * n THEN other END AS form,
        CASE WHEN other_n >= 5 * n THEN other_n END AS form_n
    FROM words LEFT JOIN best USING (word)),
roots AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN roots ON roots.word = form)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
"""


LATIN_WORDS = rf"""
SELECT doc_id, unnest(regexp_extract_all({_LOWER_CASE}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word
FROM documents"""

SPELLING_VARIANTS = spelling_variants_sql(LATIN_WORDS)

BENCHMARK_LIKE_SAMPLE = f"""
WITH features AS (
    SELECT doc_id, unnest({_WORDS}) AS word FROM documents
    UNION ALL SELECT NULL, unnest({_WORDS}) FROM benchmark),
buckets AS (
    SELECT word, {crc32_sql("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM features)),
counts AS (
    SELECT bucket, count(doc_id)::DOUBLE AS s, (count(*) - count(doc_id))::DOUBLE AS t
    FROM features JOIN buckets USING (word) GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts),
weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform
    FROM documents LEFT JOIN (features JOIN buckets USING (word) JOIN gains USING (bucket))
        USING (doc_id)
    GROUP BY doc_id),
scores AS (SELECT *, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score FROM weights),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN drawn USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, n, array_to_string(words[i:i + n - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - n + 2)) AS starts(i) WHERE n > 0),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS i,
        unnest([array_to_string(words[j:j + n - 1], ' ') FOR j IN range(1, len(words) - n + 2)])
            AS passage
    FROM texts, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS position
          FROM passages JOIN windows USING (n, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
