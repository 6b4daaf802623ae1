"""Translate source SQL to the target dialect, and the target dialect to Spark SQL."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from tableferry.errors import PlanError
from tableferry.functions.names import folded_name_sql
from tableferry.functions.sql import literal, quote_identifier

_WORD_CHARS = r"\p{L}\p{N}_"

# Source-to-target syntax rewrites as (Java pattern, replacement), applied in order. The last
# pattern is anchored because it should only rewrite the first call.
_REWRITES = (
    (rf"(?i)(\A|[^{_WORD_CHARS}])sysdate(?![{_WORD_CHARS}])", "$1current_date"),
    (
        rf"(?i)(\A|[^{_WORD_CHARS}])systimestamp(?![{_WORD_CHARS}])",
        "$1current_timestamp",
    ),
    (r'(?i)("[^"]*"\."[^"]*")\."nextval"', "nextval('$1')"),
    (r"(?is)\A(.*?)to_date\(\s*('[^,]*')\s*,\s*('[^,]*')[^)]*\)", "$1to_date($2, $3)"),
)

# Match comments, string literals and qualified identifiers: Python regexes, then Java for Spark.
_IDENTIFIER = r'"[^"]*"|[^\W\d][\w$#]*'
_TOKEN = re.compile(
    rf"""(?P<comment>--[^\n]*|/\*.*?\*/)
       | '(?P<string>(?:[^']|'')*)'
       | (?:\b|(?="))(?P<names>(?:{_IDENTIFIER})(?:\.(?:{_IDENTIFIER}))*)""",
    re.VERBOSE | re.DOTALL,
)
_JAVA_IDENTIFIER = r'(?:"[^"]*+"|[\p{L}_][\p{L}\p{N}_$#]*+)'
_RELATION_REFERENCE = rf"--.*|(?s:/\*.*?\*/)|'[^']*+'|({_JAVA_IDENTIFIER})(?:\.({_JAVA_IDENTIFIER}))?(?:\.{_JAVA_IDENTIFIER})*+"

# Spark SQL constructs that can run arbitrary code, and stray delimiters that could hide them.
_FORBIDDEN = re.compile(
    r"""(?i)\b((try_)?reflect|java_method|identifier|transform)\s*\(|\busing\s*''|[`"{]|/\*"""
)

# Common source constructs that the target does not support and that have no rewrite rule.
SOURCE_ONLY_SYNTAX = (
    r"(?i)\(\+\)|\b(rownum|rowid|minus|connect\s+by)\b|\.(nextval|currval)\b"
    r"|\b(nvl2?|decode|add_months|months_between|last_day|next_day|instr|sys_guid|sys_context)\s*\("
    r"|\btrunc\s*\(\s*current_"
)

# Standard SQL to Spark SQL rewrites as (pattern, replacement), applied in order.
_STANDARD_SQL_REWRITES = (
    (r"\bfetch\s+(?:first|next)\s+rows?\s+only\b", "LIMIT 1"),
    (r"\bfetch\s+(?:first|next)\s+(\d+)\s+rows?\s+only\b", r"LIMIT \1"),
    (r"\boffset\s+(\d+)\s+rows?\b(\s+LIMIT \d+)?", r"\2 OFFSET \1"),
    (r"\bdouble\s+precision\b", "DOUBLE"),
    (r"\bchar(?:acter)?\s+varying(?=\s*\()", "VARCHAR"),
    (r"\btimestamp\s+without\s+time\s+zone\b", "TIMESTAMP_NTZ"),
    (r"\btimestamp\s+with\s+time\s+zone\b", "TIMESTAMP_LTZ"),
    (r"(?:<>|!=)\s*all(?=\s*\(\s*select\b)", " NOT IN "),
    (r"(?<![<>!^])=\s*(?:any|some)(?=\s*\(\s*select\b)", " IN "),
)

# Match parentheses, commas and string literals in SQL whose literals have been emptied.
_PUNCTUATION = re.compile(
    r"(?i)(?P<call>\w*)\s*\(|[),]|(?P<like>\blike\s*)?(?P<string>'')(?P<escape>\s*escape\b)?"
)
_FORMATTING_CALLS = ("to_date", "to_timestamp", "to_char")
# Source and target date format fields mapped to Spark patterns, with longer names first.
_DATE_FORMAT_FIELDS = {
    "SYYYY": "[ ]yyyy",
    "YYYY": "yyyy",
    "RRRR": "yyyy",
    "YY": "yy",
    "MONTH": "MMMM",
    "MON": "MMM",
    "MM": "MM",
    "DDD": "DDD",
    "DD": "dd",
    "HH24": "HH",
    "HH12": "hh",
    "HH": "hh",
    "MI": "mm",
    "SS": "ss",
    **{f"FF{digits}": "S" * digits for digits in range(1, 10)},
    "FF": "SSSSSS",
    "AM": "a",
    "PM": "a",
}
_DATE_FORMAT_TOKEN = re.compile(
    "|".join([*_DATE_FORMAT_FIELDS, r'"[^"\']+"', "[-/,.;: ]"]), re.IGNORECASE
)


def translate_expression(column: str) -> Column:
    """Translate a default, check condition or view definition to the target dialect.

    Case-folds quoted identifiers, then applies ``_REWRITES``. The SQL is treated as plain text, so
    literals and comments are affected too. Text after an unclosed quote keeps its case.
    """
    # The outer transform only binds the split result to a variable, so the text is split once.
    translated = expr(f"""
        transform(array(split({column}, '"', -1)), pieces -> array_join(
            transform(pieces, (piece, i) ->
                IF(i % 2 = 1 AND i < size(pieces) - 1, {folded_name_sql("piece")}, piece)),
            '"'))[0]""")
    for pattern, replacement in _REWRITES:
        translated = regexp_replace(translated, pattern, replacement)
    return translated


def to_spark_sql(
    text: str, resolve_relation: Callable[[str, str], str | None] | None = None
) -> str:
    """Translate standard SQL to Spark SQL, converting identifier quoting and string escaping.

    Date format masks become Spark patterns, and a backslash in a constant LIKE pattern stays
    literal unless it is the ESCAPE character. ``resolve_relation`` optionally maps a schema and
    object name to a single replacement identifier. Source-only constructs are rejected even if
    Spark supports them, and a few standard constructs that Spark lacks are rewritten.
    """
    if unsupported := re.search(SOURCE_ONLY_SYNTAX, _mask_quotes_and_comments(text)):
        raise PlanError(f"{unsupported[0].rstrip('( ')} is not standard SQL")
    for pattern, replacement in _STANDARD_SQL_REWRITES:
        for match in reversed(
            list(re.finditer(pattern, _mask_quotes_and_comments(text), re.IGNORECASE))
        ):
            text = (
                text[: match.start()] + match.expand(replacement) + text[match.end() :]
            )
    blanked_sql = _TOKEN.sub(_blank_token, text)
    literal_rewriters = _iter_literal_rewriters(blanked_sql)

    def translate_token(token: re.Match) -> str:
        if token["comment"]:
            return " "
        if token["string"] is not None:
            # Spark would parse an r immediately before the quote as a raw string prefix.
            separator = (
                " " if text[token.start() - 1 : token.start()] in ("r", "R") else ""
            )
            return separator + literal(
                next(literal_rewriters)(token["string"].replace("''", "'"))
            )
        parts = re.findall(_IDENTIFIER, token["names"])
        names = [_normalize_identifier(part) for part in parts]
        spark_parts = [
            (
                p
                if p.isascii() and p.isidentifier()
                else quote_identifier(_normalize_identifier(p))
            )
            for p in parts
        ]
        if (
            resolve_relation
            and len(names) > 1
            and (replacement := resolve_relation(names[0], names[1]))
        ):
            spark_parts[:2] = [quote_identifier(replacement)]
        return ".".join(spark_parts)

    if forbidden := _FORBIDDEN.search(blanked_sql):
        raise PlanError(f"{forbidden[0]} is not allowed here in source SQL")
    return _TOKEN.sub(translate_token, text)


def extract_referenced_relations(text: str, default_schema: str) -> Column:
    """Extract ``schema_name`` and ``object_name`` for every relation translated SQL might read.

    Any identifier outside literals and comments is a candidate relation in ``default_schema``, and
    any dot-separated pair is a candidate schema-qualified relation.
    """

    def identifiers_sql(group: int) -> str:
        return f"""transform(regexp_extract_all({text}, {literal(_RELATION_REFERENCE)}, {group}), name ->
            IF(startswith(name, '"'), replace(name, '"'), lower(name)))"""

    return expr(
        f"""array_distinct(flatten(zip_with({identifiers_sql(1)}, {identifiers_sql(2)}, (one, two) -> array(
        struct({default_schema} AS schema_name, one AS object_name),
        struct(one AS schema_name, two AS object_name)))))"""
    )


def _iter_literal_rewriters(blanked_sql: str) -> Iterator[Callable[[str], str]]:
    """Yield a rewrite function for each string literal in order, based on its context."""
    call_stack = [("", 0)]
    for match in _PUNCTUATION.finditer(blanked_sql):
        function_name, arg_index = call_stack[-1]
        if match["call"] is not None:
            call_stack.append((match["call"].lower(), 0))
        elif match[0] == ",":
            call_stack[-1] = function_name, arg_index + 1
        elif not match["string"]:
            call_stack = call_stack[:-1] or call_stack
        elif match["like"] and not match["escape"]:
            yield lambda pattern: pattern.replace("\\", "\\\\")
        else:
            yield (
                _to_spark_format
                if function_name in _FORMATTING_CALLS and arg_index == 1
                else str
            )


def _to_spark_format(mask: str) -> str:
    """Convert a date format mask to a Spark pattern. Numeric masks need no conversion."""
    if not _DATE_FORMAT_TOKEN.sub("", mask):
        parts = _DATE_FORMAT_TOKEN.findall(mask)
        return "".join(
            _DATE_FORMAT_FIELDS.get(part.upper(), part.replace('"', "'"))
            for part in parts
        )
    if re.search("[09]", mask):
        return mask
    raise PlanError(f"the date mask {mask} is not supported")


def _normalize_identifier(name: str) -> str:
    return name[1:-1] if name.startswith('"') else name.lower()


def _blank_token(token: re.Match) -> str:
    """Blank out a token's content, keeping only the word characters of identifiers."""
    return (
        "''"
        if token["string"] is not None
        else re.sub(r"\W", " ", token["names"] or " ")
    )


def _mask_quotes_and_comments(text: str) -> str:
    """Mask comments, string literals and quoted identifiers, preserving character offsets."""

    def mask_token(token: re.Match) -> str:
        if token["names"]:
            return re.sub('"[^"]*"', lambda match: '"' * len(match[0]), token[0])
        return (" " if token["comment"] else "'") * len(token[0])

    return _TOKEN.sub(mask_token, text)
