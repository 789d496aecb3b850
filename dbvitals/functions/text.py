"""Text expressions for statement fingerprinting, searching, message templates and SQL quoting."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped (doubled) quote matches as two adjacent quoted strings. Possessive quantifiers keep
# matching iterative, so long literals cannot overflow the stack.
_QUOTED_LITERAL = r"(?:'[^']*+'?)++"
_BARE_NUMBER = r"(?<![A-Za-z0-9_$])[0-9]+(?:\.[0-9]+)?"
# The lookahead rules out most positions before either alternative is tried.
_LITERAL_PATTERN = rf"(?=['0123456789])(?:{_QUOTED_LITERAL}|{_BARE_NUMBER})"
_IRREGULAR_SPACING = ("  ", "\n", "\t", "\r", "\f", "\v")
# SQL reserved keywords, which must be quoted when used as column names.
_RESERVED_KEYWORDS = (
    "all analyse analyze and any array as asc asymmetric authorization binary both case cast check "
    "collate collation column concurrently constraint create cross current_catalog current_date "
    "current_role current_schema current_time current_timestamp current_user default deferrable "
    "desc distinct do else end except false fetch for foreign freeze from full grant group having "
    "ilike in initially inner intersect into is isnull join lateral leading left like limit "
    "localtime localtimestamp natural not notnull null offset on only or order outer overlaps "
    "placing primary references returning right select session_user similar some symmetric "
    "system_user table tablesample then to trailing true union unique user using variadic verbose "
    "when where window with"
).split()
_UNQUOTED_IDENTIFIER = rf"^(?!(?:{'|'.join(_RESERVED_KEYWORDS)})\z)[a-z_][a-z0-9_]*\z"


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the substrings. Several times faster than a regex."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def fingerprint(statement: Column) -> Column:
    """Normalise a statement: replace string and numeric literals with ? and collapse whitespace.

    Executions that differ only in their values get the same fingerprint. Digits in an
    identifier (region_2) or a placeholder ($1) are preserved.
    """
    has_irregular_spacing = contains_any(statement, _IRREGULAR_SPACING)
    normalised = F.when(
        has_irregular_spacing, F.regexp_replace(statement, r"\s+", " ")
    ).otherwise(statement)
    return F.trim(F.regexp_replace(normalised, _LITERAL_PATTERN, "?"))


def extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match of `pattern`, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def to_single_line(text: Column) -> Column:
    """Replace each carriage return and line feed in `text` with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def message(template: str, **values: Column) -> Column:
    """Fill each {name} placeholder from `values`, falling back to the column of that name.

    Decimals keep their scale, and nulls render as empty strings.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat_ws("", *parts)


def _escape_and_quote(text: Column, quote: str) -> Column:
    return F.concat(
        F.lit(quote), F.replace(text, F.lit(quote), F.lit(2 * quote)), F.lit(quote)
    )


def quote_identifier(name: Column) -> Column:
    """Format a column name as a SQL identifier, double-quoting it only when required."""
    return F.when(name.rlike(_UNQUOTED_IDENTIFIER), name).otherwise(
        _escape_and_quote(name, '"')
    )


def quote_qualified_name(*columns: str) -> Column:
    """Build a quoted, dot-separated name from the given columns, skipping null parts."""
    return F.concat_ws(
        ".", *(_escape_and_quote(F.col(column), '"') for column in columns)
    )


def build_in_predicate(column_name: Column, values: Column) -> Column:
    """Build a SQL IN predicate from an array of strings. Returns null if `column_name` is null."""
    in_list = F.array_join(
        F.transform(values, lambda value: _escape_and_quote(value, "'")), ", "
    )
    return F.concat(quote_identifier(column_name), F.lit(" IN ("), in_list, F.lit(")"))
