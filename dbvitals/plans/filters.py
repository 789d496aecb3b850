"""Parse indexable conditions from a plan's filter expression.

A condition is indexable if it is an AND conjunct, outside any OR or NOT, that compares a plain
column with a value. Casts and redundant parentheses are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition kinds, from most to least selective.
NUMBER, TEXT, LIST, RANGE = KINDS = ("number", "text", "list", "range")

IDENTIFIER = r'(?:(?:"[^"]*+")++|[\p{L}_][\p{L}\p{N}_$]*+)'
_LITERAL = r"(?:'[^']*+')++"
_CAST = (
    rf"::{IDENTIFIER}(?:\.{IDENTIFIER})?(?: varying| precision)?(?:\([0-9, ]++\))?"
    r"(?: with(?:out)? time zone)?(?:\[\])*+"
)
_DIGITS = r"[0-9]++(?:\.[0-9]*+)?(?:e[+-]?[0-9]++)?"
# A function name and its opening parenthesis form one token, to distinguish it from a column.
_TOKEN = (
    rf"(?i){_LITERAL}|{_CAST}|(?:AND|OR|NOT|ANY|ALL)(?![\p{{L}}\p{{N}}_$])|\$?{_DIGITS}"
    rf"|{IDENTIFIER}(?:\.{IDENTIFIER})*+\(?|[<>=!~@&|]++|\S"
)
_CONSTANT_WORD = (
    r"(?:ANY|ARRAY|TRUE|FALSE|NULL|INTERVAL|CURRENT_\w+|LOCALTIME(?:STAMP)?)\z"
)
_COLUMN = rf"(?i)^(?!{_CONSTANT_WORD})(?:{IDENTIFIER}\.)*+({IDENTIFIER})\z"
_NUMERAL = rf"(?i)^'?[+-]?{_DIGITS}'?\z"
_ELEMENT = r'"(?:[^"\\]++|\\.)*+"|[^,\s](?:[^,]*[^,\s])?'

_SPANS = "array<struct<first: int, last: int>>"
# Stack frame for an open group: the current operand's start index, the conjuncts of completed
# operands, those of a nested group spanning the whole operand so far, and whether it has an OR.
_GROUP = f"struct<first: int, found: {_SPANS}, inner: {_SPANS}, has_or: boolean>"


def unquote_identifier(name: Column) -> Column:
    """Strip an identifier's enclosing double quotes and unescape embedded ones."""
    return F.replace(F.regexp_replace(name, r'^"|"\z', ""), F.lit('""'), F.lit('"'))


def tokenize_filter(condition: Column) -> Column:
    """Wrap a filter expression in parentheses and tokenize it, dropping casts."""
    tokens = F.regexp_extract_all(
        F.concat(F.lit("("), condition, F.lit(")")), F.lit(_TOKEN), 0
    )
    return F.filter(tokens, lambda token: ~token.startswith("::"))


def parse_conditions(tokens: Column) -> Column:
    """Return the `column_name`, `kind` and sorted `elements` of each indexable condition.

    The result is empty if quotes or brackets are unbalanced.
    """

    def extract_span_tokens(span: Column) -> Column:
        span_tokens = F.slice(
            tokens, span["first"] + 1, span["last"] - span["first"] + 1
        )
        return F.filter(span_tokens, lambda token: ~token.isin("(", ")", "[", "]", ","))

    conjuncts = F.transform(_conjuncts(tokens), extract_span_tokens)
    conditions = F.filter(
        F.transform(conjuncts, _parse_comparison), lambda x: x["kind"].isNotNull()
    )
    return F.when(_is_balanced(tokens), conditions).otherwise(F.array())


def _is_opening_bracket(token: Column) -> Column:
    return token.endswith("(") | (token == "[")


def _is_closing_bracket(token: Column) -> Column:
    return token.isin(")", "]")


def _is_balanced(tokens: Column) -> Column:
    """Check that all quotes are closed and the outermost parenthesis closes at the last token."""

    def update_depth(depth: Column, token: Column) -> Column:
        delta = (
            F.when(_is_opening_bracket(token), 1)
            .when(_is_closing_bracket(token), -1)
            .otherwise(0)
        )
        return F.when((depth > 0) & ~token.isin("'", '"'), depth + delta)

    return F.aggregate(F.slice(tokens, 2, F.size(tokens)), F.lit(1), update_depth) == 0


def _conjuncts(tokens: Column) -> Column:
    """Return the first and last token index of each conjunct, using a stack to track nesting."""

    def make_frame(
        first: Column, spans: Column, inner_spans: Column, has_or: Column
    ) -> Column:
        return F.array(F.struct(first, spans, inner_spans, has_or).cast(_GROUP))

    def make_empty_frame(first: Column) -> Column:
        return make_frame(first, F.array(), F.lit(None), F.lit(False))

    def consume_token(stack: Column, index: Column) -> Column:
        token = tokens[index]
        top = stack[0]
        parent = F.get(stack, 1)
        span = F.array(F.struct(top["first"], index - 1)).cast(_SPANS)
        spans = F.concat(top["found"], F.coalesce(top["inner"], span))
        is_or = F.upper(token) == "OR"
        next_operand_frame = make_frame(
            index + 1, spans, F.lit(None), top["has_or"] | is_or
        )
        # While a nested group is open, an empty `inner` marks that it starts the enclosing operand.
        start_marker = F.when((token == "(") & (top["first"] == index), F.array())
        extended_frame = make_frame(
            top["first"], top["found"], start_marker, top["has_or"]
        )
        inner_spans = F.when(top["has_or"], parent["inner"]).when(
            parent["inner"].isNotNull(), spans
        )
        merged_frame = make_frame(
            parent["first"], parent["found"], inner_spans, parent["has_or"]
        )
        below_top, below_parent = (
            F.slice(stack, start, F.size(stack)) for start in (2, 3)
        )
        return (
            F.when(
                _is_opening_bracket(token),
                F.concat(make_empty_frame(index + 1), extended_frame, below_top),
            )
            .when(_is_closing_bracket(token), F.concat(merged_frame, below_parent))
            .when(
                is_or | (F.upper(token) == "AND"),
                F.concat(next_operand_frame, below_top),
            )
            .otherwise(F.concat(extended_frame, below_top))
        )

    indices = F.sequence(F.lit(0), F.size(tokens) - 1)
    return F.aggregate(
        indices,
        make_empty_frame(F.lit(0)),
        consume_token,
        lambda stack: stack[0]["inner"],
    )


def _parse_comparison(part: Column) -> Column:
    column = F.get(part, 0)
    operator = F.get(part, 1)
    value_tokens = F.slice(part, 3, F.size(part))
    value_has_column = F.exists(value_tokens, lambda token: token.rlike(_COLUMN))
    is_any = F.upper(F.get(part, 2)) == "ANY"
    elements = _parse_array_elements(F.slice(part, 4, F.size(part)))
    all_numeric = F.forall(elements, lambda element: element.rlike(_NUMERAL))
    kind = (
        F.when(~column.rlike(_COLUMN) | value_has_column | (F.size(part) < 3), None)
        .when(operator.isin("<", "<=", ">", ">="), RANGE)
        .when(operator != "=", None)
        .when(is_any, F.when(all_numeric, NUMBER).when(~all_numeric, LIST))
        .when(F.array_join(value_tokens, "").rlike(_NUMERAL), NUMBER)
        .otherwise(TEXT)
    )
    return F.struct(
        unquote_identifier(F.regexp_extract(column, _COLUMN, 1)).alias("column_name"),
        kind.alias("kind"),
        F.sort_array(F.array_distinct(elements)).alias("elements"),
    )


def _parse_array_elements(tokens: Column) -> Column:
    """Parse the elements of a tokenized '{a,"b c"}' or ARRAY['a', 'b c']; otherwise return null."""

    def unquote_literal(literal: Column) -> Column:
        return F.replace(
            F.regexp_replace(literal, r"^'|'\z", ""), F.lit("''"), F.lit("'")
        )

    def unescape_element(element: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(element, r'^"|"\z', ""), r"\\(.)", "$1"
        )

    first = F.get(tokens, 0)
    rest = F.slice(tokens, 2, F.size(tokens))
    literal_body = F.regexp_replace(unquote_literal(first), r"^\{|\}\z", "")
    literal_elements = F.transform(
        F.regexp_extract_all(literal_body, F.lit(_ELEMENT), 0), unescape_element
    )
    is_array_constructor = (F.upper(first) == "ARRAY") & F.forall(
        rest, lambda token: token.rlike("^['0-9]")
    )
    return F.when(
        first.startswith("'{") & (F.size(tokens) == 1), literal_elements
    ).when(is_array_constructor, F.transform(rest, unquote_literal))
