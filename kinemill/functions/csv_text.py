"""SQL expressions for parsing and writing the loggers' CSV dialect."""

from collections.abc import Iterable, Sequence

from kinemill.functions.sql import literal
from kinemill.schema import NULL_VALUES

# Stricter than a cast, which also accepts `1d`, `2f` and hexadecimal floats.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:infinity|inf)) *+\z"
)
_PLAIN_NUMBER_PATTERN = r"\A[-.0-9]*+\z"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def split_lines(content: str) -> str:
    """Split file content into non-empty lines, stripping the byte-order mark and line endings."""
    separator_pattern = literal(r"\A\x{FEFF}|\r*+\n|\r++\z")
    # Fast path: most files need no regex, and splitting on one character is several times faster.
    is_plain = rf"NOT (contains({content}, '\r') OR startswith({content}, '\uFEFF'))"
    parts = rf"IF({is_plain}, split({content}, '\n'), split({content}, {separator_pattern}))"
    return f"array_remove({parts}, '')"


def first_line(content: str) -> str:
    """Extract the first line of `split_lines`, or an empty string, without splitting the rest."""
    pattern = literal(r"\A\x{FEFF}?+(?:\r*+\n)*+([^\n]*?)\r*+(?:\n|\z)")
    return f"regexp_extract({content}, {pattern})"


def fields(line: str) -> str:
    """Split a line into unquoted fields. An unterminated quote extends to the end of the line."""
    field_pattern = literal(f',("{_QUOTED_CONTENT_PATTERN}[^,]*+|[^,]*+)')
    quoted_pattern = literal(f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)')
    unquoted = f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')
                   || regexp_extract(field, {quoted_pattern}, 2)"""
    return f"""IF(contains({line}, '"'),
        transform(regexp_extract_all(',' || {line}, {field_pattern}),
                  field -> IF(startswith(field, '"'), {unquoted}, field)),
        split({line}, ','))"""


def text(field: str, null_values: Sequence[str] = NULL_VALUES) -> str:
    """Parse a field as a string, mapping `null_values` to null."""
    return f"IF({field} IN ({', '.join(map(literal, null_values))}), NULL, {field})"


def are_plain_numbers(field_exprs: Iterable[str]) -> str:
    """Check that fields contain only digits, dots and minus signs, so a cast can validate them."""
    return f"concat_ws('', {', '.join(field_exprs)}) RLIKE {literal(_PLAIN_NUMBER_PATTERN)}"


def number(field: str, is_plain: str = "false") -> str:
    """Parse a field as a double, yielding null unless it is a decimal number or an infinity.

    The per-field regex is skipped when `is_plain`, the line's `are_plain_numbers` result, is true.
    """
    is_castable = (
        f"{field} != '' AND ({is_plain} OR {field} RLIKE {literal(_NUMBER_PATTERN)})"
    )
    return f"IF({is_castable}, try_cast({field} AS double), NULL)"


def escape_field(value: str) -> str:
    """Escape a string as a CSV field, quoting it where necessary."""
    special_char_pattern = literal(r'[",\r\n]')
    return f"""IF({value} RLIKE {special_char_pattern}, '"' || replace({value}, '"', '""') || '"', {value})"""
