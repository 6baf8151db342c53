"""Numeric lists as text: ``[0, 615, 10079]`` in files and ``{0,615,10079}`` in databases."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    encode,
    from_json,
    lit,
    octet_length,
    replace,
    rint,
    rlike,
    substr,
    transform,
    when,
)

# Spark's JSON parser alone would accept quoted numbers and trailing text after the closing bracket.
_ELEMENTS_PATTERN = r"[0-9,. eE+\-NULoanul\t\n\x0b\f\r]*+"
_FLAT_LIST_PATTERN = (
    rf"\A\s*+(?:\[{_ELEMENTS_PATTERN}\]|\{{{_ELEMENTS_PATTERN}\}})\s*+\z"
)

# Accepted list tokens mapped to their JSON equivalents.
_JSON_REPLACEMENTS = {
    "{": "[",
    "}": "]",
    "None": "null",
    "NULL": "null",
    "NaN": "null",
    "\v": " ",
    "\f": " ",
}


def decode_list(text: Column | str) -> Column:
    """Bracket or brace text as ``array<double>``, or null if it is unreadable.

    An element is a JSON number, or one of ``None``, ``NULL``, ``null`` and ``NaN`` for null.
    """
    json = text
    for token, replacement in _JSON_REPLACEMENTS.items():
        json = replace(json, lit(token), lit(replacement))
    fallback = when(
        rlike(text, lit(_FLAT_LIST_PATTERN)), from_json(json, "array<double>")
    )
    return coalesce(_decode_simple_list(text, "double", signs=r".eE+\-"), fallback)


def decode_minutes(text: Column | str) -> Column:
    """Parse a list of minutes as in :func:`to_int_minutes`. Plain integer lists bypass doubles."""
    return coalesce(_decode_simple_list(text, "int"), to_int_minutes(decode_list(text)))


def to_int_minutes(values: Column | str) -> Column:
    """Cast decoded numbers to ``array<int>``: 615.0 becomes 615, and 615.5 becomes null."""
    return transform(
        values, lambda value: when(value == rint(value), value.try_cast("int"))
    )


def bracket_text(values: Column) -> Column:
    """Serialize an array for files. Null elements become ``None``; a null array stays null."""
    elements = array_join(values.cast("array<string>"), ", ", "None")
    return concat(lit("["), elements, lit("]"))


def brace_text(values: Column) -> Column:
    """Serialize an array for databases. Null elements become ``NULL``; a null array stays null."""
    return brackets_to_braces(bracket_text(values))


def brackets_to_braces(text: Column | str) -> Column:
    """Convert a serialized list from file format to database format without parsing it."""
    for file_token, db_token in [("[", "{"), ("]", "}"), (" ", ""), ("None", "NULL")]:
        text = replace(text, lit(file_token), lit(db_token))
    return text


def _decode_simple_list(
    text: Column | str, element_type: str, signs: str = ""
) -> Column:
    """Parse a well-formed list whose elements contain only digits and ``signs``, else return null.

    This fast path covers nearly all lists and only has to replace the outer delimiters.
    """
    # Java regex matches single characters via a lookup table; adding a range check would be slower.
    elements_pattern = f"[0123456789, {signs}]*+"
    is_simple = rlike(
        text, lit(rf"\A(?:\[{elements_pattern}\]|\{{{elements_pattern}\}})\z")
    )
    inner_bytes = substr(encode(text, "UTF-8"), lit(2), octet_length(text) - 2)
    json = concat(lit("["), inner_bytes.cast("string"), lit("]"))
    return when(is_simple, from_json(json, f"array<{element_type}>"))
