"""Parse and tokenize URLs. A URL that is null or has no ``://`` parses to empty components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return distinct tokens for the full host and each host, path and query word.

    Each token is prefixed with its URL component. Numbers in the path and query are normalized to
    ``0`` because they mostly identify individual pages.
    """

    def tokenize(prefix: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}+|\p{N}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    host = url_host(url)
    tokens = concat(
        array_compact(array(concat(lit("site:"), nullif(host, lit(""))))),
        tokenize("host", host),
        tokenize("path", regexp_replace(_extract_url_part(url, 2), r"\d+", "0")),
        tokenize("query", regexp_replace(_extract_url_part(url, 3), r"\d+", "0")),
    )
    return array_distinct(tokens)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
