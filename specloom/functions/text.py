"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
)

# The characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str, lower: bool = True) -> Column:
    """Normalize text for matching: strip whitespace, replace null with an empty string and optionally lowercase."""
    stripped = coalesce(strip(text), lit(""))
    return F.lower(stripped) if lower else stripped


def null_if_blank(text: Column | str, lower: bool = False) -> Column:
    """Return the stripped text, or null if it is blank."""
    return nullif(normalize_text(text, lower), lit(""))


def extract_namespace(repo_id: Column | str) -> Column:
    """Return the part of a repository id before the first slash, or the full id if it has no slash."""
    return substring_index(repo_id, "/", 1)


def normalize_query_terms(query: Column | str) -> Column:
    """Lowercase, deduplicate and sort the query terms, then join them with spaces.

    Queries with the same set of terms return the same hits.
    """
    terms = regexp_extract_all(F.lower(query), lit(r"(?U)\S+"), 0)
    return array_join(sort_array(array_distinct(terms)), " ")


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, in order. A version such as ``4.5`` is a single token."""
    return regexp_extract_all(
        normalize_text(text), lit(r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"), 0
    )


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")
