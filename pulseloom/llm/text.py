"""Word, line and case handling shared by all corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, matching the default delimiters of `bytes.split`.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
