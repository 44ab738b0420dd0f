"""Column expressions for splitting and parsing raw delimited text.

All expressions are built from ``pyspark.sql.functions`` so they run inside
the JVM under whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a comma-separated line together with the comma before it; the
# line is matched with a comma prepended, so every match is non-empty.  A
# field that opens with a double quote runs over doubled quotes and commas up
# to its closing quote (text after the closing quote up to the next comma
# stays part of the field); a quoted field left open runs to the end of the
# line.  Any other field runs to the next comma.  Possessive quantifiers keep
# the Java regex engine iterative on long quoted descriptions.
QUOTED_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'

# The quoted-field body and the text after its closing quote.
_QUOTED_BODY = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)\z'


def _unquote(field: Column) -> Column:
    """Drop the enclosing quotes of a quoted field and undouble inner quotes."""
    body = F.regexp_replace(F.regexp_extract(field, _QUOTED_BODY, 1), '""', '"')
    rest = F.regexp_extract(field, _QUOTED_BODY, 2)
    return F.when(field.startswith('"'), F.concat(body, rest)).otherwise(field)


def split_quoted(line: Column) -> Column:
    """Split ``line`` at commas outside double quotes into ``array<string>``.

    Empty fields are kept, trailing ones included, and an empty line gives a
    single empty field.  Field text is otherwise untouched.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(QUOTED_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def split_plain(line: Column) -> Column:
    """Split ``line`` at every comma; quotes are ordinary characters."""
    return F.split(line, ",", -1)


# A finite decimal number: optional sign, digits, optional fractional part.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_finite_double(text: Column) -> Column:
    """Parse ``text`` as a finite double after trimming surrounding spaces.

    Returns null for empty strings, words, ``NaN``, ``Infinity`` and numbers
    too large to be finite.
    """
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    ok = trimmed.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)
