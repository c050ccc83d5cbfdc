"""Column expressions that type the text fields of landed CSV lines.

All parsers are strict and return NULL for anything they cannot read, whatever
the session's ANSI setting, because the cleaning steps downstream treat NULL as
"missing" and never see an exception.

Date patterns use the letters of the venue manifest: ``yyyy`` is four digits,
``MM`` and ``dd`` exactly two, ``M`` and ``d`` one or two; every other
character is a literal separator. A text must match the pattern in full and
name a real calendar day.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"

# Pattern letters understood by the date parser and the regular expression each
# one stands for, longest first so that "MM" wins over "M".
_TOKENS = (("yyyy", r"(\d{4})"), ("MM", r"(\d{2})"), ("dd", r"(\d{2})"),
           ("M", r"(\d{1,2})"), ("d", r"(\d{1,2})"))

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. Words such as NaN or Infinity are not numbers here.
NUMBER_REGEX = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def pattern_regex(date_format: str) -> tuple[str, dict[str, int]]:
    """Translate a date pattern into an anchored regex and its group numbers."""
    regex, groups, i = "^", {}, 0
    while i < len(date_format):
        for token, part in _TOKENS:
            if date_format.startswith(token, i):
                field = token[0].lower()
                if field in groups:
                    raise ValueError(f"date pattern repeats a field: {date_format!r}")
                groups[field] = len(groups) + 1
                regex += part
                i += len(token)
                break
        else:
            regex += re.escape(date_format[i])
            i += 1
    if sorted(groups) != ["d", "m", "y"]:
        raise ValueError(f"date pattern needs a year, month and day: {date_format!r}")
    return regex + "$", groups


def parse_date(text: Column, date_format: str) -> Column:
    """Parse already-trimmed text with one fixed pattern; NULL when invalid.

    A full-match regex enforces the digit counts of the pattern (Spark's own
    parser is lenient about them); ``try_to_date`` then reads the fields and
    rejects impossible calendar days. One regex and one parse per row.
    """
    regex, _ = pattern_regex(date_format)
    return F.when(text.rlike(regex), F.try_to_date(text, date_format))


def parse_iso_date(text: Column) -> Column:
    """Parse already-trimmed ``yyyy-MM-dd`` text; NULL when invalid."""
    return parse_date(text, ISO_DATE)


def parse_date_by_format(text: Column, format_col: Column, formats: Iterable[str]) -> Column:
    """Parse trimmed text with the pattern named per row in ``format_col``.

    ``formats`` lists the patterns that can occur (the distinct formats of the
    venue table); each becomes one branch with a literal pattern, so the regexes
    are compiled once per task rather than once per row.
    """
    expr = None
    for fmt in sorted(set(formats)):
        branch = parse_date(text, fmt)
        expr = (F.when(format_col == F.lit(fmt), branch) if expr is None
                else expr.when(format_col == F.lit(fmt), branch))
    return F.lit(None).cast("date") if expr is None else expr


def line_date(text: Column, format_col: Column, formats: Iterable[str]) -> Column:
    """Date of a price line: the venue's pattern first, then ISO as a fallback."""
    trimmed = F.trim(text)
    return F.coalesce(parse_date_by_format(trimmed, format_col, formats),
                      parse_iso_date(trimmed))


def normalise_number_text(text: Column, thousands_sep: Column, decimal_mark: Column) -> Column:
    """Trim, drop the thousands separator and turn the decimal mark into a point."""
    trimmed = F.trim(text)
    no_groups = F.when(F.length(thousands_sep) > 0,
                       F.replace(trimmed, thousands_sep, F.lit(""))).otherwise(trimmed)
    return F.when(decimal_mark != F.lit("."),
                  F.replace(no_groups, decimal_mark, F.lit("."))).otherwise(no_groups)


def is_number_text(normalised: Column) -> Column:
    """True when normalised text is a finite decimal number at float precision."""
    as_float = normalised.try_cast("float")
    return (normalised.rlike(NUMBER_REGEX)
            & as_float.isNotNull()
            & (F.abs(as_float) < F.lit(float("inf"))))


def parse_float_number(normalised: Column) -> Column:
    """Normalised number text held at 32-bit float precision, as a double."""
    return F.when(is_number_text(normalised), normalised.try_cast("float").cast("double"))


def price_value(text: Column, thousands_sep: Column, decimal_mark: Column,
                sentinel: float = -1.0) -> Column:
    """Price of a line: a float-precision double, NULL for missing or bad text.

    NULL text, unparseable text, NaN and exactly the sentinel all become NULL;
    zero and other negative values are kept.
    """
    value = parse_float_number(normalise_number_text(text, thousands_sep, decimal_mark))
    return F.nullif(value, F.lit(float(sentinel)))


def traded_volume(text: Column) -> Column:
    """A volume such as '12.34K' or '1.05m' as a number; NULL for '-' and any other text.

    K, M and B stand for thousand, million and billion.
    """
    trimmed = F.trim(text)
    unit = F.upper(F.right(trimmed, F.lit(1)))
    factor = F.when(unit == "K", 1e3).when(unit == "M", 1e6).when(unit == "B", 1e9).otherwise(1.0)
    return F.when(trimmed.rlike(r"^[0-9]+(\.[0-9]+)?[KMBkmb]?\z"),
                  F.regexp_replace(trimmed, "[KMBkmb]", "").try_cast("double") * factor)


def price_text_state(text: Column, thousands_sep: Column, decimal_mark: Column,
                     sentinel: str = "-1") -> Column:
    """Classify a price text as 'missing', 'bad' or 'ok'.

    'missing' is NULL text or exactly the sentinel after trimming; 'bad' is any
    other text that is not a finite number.
    """
    normalised = normalise_number_text(text, thousands_sep, decimal_mark)
    return (F.when(text.isNull() | (F.trim(text) == F.lit(sentinel)), F.lit("missing"))
            .when(~is_number_text(normalised), F.lit("bad"))
            .otherwise(F.lit("ok")))


def interest_value(text: Column) -> Column:
    """Interest of a line: a number truncated toward zero to an int, else NULL.

    '<1', words and NULL are invalid; '12.7' gives 12.
    """
    trimmed = F.trim(text)
    as_double = F.when(trimmed.rlike(NUMBER_REGEX), trimmed.try_cast("double"))
    return as_double.try_cast("int")


def interest_text_invalid(text: Column) -> Column:
    """True when an interest text is NULL, '<1' or not a number.

    A number too large for an int also cannot become an interest value.
    """
    return interest_value(text).isNull()
