"""Column expressions that type one raw sales line.

A sales line is ``date city product price``, separated by whitespace, with no quoting. The rules
below decide what is a blank line, a header, a short line, a price and a year; every operator that
reads sales lines goes through them, so parsing, audits and quarantines always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: every code point from U+0000 up to U+0020 (space).
STRIP_CHARS = "".join(chr(code) for code in range(0x21))

# Separators between tokens: runs of space, tab, LF, VT, FF and CR.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]+"

# ``\z`` ends a pattern at the very end; ``$`` would also match before a final line separator.
# A price token: optional sign, then digits with an optional fraction (or a bare fraction), an
# optional exponent and an optional d/f type suffix; or a signed NaN/Infinity spelled exactly so.
PRICE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"

# A strict ISO calendar date yyyy-mm-dd (validity of the day is checked by the date cast).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A date token whose first four characters are ASCII digits: its fallback year.
LEADING_YEAR_PATTERN = r"^[0-9]{4}"

# City given to lines with fewer than four tokens.
UNKNOWN_CITY = "UNKNOWN"


def stripped_line(value: Column) -> Column:
    """The line without leading and trailing control characters and spaces."""
    return F.btrim(value, F.lit(STRIP_CHARS))


def is_blank(stripped: Column) -> Column:
    return stripped == F.lit("")


def is_header(stripped: Column) -> Column:
    """A header is any non-blank line starting with 'date' in any case, wherever it appears."""
    return (stripped != F.lit("")) & F.lower(stripped).startswith("date")


def tokens(stripped: Column) -> Column:
    return F.split(stripped, TOKEN_SEPARATOR)


def price_is_number(token: Column) -> Column:
    return token.rlike(PRICE_PATTERN)


def price_value(token: Column) -> Column:
    """The price token as a double, 0.0 when it is not a number (units, decimal commas, junk)."""
    return F.coalesce(F.when(price_is_number(token), token.try_cast("double")), F.lit(0.0))


def later_price(toks: Column) -> Column:
    """The first number after the fourth token, where a two-word city or product pushes the price; NULL without one."""
    later = F.filter(F.slice(toks, 5, F.greatest(F.size(toks), F.lit(1))), price_is_number)
    return F.get(later, F.lit(0)).try_cast("double")


def iso_date(token: Column) -> Column:
    """The token as a DATE when it is a valid yyyy-mm-dd calendar date, else NULL."""
    return F.when(token.rlike(ISO_DATE_PATTERN), token.try_cast("date"))


def sale_year(date_token: Column) -> Column:
    """Year text of a date token.

    A valid ISO date gives its year without leading zeros ('0099-01-01' gives '99'); otherwise the
    first four characters when they are all ASCII digits ('2023-02-30' gives '2023', '15012023'
    gives '1501'); otherwise NULL.
    """
    fallback = F.when(date_token.rlike(LEADING_YEAR_PATTERN), F.substring(date_token, 1, 4))
    return F.coalesce(F.year(iso_date(date_token)).cast("string"), fallback)
