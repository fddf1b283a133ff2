"""Column expressions that type one raw access-log line.

The accepted shape is the common-log prefix

    ip - user [time +hhmm] "METHOD resource PROTOCOL" status size

anchored at the start of the untrimmed line; anything after the size (the referrer and user agent
of the combined format) is ignored. Identd must be '-', the request must have exactly three words
and the offset must start with '+', so logs written west of UTC do not parse. Status must fit a
signed 32-bit integer and size must be '-' (read as 0) or a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log line pattern: address, identd '-', user, [time +offset], "method resource protocol", status, size.
ACCESS_LINE_PATTERN = r'^(\S+) - (\S+) \[(\S+ \+\d{4})\] "(\S+) (\S+) (\S+)" (\d+) (\S+)'

# A response size: an optionally signed run of ASCII digits.
SIZE_PATTERN = r"^[+-]?[0-9]+\z"

# The local time of a log line, 'dd/Mon/yyyy:HH:MM:SS +hhmm', with month names in this case only.
LOG_TIME_PATTERN = (
    r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] \+([01][0-9]|2[0-3])[0-5][0-9]\z"
)

# Month abbreviations in calendar order; a month's number is its position in this string / 3.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def matched_tokens(value: Column) -> Column:
    """The matched prefix split on single spaces.

    A match always has exactly ten space-separated tokens (no group may contain a space), so one
    regex evaluation yields every field: 0 ip, 2 user, 3-4 '[time' '+hhmm]', 5 '"method',
    6 resource, 7 'protocol"', 8 status, 9 size. A line that does not match gives [''].
    """
    return F.split(F.regexp_extract(value, ACCESS_LINE_PATTERN, 0), " ")


def status_value(status_token: Column) -> Column:
    """Status as INT; NULL when it overflows 32 bits. Leading zeros are allowed, no range check."""
    return status_token.try_cast("int")


def size_value(size_token: Column) -> Column:
    """Size as BIGINT: '-' is 0, a signed integer fitting 64 bits is itself, anything else NULL."""
    return F.when(size_token == F.lit("-"), F.lit(0).cast("bigint")).when(
        size_token.rlike(SIZE_PATTERN), size_token.try_cast("bigint")
    )


def fields_from_tokens(toks: Column) -> dict[str, Column]:
    """The typed request fields out of the ten matched tokens."""
    time_token = F.get(toks, 3)
    offset_token = F.get(toks, 4)
    method_token = F.get(toks, 5)
    return {
        "ip": F.get(toks, 0),
        "date_time": F.concat(F.substring(time_token, 2, 1 << 30), F.lit(" "), F.substring(offset_token, 1, 5)),
        "method": F.substring(method_token, 2, 1 << 30),
        "resource": F.get(toks, 6),
        "status": status_value(F.get(toks, 8)),
        "response_size": size_value(F.get(toks, 9)),
    }


def event_time(date_time: Column) -> Column:
    """UTC instant of a log time 'dd/Mon/yyyy:HH:MM:SS +hhmm', NULL when it is not a real time.

    The local wall-clock time is built as if it were UTC and the offset is then subtracted, so
    every offset from +0000 to +2359 works, and '10/Mar/2025:14:00:00 +0100' is 13:00 UTC.
    """
    month = ((F.instr(F.lit(MONTH_ABBREVIATIONS), F.substring(date_time, 4, 3)) + 2) / 3).cast("int")
    local = F.try_make_timestamp(
        years=F.substring(date_time, 8, 4).cast("int"),
        months=month,
        days=F.substring(date_time, 1, 2).cast("int"),
        hours=F.substring(date_time, 13, 2).cast("int"),
        mins=F.substring(date_time, 16, 2).cast("int"),
        secs=F.substring(date_time, 19, 2).cast("int"),
        timezone=F.lit("UTC"),
    )
    offset_minutes = F.substring(date_time, 23, 2).cast("int") * 60 + F.substring(date_time, 25, 2).cast("int")
    shifted = F.timestamp_micros(F.unix_micros(local) - offset_minutes.cast("bigint") * F.lit(60_000_000))
    return F.when(date_time.rlike(LOG_TIME_PATTERN), shifted)


def referrer_text(rest: Column) -> Column:
    """Referrer from the text after the matched size.

    When that text starts with ' "', the referrer is everything up to the next double quote;
    otherwise (or without a closing quote) it is NULL.
    """
    pattern = r'^ "([^"]*)"'
    return F.when(rest.rlike(pattern), F.regexp_extract(rest, pattern, 1))


def agent_text(rest: Column) -> Column:
    """User agent: the second quoted part when the text after the size is exactly ' "referrer" "agent"'.

    The pattern is anchored at the very end of the text, so a trailing CR or LF makes the agent
    NULL like any other tail.
    """
    pattern = r'^ "([^"]*)" "([^"]*)"\z'
    return F.when(rest.rlike(pattern), F.regexp_extract(rest, pattern, 2))


def referrer_host(referrer: Column) -> Column:
    """Host of a referrer URL: the part after '://' up to the first '/', '?', '#' or ':', lower-cased.

    '-' and referrers without '://' give NULL.
    """
    host = F.lower(F.regexp_extract(referrer, r"://([^/?#:]*)", 1))
    return F.when((F.instr(referrer, "://") > 0) & (host != F.lit("")), host)


def edge_server(file_name: Column) -> Column:
    """The server that wrote a log file: the name between the first and second '/', NULL without two."""
    pattern = "^[^/]*/([^/]*)/"
    return F.when(file_name.rlike(pattern), F.regexp_extract(file_name, pattern, 1))
