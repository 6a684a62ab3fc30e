"""Syslog line parsing (RFC 3164 style), as column expressions.

A message matches when it is, as a whole:
``Mon dd HH:MM:SS host program[pid]: text`` with the day space- or zero-padded to
two characters, a program without spaces, ``[`` or ``:``, and an optional pid.
The text has no year: it takes the year of ``received_at``, or the year before when
that would put it more than a day after ``received_at``.  All times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import _col

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
SYSLOG_PATTERN = (r"(?s)^(" + "|".join(MONTHS) + r") ( [1-9]|[0-3][0-9]) ([0-9]{2}):([0-9]{2}):([0-9]{2}) "
                  r"(\S+) ([^ \[:]+)(\[([0-9]+)\])?: (.*)$")
DEFAULT_PRIORITY = 13
FACILITY_NAMES = ("kernel", "user-level", "mail", "daemon", "security/authorization", "syslogd",
                  "line printer", "network news", "uucp", "clock", "security/authorization", "ftp",
                  "ntp", "log audit", "log alert", "clock", "local0", "local1", "local2", "local3",
                  "local4", "local5", "local6", "local7")
SEVERITY_NAMES = ("emergency", "alert", "critical", "error", "warning", "notice", "informational", "debug")


def syslog_timestamp(message, received_at) -> Column:
    """The time at the start of a matching message, in the year that keeps it at most a day after ``received_at``."""
    m = _col(message)
    month = (F.array_position(F.array(*[F.lit(x) for x in MONTHS]), m.substr(1, 3))).cast("int")
    day, hh, mi, ss = (F.trim(m.substr(at, 2)).try_cast("int") for at in (5, 8, 11, 14))
    utc_year = F.year(utc_day(_col(received_at)))
    same = F.try_make_timestamp(utc_year, month, day, hh, mi, ss, F.lit("UTC"))
    before = F.try_make_timestamp(utc_year - 1, month, day, hh, mi, ss, F.lit("UTC"))
    late = F.unix_micros(same) > F.unix_micros(_col(received_at)) + F.lit(86_400_000_000)
    return F.when(late, before).otherwise(same)


def priority_parts(priority) -> tuple[Column, Column]:
    """(facility, severity) of a syslog priority: ``pri div 8`` and ``pri mod 8``."""
    p = _col(priority)
    return (p / 8).cast("int"), (p % 8).cast("int")


#: A whole message: an optional ``<priority>`` of 0 to 191 without leading zeros, then the line itself.
PRIORITY_PATTERN = SYSLOG_PATTERN.replace("(?s)^", "(?s)^(?:<([0-9]|[1-9][0-9]|1[0-8][0-9]|19[01])>)?", 1)


def with_priority(df: DataFrame, message_col: str = "message") -> DataFrame:
    """Messages that parse as syslog, with priority, facility and severity as numbers and names."""
    given = F.regexp_extract(message_col, PRIORITY_PATTERN, 1)
    priority = F.when(given == "", F.lit(DEFAULT_PRIORITY)).otherwise(given.cast("int"))
    facility, severity = priority_parts("priority")

    def name(number: str, names: tuple[str, ...]) -> Column:
        return F.get(F.array(*[F.lit(x) for x in names]), F.col(number))

    return (df.where(F.col(message_col).rlike(PRIORITY_PATTERN)).withColumn("priority", priority)
            .withColumns({"facility": facility, "severity": severity})
            .withColumns({"facility_name": name("facility", FACILITY_NAMES), "severity_name": name("severity", SEVERITY_NAMES)}))


def parse_syslog(df: DataFrame, type_col: str = "type", message_col: str = "message",
                 received_col: str = "received_at", host_col: str = "host") -> DataFrame:
    """Add the parsed syslog fields; rows of other types, or that do not match, get nulls.

    The pattern is matched once. It fixes where the time stands and which characters end the host, the
    program and the pid, so a matching message can then be cut without it.
    """
    m = F.col(message_col)
    rest = m.substr(F.lit(17), F.length(m))
    host = F.substring_index(rest, " ", 1)
    rest = rest.substr(F.length(host) + 2, F.length(m))
    sender = F.substring_index(rest, ": ", 1)  # program[pid]
    pid = F.when(sender.contains("["), F.substring_index(F.substring_index(sender, "[", -1), "]", 1))
    is_syslog = F.col(type_col) == "syslog"
    matched = F.coalesce(is_syslog & m.rlike(SYSLOG_PATTERN), F.lit(False))
    facility, severity = priority_parts(F.lit(DEFAULT_PRIORITY))

    def when_matched(c: Column) -> Column:
        return F.when(matched, c)

    return df.select(
        "*",
        matched.alias("matched"),
        when_matched(syslog_timestamp(m, F.col(received_col))).alias("syslog_timestamp"),
        when_matched(host).alias("syslog_hostname"),
        when_matched(F.substring_index(sender, "[", 1)).alias("syslog_program"),
        when_matched(pid.try_cast("int")).alias("syslog_pid"),
        when_matched(rest.substr(F.length(sender) + 3, F.length(m))).alias("syslog_message"),
        F.col(host_col).alias("received_from"),
        when_matched(facility).alias("facility"),
        when_matched(severity).alias("severity"),
    )


def hour_start(ts) -> Column:
    """Start of the UTC hour (tumbling one-hour window aligned to the epoch)."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / 3_600_000_000) * 3_600_000_000)


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def contains_term(text, term: str) -> Column:
    """Case-insensitive substring test."""
    return F.coalesce(F.lower(_col(text)).contains(term.lower()), F.lit(False))


ACCESS_LINE = (r'^\S+ \S+ \S+ \[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}\] '
               r'"[^"]*" [0-9]{3} ([0-9]+|-)\z')


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """``time, client, status, bytes`` of web server access lines (column ``message``); other lines are left out.

    The pattern is matched once. It fixes the spaces around the quoted request, so the parts can then be split off.
    """
    before = F.split(F.substring_index("message", '"', 1), " ")
    after = F.split(F.substring_index("message", '" ', -1), " ")
    time = F.concat_ws(" ", before[3], before[4])
    return lines.where(F.col("message").rlike(ACCESS_LINE)).select(
        F.try_to_timestamp(time, F.lit("'['dd/MMM/yyyy:HH:mm:ss Z']'")).alias("time"), before[0].alias("client"),
        after[0].cast("int").alias("status"), F.coalesce(after[1].try_cast("bigint"), F.lit(0)).alias("bytes")).where("time is not null")
