"""Reading and writing zone-less time text, and calendar folder values.

All functions read and write UTC; jobs call :func:`lakefeed.session.ensure_utc`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two zone-less shapes that producers write: to the second with a space,
# and ISO-8601 with a ``T`` and an optional fraction of up to six digits.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_zoneless(text: Column | str) -> Column:
    """Timestamp from either zone-less shape; text that does not parse is null."""
    t = _col(text)
    return F.coalesce(F.try_to_timestamp(t, F.lit(SECONDS_FORMAT)), F.try_to_timestamp(t, F.lit(ISO_FORMAT)))


def format_seconds(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the fraction cut off."""
    return F.date_format(_col(ts), SECONDS_FORMAT)


def format_iso(ts: Column | str) -> Column:
    """ISO text with six fraction digits, or none when the fraction is zero."""
    t = _col(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(t) % F.lit(1_000_000)
    return F.when(t.isNull(), F.lit(None)).when(micros == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.date_format(t, "SSSSSS"))
    )


INGEST_COLUMNS = ["ingest_year", "ingest_month", "ingest_day", "ingest_hour"]


def ingest_columns(ts: Column | str | None = None) -> list[Column]:
    """Zero-padded year, month, day and hour of a time column (arrival by default).

    With no column the current time is used, which is what a live landing job
    without an arrival time would do.
    """
    t = F.current_timestamp() if ts is None else _col(ts)
    return [
        F.date_format(t, "yyyy").alias("ingest_year"),
        F.date_format(t, "MM").alias("ingest_month"),
        F.date_format(t, "dd").alias("ingest_day"),
        F.date_format(t, "HH").alias("ingest_hour"),
    ]


# Placeholders of a delivery prefix template, such as
# ``year=!{timestamp:yyyy}/month=!{timestamp:MM}/day=!{timestamp:dd}/``.
_PLACEHOLDER = "!{timestamp:"


def template_parts(template: str) -> list[tuple[str, str | None]]:
    """Split a prefix template into literal text and date patterns, in order."""
    parts: list[tuple[str, str | None]] = []
    rest = template
    while rest:
        at = rest.find(_PLACEHOLDER)
        if at < 0:
            parts.append((rest, None))
            break
        if at > 0:
            parts.append((rest[:at], None))
        end = rest.find("}", at)
        if end < 0:
            raise ValueError(f"unclosed placeholder in prefix template {template!r}")
        parts.append(("", rest[at + len(_PLACEHOLDER):end]))
        rest = rest[end + 1:]
    return parts


def time_prefix(template: str, ts: Column | str) -> Column:
    """The folder prefix a record is filed under, from a time template."""
    t = _col(ts)
    pieces = [F.lit(text) if pattern is None else F.date_format(t, pattern) for text, pattern in template_parts(template)]
    return F.concat(*pieces)


def template_folders(template: str) -> list[tuple[str, str]]:
    """``key=!{timestamp:pattern}`` folder levels as (key, pattern) pairs.

    Used to file records with ``partitionBy``: each level becomes a column.
    """
    out = []
    for level in template.strip("/").split("/"):
        key, sep, value = level.partition("=")
        parts = template_parts(value)
        if not sep or len(parts) != 1 or parts[0][1] is None:
            raise ValueError(f"level {level!r} is not of the form key=!{{timestamp:pattern}}")
        out.append((key, parts[0][1]))
    return out
