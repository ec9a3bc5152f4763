"""Topic filters with the MQTT wildcards ``+`` and ``#``.

Topics and filters split on ``/``; a leading ``/`` makes an empty first level.
``+`` matches exactly one level (which may be empty); ``#`` as the last level
matches the parent and every level below it.  All other characters match
themselves, case-sensitively.  A filter with ``#`` anywhere but the last level,
or with a wildcard mixed into a level, matches nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_filter(topic_filter: str) -> bool:
    levels = topic_filter.split("/")
    for i, level in enumerate(levels):
        if ("+" in level or "#" in level) and level not in ("+", "#"):
            return False
        if level == "#" and i != len(levels) - 1:
            return False
    return True


def filter_regex(topic_filter: str) -> str | None:
    """Anchored Java regex equivalent to a filter, or None for an invalid one."""
    if not is_valid_filter(topic_filter):
        return None
    levels = topic_filter.split("/")
    if levels == ["#"]:
        return "^.*$"
    multi = levels[-1] == "#"
    if multi:
        levels = levels[:-1]
    parts = ["[^/]*" if level == "+" else re.escape(level) for level in levels]
    body = "/".join(parts)
    return "^" + body + ("(/.*)?$" if multi else "$")


def literal_prefix(topic_filter: str) -> str:
    """The text every matching topic starts with: the levels before the first wildcard."""
    levels = topic_filter.split("/")
    lead = []
    for level in levels:
        if level in ("+", "#"):
            break
        lead.append(level)
    if len(lead) == len(levels):
        return topic_filter
    prefix = "/".join(lead)
    # '#' also matches the parent itself, so no separator is required after it.
    return prefix if levels[len(lead)] == "#" else (prefix + "/" if lead else "")


def topic_matches(topic_filter: str, topic: Column | str = "topic") -> Column:
    """Boolean column: does the topic match the filter?

    Exact filters become an equality and wildcard filters an anchored regex
    behind a literal-prefix test; both the equality and the prefix test reach
    the Parquet scan as pushed filters.
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    regex = filter_regex(topic_filter)
    if regex is None:
        return F.lit(False)
    if "+" not in topic_filter and "#" not in topic_filter:
        return t == F.lit(topic_filter)
    prefix = literal_prefix(topic_filter)
    matched = t.rlike(regex)
    return t.startswith(prefix) & matched if prefix else matched


def topic_matches_py(topic_filter: str, topic: str) -> bool:
    """The same rule on plain strings, level by level."""
    if not is_valid_filter(topic_filter):
        return False
    f_levels = topic_filter.split("/")
    t_levels = topic.split("/")
    for i, f in enumerate(f_levels):
        if f == "#":
            return True
        if i >= len(t_levels):
            return False
        if f != "+" and f != t_levels[i]:
            return False
    return len(t_levels) == len(f_levels)
