"""Topic rules: forward messages of one topic, a topic subtree, or a rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.topics import is_valid_filter, topic_matches

# Rule tables are configuration.  They are read to the driver to build one
# expression, so their size is checked first.
MAX_RULES = 10_000


def topic_rule(envelope: DataFrame, topic: str) -> DataFrame:
    """Every message of exactly one topic (case and characters compared)."""
    return envelope.where(F.col("topic") == F.lit(topic))


def topic_wildcard_rule(envelope: DataFrame, topic_filter: str) -> DataFrame:
    """Messages whose topic matches an MQTT filter with ``+`` and ``#``."""
    return envelope.where(topic_matches(topic_filter))


def enabled_rules(rules: DataFrame, max_rules: int = MAX_RULES) -> list[tuple[str, str, str]]:
    """(rule_name, topic_filter, target) of enabled rules; null counts as off."""
    picked = rules.where(F.col("enabled") == F.lit(True)).select("rule_name", "topic_filter", "target")
    rows = picked.limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"more than {max_rules} enabled rules; route with a join instead")
    return [(r["rule_name"], r["topic_filter"], r["target"]) for r in rows]


def _matching_rules(rule_list: list[tuple[str, str, str]]):
    candidates = [
        F.when(topic_matches(f), F.struct(F.lit(name).alias("rule_name"), F.lit(target).alias("target")))
        for name, f, target in rule_list
        if is_valid_filter(f)
    ]
    if not candidates:
        return F.array().cast("array<struct<rule_name:string,target:string>>")
    return F.filter(F.array(*candidates), lambda x: x.isNotNull())


def routed_counts(envelope: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages per (rule, target, topic).

    Messages are counted per topic first, so the rule filters run once per
    distinct topic rather than once per message.
    """
    rule_list = enabled_rules(rules)
    per_topic = envelope.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    routed = per_topic.withColumn("__route", F.explode(_matching_rules(rule_list)))
    return routed.select(
        F.col("__route.rule_name").alias("rule_name"), F.col("__route.target").alias("target"), "topic", "messages"
    )
