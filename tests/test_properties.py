"""Property tests: topic filters, JSON framing, split coverage."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lakefeed.functions.topics import topic_matches, topic_matches_py

LEVEL = st.sampled_from(["", "health", "ward.b", "pulse", "a+b", "x#", "h.*", "(x)", "é"])
TOPIC = st.lists(LEVEL, min_size=1, max_size=4).map("/".join)
FILTER_LEVEL = st.sampled_from(["", "health", "ward.b", "pulse", "+", "#", "a+b", "h.*"])
FILTER = st.lists(FILTER_LEVEL, min_size=1, max_size=4).map("/".join)


def _model(topic_filter: str, topic: str) -> bool:
    """Recursive statement of the rule, independent of the library's loop."""
    f, t = topic_filter.split("/"), topic.split("/")
    for i, level in enumerate(f):
        if ("+" in level or "#" in level) and level not in ("+", "#"):
            return False
        if level == "#" and i != len(f) - 1:
            return False

    def go(fi, ti):
        if fi == len(f):
            return ti == len(t)
        if f[fi] == "#":
            return True
        if ti == len(t):
            return False
        return (f[fi] == "+" or f[fi] == t[ti]) and go(fi + 1, ti + 1)

    return go(0, 0)


@settings(max_examples=300, deadline=None)
@given(FILTER, TOPIC)
def test_python_rule_matches_model(topic_filter, topic):
    assert topic_matches_py(topic_filter, topic) == _model(topic_filter, topic)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FILTER, min_size=1, max_size=3), st.lists(TOPIC, min_size=1, max_size=12))
def test_spark_rule_matches_model(spark, filters, topics):
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    cols = [topic_matches(f).alias(f"m{i}") for i, f in enumerate(filters)]
    for row in df.select("topic", *cols).collect():
        for i, f in enumerate(filters):
            assert row[f"m{i}"] == _model(f, row["topic"]), (f, row["topic"])


TEXT = st.text(alphabet=st.sampled_from(list('ab{}[]",:\\ \n') + ["é"]), max_size=12)
FLAT = st.dictionaries(st.sampled_from(["EVENT_TIME", "TICKER", "PRICE", "x"]),
                       st.one_of(TEXT, st.integers(-5, 5), st.none()), max_size=3)
