"""Connection options for brokers and databases that cannot be reached from here."""

import logging
from lakefeed.sources.streams import kafka_options


def test_kafka_options_carry_tls_with_the_client_prefix():
    # Made-up broker address and store paths.
    opts = kafka_options(
        "b-1.example:9094", topics=["sensor-readings"], starting="earliest",
        tls={"security.protocol": "SSL", "ssl.truststore.location": "/certs/truststore.jks",
             "ssl.keystore.location": "/certs/keystore.jks"},
    )
    assert opts["kafka.bootstrap.servers"] == "b-1.example:9094"
    assert opts["subscribe"] == "sensor-readings" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SSL"
    assert opts["kafka.ssl.truststore.location"] == "/certs/truststore.jks"
    assert "kafka.ssl.endpoint.identification.algorithm" not in opts


def test_kafka_options_take_a_pattern():
    opts = kafka_options("b:9092", pattern="/health/.*", starting="latest")
    assert opts["subscribePattern"] == "/health/.*" and "subscribe" not in opts
