"""Fetching on the executors with one client per task."""

from harvestframe.functions.shipping import ship_by_value
from harvestframe.sources.fetch import fetch_responses

# The clients below are defined here, so they travel to the executors with the tasks.
ship_by_value(__name__)


class FlakyClient:
    """A made-up client: answers every key except one, which fails."""

    made = 0

    def __init__(self):
        FlakyClient.made += 1

    def fetch(self, key):
        if key == "bad":
            raise IOError("HTTP 502")
        return f"<DATA key='{key}'/>"


def test_one_row_per_key_with_body_or_error(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("bad",), ("a",)], "key string")
    rows = {r.key: (r.body, r.error) for r in
            fetch_responses(keys, FlakyClient, n_partitions=2).collect()}
    assert rows["a"] == ("<DATA key='a'/>", None)
    assert rows["b"][0] == "<DATA key='b'/>"
    assert rows["bad"][0] is None and "HTTP 502" in rows["bad"][1]
    assert len(rows) == 3


class BatchClient:
    """A made-up client that answers a whole batch of keys in one call."""

    def fetch_many(self, keys):
        return [(k.upper(), None) for k in keys]


def test_batch_clients_are_used(spark):
    keys = spark.createDataFrame([("x",), ("y",)], "key string")
    got = sorted((r.key, r.body) for r in fetch_responses(keys, BatchClient).collect())
    assert got == [("x", "X"), ("y", "Y")]
