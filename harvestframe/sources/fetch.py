"""Fetching documents for request keys on the executors.

The caller supplies ``make_client``, called once per partition, so each task holds one client
(one session, one connection pool) however many keys it fetches. A client has
``fetch(key) -> str`` and may offer ``fetch_many(keys) -> list[(body, error)]`` to batch
requests. A failed fetch becomes a row with ``error`` set, never a failed task. Spark may run a
partition again after a lost executor, so fetches must be idempotent; store the responses (for
example as a Parquet table) before parsing them, so that parsing never fetches twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.functions.shipping import ship_by_value

ship_by_value(__name__)

RESPONSE_SCHEMA = "key string, body string, error string, fetched_at timestamp_ntz"


def _fetch_partition(make_client: Callable[[], object], key_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for pdf in batches:
            if client is None:
                client = make_client()
            keys = [None if k is None else str(k) for k in pdf[key_col].tolist()]
            if hasattr(client, "fetch_many"):
                try:
                    results = list(client.fetch_many(keys))
                except Exception as exc:
                    results = [(None, f"{type(exc).__name__}: {exc}")] * len(keys)
            else:
                results = []
                for k in keys:
                    try:
                        results.append((client.fetch(k), None))
                    except Exception as exc:
                        results.append((None, f"{type(exc).__name__}: {exc}"))
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield pd.DataFrame({
                "key": keys,
                "body": [b for b, _ in results],
                "error": [e for _, e in results],
                "fetched_at": pd.Series([now] * len(keys), dtype="datetime64[us]"),
            })
        if client is not None and hasattr(client, "close"):
            client.close()

    return run


def fetch_responses(keys: DataFrame, make_client: Callable[[], object], key_col: str = "key",
                    n_partitions: int | None = None, route_by: str | None = None) -> DataFrame:
    """One response row per distinct key: ``key, body, error, fetched_at``.

    Keys are spread over ``n_partitions`` tasks (the session's shuffle partitions by default),
    which bounds the number of concurrent clients. ``route_by`` names a column, such as the host
    that holds a document; keys with the same value of it go to the same client.
    """
    n = n_partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    route = F.col(route_by or key_col).alias("_route")
    distinct = keys.select(F.col(key_col).cast("string").alias(key_col), route).distinct()
    return distinct.repartition(n, "_route").select(key_col).mapInPandas(
        _fetch_partition(make_client, key_col), RESPONSE_SCHEMA)
