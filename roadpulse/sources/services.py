"""Calling the map, routing, flow and weather services from executors.

``fetch_replies`` sends one request per input row through an injected
``transport`` and records every attempt as (keys..., attempt, status, body,
fetched_at): the same shape as the recorded reply tables, so the parsing jobs
read live and recorded replies alike. Calls run inside ``mapInPandas`` on the
executors, a batch of rows at a time; ``parallelism`` caps how many tasks call
the service at once. A transport is any picklable callable
``transport(request: dict) -> (status, body)``; it raises or returns a null
status on a network error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadpulse.functions.replies import OK_STATUS

Transport = Callable[[dict], tuple]


def reply_schema(requests: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [requests.schema[k] for k in keys]
    return T.StructType([
        *fields,
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ])


def fetch_replies(
    requests: DataFrame,
    transport: Transport,
    keys: Sequence[str],
    max_attempts: int = 1,
    parallelism: int | None = None,
) -> DataFrame:
    """Call the service once per row, retrying up to ``max_attempts`` until status 200."""
    keys = list(keys)
    schema = reply_schema(requests, keys)
    src = requests.repartition(parallelism) if parallelism else requests

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                for attempt in range(max_attempts):
                    try:
                        status, body = transport(rec)
                    except Exception:  # a network error is recorded as a null status
                        status, body = None, None
                    out.append({**{k: rec[k] for k in keys}, "attempt": attempt, "status": status, "body": body,
                                "fetched_at": dt.datetime.now(dt.timezone.utc)})
                    if status == OK_STATUS:
                        break
            frame = pd.DataFrame(out, columns=[f.name for f in schema.fields])
            frame["status"] = frame["status"].astype("Int32")
            frame["attempt"] = frame["attempt"].astype("int32")
            yield frame

    return src.mapInPandas(call_all, schema)
