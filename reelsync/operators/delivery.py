"""Bulk delivery of exported documents to a search server.

Batches are cut inside each partition (at most ``size`` documents), so
delivery runs in parallel across executors with no shuffle. A *transport*
sends one newline-delimited bulk body and returns the refused items;
``HttpBulkTransport`` posts to a server's ``_bulk`` endpoint.

Each evaluation of the report DataFrame sends again, so callers persist it
once (see ``plans.export.bulk_delivery_report``).
"""

from __future__ import annotations

import json
import urllib.request
from typing import Callable, Iterator

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


class HttpBulkTransport:
    """Posts newline-delimited bulk bodies to ``{url}/_bulk`` and reads item errors."""

    def __init__(self, url: str, timeout: float = 300.0):
        self.url = url.rstrip("/")
        self.timeout = timeout

    def __call__(self, collection: str, items: list[tuple[str, str]]) -> list[tuple[str, int, str]]:
        lines = []
        for doc_id, body in items:
            lines.append(json.dumps({"index": {"_index": collection, "_id": doc_id}},
                                    separators=(",", ":")))
            lines.append(body)
        req = urllib.request.Request(
            f"{self.url}/_bulk?filter_path=items.*.error,items.*._id,items.*.status",
            data=("\n".join(lines) + "\n").encode("utf-8"),
            headers={"Content-Type": "application/x-ndjson"}, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            answer = json.loads(resp.read().decode("utf-8"))
        refused = []
        for item in answer.get("items", []):
            r = next(iter(item.values()))
            if "error" in r:
                refused.append((r.get("_id"), int(r.get("status", 0)), json.dumps(r["error"])))
        return refused


def deliver(lines: DataFrame, transport_factory: Callable[[], Callable], size: int = 100) -> DataFrame:
    """Send ``(collection, id, body)`` rows in batches of at most ``size``; report refusals.

    ``transport_factory`` is called once per task on the executor, so a
    transport may hold a connection. Batch numbers are unique across tasks.
    """
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        transport = transport_factory()
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        seq = 0
        pending: list[tuple[str, str, str]] = []

        def flush(rows):
            nonlocal seq
            out = []
            by_collection: dict[str, list[tuple[str, str]]] = {}
            for coll, doc_id, body in rows:
                by_collection.setdefault(coll, []).append((doc_id, body))
            batch = (part << 32) + seq
            seq += 1
            for coll, items in by_collection.items():
                for doc_id, status, error in transport(coll, items):
                    out.append((coll, doc_id, batch, status, error))
            return out

        for frame in frames:
            for row in frame.itertuples(index=False):
                pending.append((row.collection, row.id, row.body))
                if len(pending) == size:
                    refused = flush(pending)
                    pending = []
                    if refused:
                        yield pd.DataFrame(refused, columns=REPORT_SCHEMA.fieldNames())
        if pending:
            refused = flush(pending)
            if refused:
                yield pd.DataFrame(refused, columns=REPORT_SCHEMA.fieldNames())

    from reelsync.session import ship_python_helpers
    ship_python_helpers()
    return lines.select("collection", "id", "body").mapInPandas(send, REPORT_SCHEMA)
