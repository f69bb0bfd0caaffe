"""Preparation of web requests as they arrive: typed, given their distance, and put on the request topic.

The distance lookup is asked for anew in each micro-batch, so a refreshed lookup takes
effect on the next request without a restart. What a micro-batch decided is stored before
anything is published. If Spark repeats it after a crash, the stored rows are published
again under the same batch id, whatever the lookup says by then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.requests import decided_requests, request_messages_of
from flightlens.sources.batches import add_batch
from flightlens.sources.topic import Topic, publish
from flightlens.streaming.requests import Sinks


def prepare_stream(tasks: DataFrame, distances: Callable[[], DataFrame], sinks: Sinks, topic: Topic,
                   name: str = "prepared", available_now: bool = True, period: str = "1 second") -> StreamingQuery:
    """Decide each request once: scorable ones go to ``topic``, keyed by id, the others to ``rejects``.

    The table ``name`` has a row for every request, with the reason if it was rejected.
    """

    def prepare(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        writer = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        stored = add_batch(decided_requests(batch, distances()), sinks.path(name), writer, batch_id)
        rejected = F.col("reason").isNotNull()
        add_batch(stored.where(rejected).select("RequestId", "reason"), sinks.path("rejects"), writer, batch_id)
        publish(request_messages_of(stored.where(~rejected)), topic, f"{writer}-{batch_id}")

    writer = tasks.writeStream.foreachBatch(prepare).option("checkpointLocation", sinks.checkpoint(name))
    trigger = {"availableNow": True} if available_now else {"processingTime": period}
    query = writer.trigger(**trigger).start()
    sinks.started.append(query)
    return query
