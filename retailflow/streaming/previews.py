"""Previews of running streams: a few rows of each trigger, without reading them twice.

:func:`preview` marks a point of a stream. While a trigger's rows pass it,
Spark counts them and keeps some; they come with the trigger's progress
report. :class:`PreviewListener` prints these reports as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

SHOWN_ROWS = 20


def preview(rows: DataFrame, name: str, shown: int = SHOWN_ROWS) -> DataFrame:
    """``rows`` unchanged; reports ``name`` with their number and up to ``shown`` of them.

    Rows are dealt by a hash over as many places as are shown, and each
    place keeps its greatest row, so the report stays small.
    """
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(shown))
    kept = [F.max(F.when(place == i, F.struct(*rows.columns))) for i in range(shown)]
    return rows.observe(name, F.count(F.lit(1)).alias("row_count"), F.to_json(F.array_compact(F.array(*kept))).alias("some_rows"))


def reports(query: StreamingQuery, name: str) -> list[dict]:
    """The reports of a preview over the query's recent triggers, with each one's batch id."""
    found = []
    for progress in query.recentProgress:
        seen = progress.observedMetrics.get(name)
        if seen is not None:
            found.append({"batch_id": progress.batchId, **seen.asDict()})
    return found


class PreviewListener(StreamingQueryListener):
    """Prints every report of a session's streams; add it with ``spark.streams.addListener``."""

    def __init__(self, show=print):
        self.show = show

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for name, seen in event.progress.observedMetrics.items():
            self.show(f"batch {event.progress.batchId}, {name}: {seen['row_count']} rows, such as {seen['some_rows']}")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
