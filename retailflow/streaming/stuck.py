"""Report orders that stay in a stage longer than a limit, while the status log streams in.

Each order's entry times are kept in state. An order that may get stuck sets
a timer on the log's own clock, so it is reported even if nothing more is
heard of it. Events can be logged late: they always count, and one that
disproves a report withdraws it. Finished orders leave the state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from retailflow.operators.status import STATUS_RANKS
from retailflow.session import job_dir
from retailflow.sources.tables import stream_source, stream_table
from retailflow.streaming.sinks import AVAILABLE_NOW, latest_by_key, read_changelog, run_to_end, write_batch

STAGES = list(STATUS_RANKS)
OPEN_STAGES = 3  # generated, validated and enriched; routed orders are done
LIMIT = dt.timedelta(hours=1)
KEPT = dt.timedelta(days=30)
REPORTS = "order_id long, status string, since timestamp"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stays(entered: list[int | None], now: int) -> list[int]:
    """How long an order has been in each open stage, in microseconds; 0 for stages it isn't known to have entered.

    It leaves a stage when it first enters any later one.
    """
    found = []
    for i, since in enumerate(entered[:OPEN_STAGES]):
        left = min((x for x in entered[i + 1:] if x is not None), default=now)
        found.append(left - since if since is not None else 0)
    return found


class StuckOrders(StatefulProcessor):
    """State per order: when it first entered each stage, and the entry time of each reported stay."""

    def __init__(self, limit: dt.timedelta, kept: dt.timedelta):
        self.limit, self.kept = (x // dt.timedelta(microseconds=1) for x in (limit, kept))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        fields = [f"e{i} long" for i in range(len(STAGES))] + [f"r{i} long" for i in range(OPEN_STAGES)]
        self.times = handle.getValueState("times", ", ".join(fields))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.times.get()
        state = list(known or [None] * (len(STAGES) + OPEN_STAGES))
        for row in rows:
            if state[row.stage] is None or row.at < state[row.stage]:
                state[row.stage] = row.at
        yield from self._judge(key, state, 1000 * timerValues.getCurrentWatermarkInMs(), new=known is None)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now, state = 1000 * timerValues.getCurrentWatermarkInMs(), self.times.get()
        if state is None:
            return
        state = list(state)
        if self._finished(state) is not None and now > self._finished(state) + self.kept:
            self.times.clear()
        else:
            yield from self._judge(key, state, now)

    def _finished(self, state: list[int | None]) -> int | None:
        return min((x for x in state[OPEN_STAGES:len(STAGES)] if x is not None), default=None)

    def _judge(self, key: tuple, state: list[int | None], now: int, new: bool = False) -> Iterator[Row]:
        """Report new stays over the limit, withdraw those that are not, and set the next timer."""
        entered, reported = state[:len(STAGES)], state[len(STAGES):]
        for i, stay in enumerate(stays(entered, now)):
            since = entered[i] if stay > self.limit else None
            if since != reported[i]:
                yield Row(order_id=key[0], status=STAGES[i], since=since)
                reported[i] = since
        self.times.update((*entered, *reported))
        for timer in () if new else self.handle.listTimers():  # a new order has none
            self.handle.deleteTimer(timer)
        last = max((i for i, x in enumerate(entered) if x is not None), default=0)
        done = self._finished(state)
        due = done + self.kept if done is not None else entered[last] + self.limit if entered[last] is not None and reported[last] is None else None
        if due is not None:
            self.handle.registerTimer(max(due // 1000 + 1, now // 1000 + 1))


class ReportBatch:
    """``foreachBatch`` function storing reports and withdrawals."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, reports: DataFrame, batch_id: int) -> None:
        write_batch(reports.withColumn("since", F.timestamp_micros("since")), f"{self.out}/reports", batch_id)


def start_stuck_orders(spark: SparkSession, log: str, out: str, limit: dt.timedelta = LIMIT, kept: dt.timedelta = KEPT,
                       trigger: dict | None = None, files_per_trigger: int | None = None):
    """Start reporting under ``out``; finished orders are remembered for ``kept``, in case of late events."""
    events = stream_table(spark, log, "status_log", files_per_trigger)
    stage = F.array_position(F.array(*map(F.lit, STAGES)), F.col("status")).cast("int") - 1
    counted = events.filter(F.col("order_id").isNotNull() & F.col("status").isin(STAGES))
    # The clock follows each event's copy that carries a time. The copy without one holds the event, which is thus never too late.
    copies = F.explode(F.array(F.col("changed_at"), F.lit(None).cast("timestamp")))
    timed = counted.select("order_id", stage.alias("stage"), F.unix_micros("changed_at").alias("at"), copies.alias("clock")) \
        .withWatermark("clock", "0 seconds").filter(F.col("clock").isNull())
    reports = timed.groupBy("order_id").transformWithState(
        StuckOrders(limit, kept), "order_id long, status string, since long", "Update", "EventTime")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)  # timers need it; a stream keeps the settings it was started with
    try:
        return (reports.writeStream.outputMode("update").foreachBatch(ReportBatch(out))
                .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start())
    finally:
        spark.conf.set(provider, before)


def reported_orders(spark: SparkSession, out: str) -> DataFrame:
    """The reports that stand: one row per order and stage, with the time it was entered."""
    log = read_changelog(spark, f"{out}/reports", REPORTS)
    return latest_by_key(log, ["order_id", "status"], ["since"]).filter(F.col("since").isNotNull()).drop("batch_id")


def stuck_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the status log until drained; the orders that stayed in a stage for over an hour."""
    out = job_dir(spark, "stuck-orders")
    run_to_end(start_stuck_orders(spark, stream_source(folder, "status_log"), out))
    return reported_orders(spark, out)
