"""Alerts for orders that stay in one open status for too long.

The stream's state keeps one small record of every order: its newest update,
when its present status began, and whether that was reported.  Orders are
handled in groups, since a Python call for each of them would take most of the
time.  Timers on the feed's own arrival times raise the alerts, so a stuck order
is noticed although nothing arrives for it any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tiffin.streaming.feed import StreamRun, append_to_files, stream_order_files

CLOSED = ("Completed", "Cancelled")
_STAY = ["began", "emit_seq", "order_status", "restaurant_id", "driver_id"]
_STAY_TYPES = "began long, emit_seq long, order_status string, restaurant_id string, driver_id string"
_KNOWN = pa.schema(
    [("order_id", pa.string()), ("began", pa.int64()), ("emit_seq", pa.int64()), *((name, pa.string()) for name in _STAY[2:]), ("reported", pa.bool_()), ("due", pa.int64())]
)
# Groups of orders that share a state record and a Python call; a feed's groups grow with its orders.
GROUPS = 1024


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def _packed(known: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _KNOWN) as writer:
        writer.write_table(pa.Table.from_pandas(known, _KNOWN, preserve_index=False))
    return sink.getvalue().to_pybytes()


def find_stays(updates: pd.DataFrame) -> pd.DataFrame:
    """The stays of many orders: the updates that began them, and ``ended``, where the order's next one began (null for the last).

    ``updates`` have an order's rows together, in order of arrival.  One that arrives after a newer update of the order changes nothing.
    """
    newest = updates.groupby("order_id", sort=False)["emit_seq"].cummax()
    order = pd.Series(pd.factorize(updates["order_id"])[0], updates.index)
    current = (order != order.shift()) | (newest > newest.shift())
    updates, order = updates[current], order[current]
    status = pd.Series(pd.factorize(updates["order_status"])[0], updates.index)  # a null status is -1
    began = (order != order.shift()) | (status != status.shift())
    stays, order = updates[began], order[began]
    return stays.assign(ended=stays["began"].shift(-1).where(order == order.shift(-1)))


def _watch(limit: int, forget: int, lateness: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The step for one group of orders in one micro-batch; times are in microseconds."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs() * 1000 + lateness  # the newest arrival
        arrived = [batch[["order_id", *_STAY]] for batch in batches if len(batch)]
        if arrived:
            arrived = [pd.concat(arrived).sort_values(["began", "emit_seq"])]
        if state.exists:
            known = pa.ipc.open_stream(state.get[0]).read_all().to_pandas()
            done = (known["reported"] | known["order_status"].isin(CLOSED)) & (known["due"] <= now)
            if arrived:
                done &= ~known["order_id"].isin(arrived[0]["order_id"])
            arrived.insert(0, known[~done])
        updates = pd.concat(arrived, ignore_index=True) if arrived else pd.DataFrame()
        if updates.empty:
            state.remove()
            return
        if "reported" not in updates:
            updates = updates.assign(reported=False, due=None)
        updates["reported"] = updates["reported"].eq(True)
        # A stable sort keeps what is known of an order before its arrivals.
        updates = updates.iloc[pd.factorize(updates["order_id"])[0].argsort(kind="stable")].reset_index(drop=True)

        stays = find_stays(updates)
        stuck = ~stays["order_status"].isin(CLOSED) & (stays["ended"].fillna(now) - stays["began"] >= limit)
        alerts = stays.loc[stuck & ~stays["reported"], ["order_id", *_STAY]]

        orders = updates.groupby("order_id", sort=False)
        last = stays.assign(stuck=stuck).drop_duplicates("order_id", keep="last").reset_index(drop=True)
        changed = (orders.size().to_numpy() > 1) | last["due"].isna() | (last["stuck"] & ~last["reported"])
        last["reported"] |= last["stuck"]
        last["emit_seq"] = orders["emit_seq"].max().to_numpy()
        closed = last["reported"] | last["order_status"].isin(CLOSED)
        forgotten = last["due"].where(~changed, orders["began"].max().clip(lower=now).reset_index(drop=True) + forget)
        last["due"] = forgotten.where(closed, last["began"] + limit).astype("int64")
        state.update((_packed(last[_KNOWN.names]),))
        # A timer goes off once the watermark, which stays behind the newest arrival, is past it.
        state.setTimeoutTimestamp(max(-((lateness - int(last["due"].min())) // 1000) - 1, state.getCurrentWatermarkMs() + 1))
        if len(alerts):
            yield alerts

    return step


def stuck_orders_stream(
    stream: DataFrame,
    limit: timedelta = timedelta(hours=1),
    forget_after: timedelta = timedelta(days=30),
    lateness: timedelta = timedelta(hours=1),
    groups: int = GROUPS,
) -> DataFrame:
    """One row per stay of an order in an open status for ``limit`` or longer, as soon as the feed's arrivals show it.

    A stay begins with the order's first update, or with one whose status text differs from the newest update before.
    A NULL status is open.  Updates without an order id are left out, and repeated deliveries change nothing.  Files are
    expected in order of arrival; how they are split into micro-batches makes no difference.  An update that is read more
    than ``lateness`` after the newest one is left out.  Times count to the millisecond.

    An order that is closed or was reported leaves the state when nothing has arrived for ``forget_after``.  Orders are
    dealt to ``groups`` by hash, each handled at once; the number is fixed when a job first starts.  One micro-batch's
    updates of a group are held together, so limit the files of a batch.
    """
    updates = stream.where("order_id IS NOT NULL").withWatermark("arrived_at", f"{_micros(lateness)} microseconds")
    narrow = updates.select("arrived_at", "order_id", F.unix_micros("arrived_at").alias("began"), *_STAY[1:])
    found = narrow.withColumn("group", F.pmod(F.xxhash64("order_id"), F.lit(groups))).groupBy("group").applyInPandasWithState(
        _watch(_micros(limit), _micros(forget_after), _micros(lateness)), f"order_id string, {_STAY_TYPES}", "known binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select("order_id", F.timestamp_micros("began").alias("stuck_since"), "order_status", "restaurant_id", "driver_id")


def stuck_orders(spark: SparkSession, run: StreamRun, limit: timedelta = timedelta(hours=1)) -> DataFrame:
    """Take in the waiting feed files and return all alerts so far, each once, also after a stop."""
    stream = stream_order_files(spark, run.feed, max_files_per_trigger=run.max_files_per_trigger)
    return append_to_files(spark, stuck_orders_stream(stream, limit), run)
