"""Trailing 60-second view counts per category, exact and distributed.

For a message at event time ``t`` the count is the number of messages of its
category with time in ``(t - 60 s, t]``. A window partitioned by category
would put a whole category (up to a third of all views) in one task, so time
is cut into 60-second buckets: the trailing window of a message in minute
``b`` reaches only into minute ``b - 1``. Each message is therefore sent to
its own (category, minute) as a target and to the next minute as context,
and one range window per (category, minute) counts targets and context
together. Every window task holds at most two minutes of one category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_MICROS = 60_000_000


def trailing_counts(views: DataFrame, span_micros: int = SPAN_MICROS) -> DataFrame:
    """``views(kafka_partition, kafka_offset, category_id, event_time)`` with ``trailing_count``."""
    timed = views.withColumns({"_t": F.unix_micros("event_time"),
                               "_minute": F.floor(F.unix_micros("event_time") / span_micros)})
    routed = timed.withColumn("_route", F.explode(F.array(
        F.struct(F.col("_minute").alias("minute"), F.lit(True).alias("target")),
        F.struct((F.col("_minute") + 1).alias("minute"), F.lit(False).alias("target")))))
    # (t - span, t] on integer micros; equal times are peers of the range frame and count together.
    window = (Window.partitionBy("category_id", F.col("_route.minute")).orderBy("_t")
              .rangeBetween(-(span_micros - 1), 0))
    counted = routed.withColumn("trailing_count", F.count("*").over(window))
    return counted.where(F.col("_route.target")).select(
        "kafka_partition", "kafka_offset", "category_id", "event_time", F.col("trailing_count").cast("bigint"))


# --------------------------------------------------------------------------
# Streaming form: keyed by (category, minute), emitted as the watermark passes.
STREAM_OUTPUT = "kafka_partition int, kafka_offset bigint, category_id int, event_time timestamp, trailing_count bigint"
STREAM_STATE = "times array<bigint>, pp array<int>, po array<bigint>, pt array<bigint>"


def _emit_ready(key, batches, state):
    """Stateful step per (category, minute): count and emit the minute's messages the watermark has passed.

    The key's state holds the event times of its own minute and of the
    minute before (sent here as context), and the minute's messages still
    waiting. A message at ``t`` is emitted once the watermark is past ``t``:
    every message of its window that is not behind the watermark has arrived.
    The state is dropped once the watermark passes the end of the minute.
    """
    import numpy as np
    import pandas as pd

    category, minute = int(key[0]), int(key[1])
    if state.exists:
        times_s, pp_s, po_s, pt_s = state.get
        times = np.asarray(times_s, dtype=np.int64)
        pp, po, pt = (np.asarray(pp_s, dtype=np.int32), np.asarray(po_s, dtype=np.int64),
                      np.asarray(pt_s, dtype=np.int64))
    else:
        times = np.empty(0, dtype=np.int64)
        pp, po, pt = np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    if not state.hasTimedOut:
        for pdf in batches:
            times = np.concatenate([times, pdf["_t"].to_numpy(dtype=np.int64)])
            own = pdf[pdf["_target"]]
            pp = np.concatenate([pp, own["kafka_partition"].to_numpy(dtype=np.int32)])
            po = np.concatenate([po, own["kafka_offset"].to_numpy(dtype=np.int64)])
            pt = np.concatenate([pt, own["_t"].to_numpy(dtype=np.int64)])
        times.sort()
    watermark_us = state.getCurrentWatermarkMs() * 1000
    ready = pt <= watermark_us
    if ready.any():
        t = pt[ready]
        counts = np.searchsorted(times, t, "right") - np.searchsorted(times, t - SPAN_MICROS, "right")
        yield pd.DataFrame({"kafka_partition": pp[ready], "kafka_offset": po[ready],
                            "category_id": np.full(len(t), category, dtype=np.int32),
                            "event_time": pd.to_datetime(t, unit="us", utc=True), "trailing_count": counts})
    pp, po, pt = pp[~ready], po[~ready], pt[~ready]
    minute_end = (minute + 1) * SPAN_MICROS
    if len(pt) == 0 and watermark_us >= minute_end:
        state.remove()
        return
    state.update((times.tolist(), pp.tolist(), po.tolist(), pt.tolist()))
    wake = int(pt.min()) if len(pt) else minute_end
    state.setTimeoutTimestamp(max(wake // 1000 + 1, state.getCurrentWatermarkMs() + 1))


def trailing_counts_stream(views: DataFrame) -> DataFrame:
    """Streaming trailing counts: ``views`` as for ``trailing_counts``, emitted as the watermark passes.

    ``views`` must carry its event-time watermark (``withWatermark`` on
    ``event_time``). Each message goes to its own (category, minute) key as
    a target and to the next minute's key as context, because its window
    reaches at most into that minute; no key outlives its minute by more than
    the watermark delay, and a hot category spreads over its minutes.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    timed = views.withColumns({"_t": F.unix_micros("event_time"),
                               "_minute": F.floor(F.unix_micros("event_time") / SPAN_MICROS)})
    routed = timed.withColumn("_route", F.explode(F.array(
        F.struct(F.col("_minute").alias("minute"), F.lit(True).alias("target")),
        F.struct((F.col("_minute") + 1).alias("minute"), F.lit(False).alias("target")))))
    # event_time stays in the projection: it carries the watermark.
    keyed = routed.select("category_id", F.col("_route.minute").alias("minute"), "kafka_partition",
                          "kafka_offset", "event_time", "_t", F.col("_route.target").alias("_target"))
    return keyed.groupBy("category_id", "minute").applyInPandasWithState(
        _emit_ready, STREAM_OUTPUT, STREAM_STATE, "append", GroupStateTimeout.EventTimeTimeout)
