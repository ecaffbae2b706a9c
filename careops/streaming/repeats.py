"""Alarm for intake requests that are sent again while the first one is still being handled.

The same form sent twice within minutes is nearly always a double click or a
retry. The stream reports it in the micro-batch in which the repeat arrives, so
that the desk can void it before a second visit and bill are worked on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Minutes between two sendings of one request that count as an accidental repeat.
REPEAT_MINUTES = 10
#: How long a request may be under way; later ones are not compared any more.
LATENESS = "24 hours"

NAMED = ["first_name", "last_name", "facility_id"]
ALARM_SCHEMA = "src_ord long, first_src_ord long, submitted_at timestamp_ntz, first_name string, last_name string, facility_id string"


def repeat_alarms(stream: DataFrame, minutes: int = REPEAT_MINUTES, lateness: str = LATENESS) -> DataFrame:
    """Requests that equal one received before and were sent at most ``minutes`` minutes before or after it.

    All text fields must be equal as received, a null one unlike an empty one.
    ``first_src_ord`` is the first received of the chain of repeats that the
    request belongs to. Requests without a time raise no alarm.

    What is kept for a request is not its sendings but the spans of time that
    they cover. Spans lie more than ``minutes`` apart and end with the watermark,
    so a request sent a million times needs no more memory than one sent twice a span.
    """
    near = minutes * 60_000_000

    def alarms(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs() * 1000
        spans = [span for span in zip(*state.get) if span[1] + near >= now] if state.exists else []
        found = []
        if not state.hasTimedOut:
            rows = pd.concat([b[["src_ord", "at"]] for b in batches]).sort_values("src_ord")
            for order, at in zip(rows["src_ord"].tolist(), rows["at"].tolist()):
                met = [s for s in spans if s[0] - near <= at <= s[1] + near]
                joined = (min([at, *(s[0] for s in met)]), max([at, *(s[1] for s in met)]), min([order, *(s[2] for s in met)]))
                if met:
                    found.append((order, joined[2], at))
                if joined not in met:
                    spans = [s for s in spans if s not in met] + [joined]
        if spans:
            state.update(tuple(list(part) for part in zip(*spans)))
            state.setTimeoutTimestamp(max(now, min(s[1] for s in spans) + near) // 1000 + 1)
        elif state.exists:
            state.remove()
        if found:
            told = pd.DataFrame(found, columns=["src_ord", "first_src_ord", "submitted_at"])
            told["submitted_at"] = pd.to_datetime(told["submitted_at"], unit="us")
            yield told.assign(**dict(zip(NAMED, key[1:])))

    texts = [c for c in stream.columns if c not in ("src_ord", "submitted_at")]
    # Microseconds on the sender's clock: no time zone of the session may shift them.
    at = ((F.col("submitted_at") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(20,6)") * 1_000_000).cast("long")
    sent = stream.where(F.col("submitted_at").isNotNull()).select(
        F.sha2(F.to_json(F.struct(*texts)), 256).alias("content"), *NAMED, "src_ord", at.alias("at"), F.timestamp_micros(at).alias("event_time")
    ).withWatermark("event_time", lateness)
    return sent.groupBy("content", *NAMED).applyInPandasWithState(
        alarms, ALARM_SCHEMA, "since array<long>, until array<long>, first array<long>", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_repeat_alarms(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every alarm once to the Parquet table at ``output``, also across restarts."""
    writer = repeat_alarms(stream).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_repeat_alarms(spark: SparkSession, output: str) -> DataFrame:
    """All alarms raised so far."""
    return spark.read.schema(ALARM_SCHEMA).parquet(output)
