"""Alarms while one block sees a burst of incidents, from the live feed of entries.

A block needs little state: the times of its latest entries while it is
quiet, and the alarm while it has one. Most blocks see an entry now and then,
so blocks are dealt into shares: one call handles all quiet blocks of a share
at once and follows only those with a burst one by one. A timer on event time
ends an alarm whose block falls silent. Changes of alarms are appended to
Parquet files by a sink that counts each micro-batch once, so a restart
neither loses nor repeats an alarm.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.functions.text import fold_case, strip_text
from blotter.streaming.landing import batch_limit, one_partition_a_core

ENTRY_SCHEMA = "entry_id long, entered_at timestamp, town string, block string"
#: This many entries of a block within so many microseconds open an alarm; silence as long ends it.
BURST_ENTRIES, BURST_TIME = 5, 24 * 3600 * 1_000_000

#: Blocks are dealt into so many shares, each with one state. A checkpoint fixes the number.
SHARES = 256

BLOCK = ["town", "block"]
ALARM = ["opened", "last", "entries"]
CHANGES = "town string, block string, change string, opened long, last long, entries long"
#: The latest entries of quiet blocks, and the open alarms, as columns of equal length each.
STATE = (
    "towns array<string>, blocks array<string>, times array<long>, "
    "alarm_towns array<string>, alarm_blocks array<string>, opened array<long>, last array<long>, entries array<long>"
)
CHANGE_SCHEMA = "town string, block string, change string, opened_at timestamp, last_at timestamp, entries long"


def followed(times: np.ndarray, recent: list[int], alarm: tuple[int, int, int] | None) -> tuple[list[int], tuple[int, int, int] | None, list[tuple[Any, ...]]]:
    """recent, alarm (opened, last, entries) and the changes of alarms after further entries at these ascending times.

    An entry that arrives after a later one of its block counts as made with that one.
    """
    changes: list[tuple[Any, ...]] = []
    touched = False
    for time in times.tolist():
        if alarm:
            time = max(time, alarm[1])
            if time - alarm[1] < BURST_TIME:
                alarm, touched = (alarm[0], time, alarm[2] + 1), True
                continue
            changes.append(("ended", *alarm))
            alarm, recent, touched = None, [], False
        time = max([time, *recent[-1:]])
        recent = [t for t in recent if time - t < BURST_TIME] + [time]
        if len(recent) >= BURST_ENTRIES:
            alarm, recent = (time, time, len(recent)), []
            changes.append(("opened", *alarm))
    if alarm and touched:
        changes.append(("continued", *alarm))
    return recent, alarm, changes


def _share_changes(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = [list(column) for column in state.get] if state.exists else [[] for _ in range(8)]
    alarms = {(town, block): tuple(alarm) for town, block, *alarm in zip(*held[3:], strict=True)}
    recent = pd.DataFrame(dict(zip([*BLOCK, "time"], held[:3], strict=True))).astype({"time": np.int64})
    arrived = [] if state.hasTimedOut else [batch[[*BLOCK, "time"]].assign(new=True) for batch in batches]
    entries = pd.concat([recent.assign(new=False), *arrived], ignore_index=True).sort_values(["new", "time"])
    entries["number"] = entries.groupby(BLOCK).ngroup()
    entries = entries.sort_values("number", kind="stable")
    entries["time"] = entries.groupby("number")["time"].cummax()

    first = entries.groupby("number")["time"].shift(BURST_ENTRIES - 1)
    burst = set(entries["number"][entries["time"] - first < BURST_TIME])
    alarmed = [name in alarms for name in zip(entries["town"], entries["block"], strict=True)] if alarms else False
    busy = entries["number"].isin(burst) | alarmed
    changes: list[tuple[Any, ...]] = []
    quiet = [entries[~busy]]
    for name, block in entries[busy].groupby(BLOCK):
        times, new = block["time"].to_numpy(), block["new"].to_numpy(dtype=bool)
        left, alarm, found = followed(times[new], times[~new].tolist(), alarms.pop(name, None))
        changes += [(*name, *change) for change in found]
        if alarm:
            alarms[name] = alarm
        quiet.append(pd.DataFrame({"town": name[0], "block": name[1], "time": np.array(left, dtype=np.int64)}))

    # No entry before the watermark can still arrive, so what lies a day before it is over.
    over = state.getCurrentWatermarkMs() * 1000 - BURST_TIME
    changes += [(*name, "ended", *alarm) for name, alarm in alarms.items() if alarm[1] <= over]
    alarms = {name: alarm for name, alarm in alarms.items() if alarm[1] > over}
    kept = pd.concat(quiet)[[*BLOCK, "time"]]
    kept = kept[kept["time"] > over]
    if alarms or len(kept):
        rows = [(*name, *alarm) for name, alarm in alarms.items()]
        state.update((*(kept[c].tolist() for c in kept), *([row[i] for row in rows] for i in range(5))))
        next_over = min(alarm[1] for alarm in alarms.values()) if alarms else int(kept["time"].max())
        state.setTimeoutTimestamp((next_over + BURST_TIME) // 1000 + 1)
    elif state.exists:
        state.remove()
    if changes:
        yield pd.DataFrame(changes, columns=[*BLOCK, "change", *ALARM])


def start_block_burst_alarms(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    lateness: str = "1 hour",
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write every change of an alarm (opened, continued, ended) to output as it happens; see read_alarms.

    landing holds Parquet files of entries, oldest first. An alarm opens with
    the entry that makes BURST_ENTRIES within a day in one block, and ends
    after a day without any. A block is a town and the block's text without
    white space at its ends, in lower case; entries without either take no
    part, nor do entries that arrive later than the lateness.
    """
    entries = spark.readStream.schema(ENTRY_SCHEMA).options(**batch_limit(files_per_trigger)).parquet(landing)
    block = fold_case(strip_text("block")).alias("block")
    placed = entries.withWatermark("entered_at", lateness).select("town", block, "entered_at", F.unix_micros("entered_at").alias("time"))
    placed = placed.where("town != '' AND block != '' AND time IS NOT NULL")
    shared = placed.withColumn("share", F.pmod(F.xxhash64("town", "block"), F.lit(SHARES)))
    changes = shared.groupBy("share").applyInPandasWithState(_share_changes, CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    moments = [F.timestamp_micros("opened").alias("opened_at"), F.timestamp_micros("last").alias("last_at")]
    writer = changes.select("town", "block", "change", *moments, "entries").writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", output).option("checkpointLocation", checkpoint)
    with one_partition_a_core(spark):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alarms(spark: SparkSession, output: str) -> DataFrame:
    """town, block, opened_at, last_at, entries: every alarm as it stands, open or ended."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(output)
    latest = changes.groupBy("town", "block", "opened_at").agg(F.max(F.struct("entries", "last_at")).alias("now"))
    return latest.select("town", "block", "opened_at", "now.last_at", "now.entries")
