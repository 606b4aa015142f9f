"""Burst alarms across micro-batches, against all entries of a block in a row; a stop in between changes nothing."""

import os
import random
from datetime import datetime, timedelta

from blotter.streaming.bursts import SHARES, read_alarms, start_block_burst_alarms

DAY = timedelta(days=1)
SCHEMA = "entry_id long, entered_at timestamp, town string, block string"


def alarms_of(times):
    """(opened_at, last_at, entries) from all times of one block, by the definition of an alarm."""
    times, found, i = sorted(times), [], 0
    while i < len(times):
        if sum(times[i] - DAY < t for t in times[: i + 1]) < 5:
            i += 1
            continue
        end = i
        while end + 1 < len(times) and times[end + 1] - times[end] < DAY:
            end += 1
        found.append((times[i], times[end], sum(times[i] - DAY < t for t in times[: end + 1])))
        i = end + 1
    return found


def run(spark, folder):
    start_block_burst_alarms(spark, f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/out", files_per_trigger=1).awaitTermination()


def test_alarms_across_batches_and_a_restart(spark, tmp_path):
    draw = random.Random(2)
    blocks = {"1 n st": 160, "2 n st": 90, "3 n st": 40}
    start = datetime(2024, 3, 1)
    rows = [(start + timedelta(minutes=30 * draw.randrange(48 * 60)), block) for block, n in blocks.items() for _ in range(n)]
    rows += [(start + 3 * DAY, "4 n st")] * 5 + [(start + (4 + k) * DAY, "4 n st") for k in range(5)]
    rows.sort()
    table = [(i, at, "Town", f" {block.upper()} ") for i, (at, block) in enumerate(rows)]
    odd = [(900, start, None, "1 N ST"), (901, start, "Town", None), (902, start, "Town", " ")]
    parts = [table[:70] + odd, table[70:150], table[150:230], table[230:]]
    for number, part in enumerate(parts):
        if number == 2:
            run(spark, tmp_path)
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        for file in (tmp_path / "landing").glob("part-*.parquet"):
            if file.stat().st_mtime > 1_700_001_000:
                os.utime(file, (1_700_000_000 + number, 1_700_000_000 + number))
    run(spark, tmp_path)
    expected = [("Town", block, *alarm) for block in [*blocks, "4 n st"] for alarm in alarms_of([at for at, b in rows if b == block])]
    assert len(expected) > 4
    assert sorted(map(tuple, read_alarms(spark, f"{tmp_path}/out").collect())) == sorted(expected)
    changes = spark.read.parquet(f"{tmp_path}/out")
    assert changes.where("change = 'opened'").count() == len(expected)
    # The fourth block falls silent after its first burst and later sees one entry a day.
    assert changes.where("change = 'ended' AND block = '4 n st'").count() == 1


def test_quiet_blocks_share_their_state(spark, tmp_path):
    rows = spark.range(4 * SHARES).selectExpr("id AS entry_id", "timestamp'2024-03-01' AS entered_at", "'Town' AS town", "concat(id, ' N St') AS block")
    rows.coalesce(1).write.parquet(f"{tmp_path}/landing")
    query = start_block_burst_alarms(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/out")
    query.awaitTermination()
    assert 0 < max(progress.stateOperators[0].numRowsTotal for progress in query.recentProgress) <= SHARES
