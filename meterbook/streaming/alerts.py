"""Alert episodes kept current from a stream of per-minute rule metrics.

State per rule is the breach streak, the active episode and the last firing,
held in the state store by ``applyInPandasWithState``. Rows of a rule are
folded in minute order within each micro-batch; minutes arrive in order
across batches, as the metric job emits each minute once it has ended.
Firing and resolution events go to the sink; an episode is its firing
joined to its resolution, as in the batch twin.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterbook.operators.alerts import DEFAULT_RULES, _episode_step
from meterbook.streaming.common import overwrite_partitions

EVENT_SCHEMA = "rule_id int, fired_us long, event string"
STATE_SCHEMA = "streak long, active long, last_fired long"


def _episodes_fn(rules):
    step = _episode_step({r.rule_id: r for r in rules})

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b for b in batches if len(b)]).sort_values("t")
        s = {}
        if state.exists:
            streak, active, last_fired = state.get
            s = {"streak": int(streak), "active": None if pd.isna(active) else int(active), "last_fired": None if pd.isna(last_fired) else int(last_fired)}
        out = step(key[0], rows, s)
        state.update((s.get("streak", 0), s.get("active"), s.get("last_fired")))
        yield out

    return fn


def start_alert_episodes(spark: SparkSession, metrics_stream: DataFrame, folder: str, rules=DEFAULT_RULES):
    events_path = os.path.join(folder, "events")

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), events_path, ["batch_id"])

    rows = metrics_stream.select("rule_id", F.unix_micros("minute_end").alias("t"), "value", "breached")
    return (
        rows.groupBy("rule_id")
        .applyInPandasWithState(_episodes_fn(rules), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )


def read_episodes(spark: SparkSession, folder: str) -> DataFrame:
    events = spark.read.parquet(os.path.join(folder, "events")).dropDuplicates(["rule_id", "fired_us", "event"])
    fired = events.where(F.col("event") == "firing").select("rule_id", "fired_us")
    resolved = events.where(F.col("event").startswith("resolved:")).select(
        "rule_id", "fired_us", F.substring_index("event", ":", -1).cast("long").alias("resolved_us")
    )
    return fired.join(resolved, ["rule_id", "fired_us"], "left").select(
        "rule_id", F.timestamp_micros("fired_us").alias("fired_at"), F.timestamp_micros("resolved_us").alias("resolved_at")
    )
