"""One low-balance event per downward threshold crossing, from streams of charges and top-ups.

Each user's balance and latest event are kept between micro-batches, so new events continue from
there. Only users with a late event, or with a charge that gave way to an earlier one, are computed
again from everything staged for them; their events then replace the former ones. A replayed batch
counts as late and overwrites its own files, so a restart repeats nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators.ledger import balance_events, running_balance
from meterbook.sources.tables import read_table
from meterbook.streaming.common import accept_stream, latest_labels, overwrite_partitions, read_or_empty, run_folder, stream_table

USER_BUCKETS = 64
CHARGE_PAYLOAD = ["user_id", "billing_type", "actual_cost", "created_at"]
ORDER_FIELDS = ["id", "user_id", "order_type", "status", "amount", "paid_at", "created_at"]
ORDER_COLUMNS = "id long, user_id long, order_type string, status string, amount decimal(20,2), paid_at timestamp, created_at timestamp, part long, batch_id long"
ROW_COLUMNS = "id long, user_id long, billing_type smallint, actual_cost decimal(20,10), created_at timestamp, part long, batch_id long"
LABEL_COLUMNS = "id long, request_id string, api_key_id long, status string, created_us long, part long, batch_id long"
#: What is known of each user between batches: the place of the latest event in the order of events, and the balance after it.
LATEST_COLUMNS = "user_id long, place struct<event_time: timestamp, kind: int, event_id: long>, balance_after decimal(38,10), part long"
STORED_EVENTS = "user_id long, event_id long, event_time timestamp, balance_after decimal(38,10), reset boolean, batch_id int"
EVENT_COLUMNS = ["user_id", "event_id", "event_time", "balance_after"]


def _bucket(c: str) -> Column:
    return F.pmod(F.col(c), F.lit(USER_BUCKETS))


def _place(kind: Column) -> Column:
    """Events are ordered by time; top-ups come before charges."""
    return F.struct(F.col("event_time").alias("event_time"), kind.cast("int").alias("kind"), F.col("event_id").alias("event_id"))


def start_quota_events(spark: SparkSession, usage_stream: DataFrame, order_stream: DataFrame, users: DataFrame, folder: str):
    rows_p, labels_p, orders_p, latest_p, out = (os.path.join(folder, n) for n in ("rows", "labels", "orders", "latest", "events"))

    def history(late: DataFrame, parts: list[int]) -> tuple[DataFrame, DataFrame]:
        """Applied charges and orders staged for the ``late`` users."""
        staged = lambda path, columns: read_or_empty(spark, path, columns).where(F.col("part").isin(parts))
        rows = staged(rows_p, ROW_COLUMNS).join(late, "user_id", "left_semi").dropDuplicates(["id"])
        labels = staged(labels_p, LABEL_COLUMNS).join(rows, "id", "left_semi")
        applied = latest_labels(labels).where(F.col("status") == "applied").select("id")
        return rows.join(applied, "id", "left_semi"), staged(orders_p, ORDER_COLUMNS).join(late, "user_id", "left_semi").dropDuplicates(["id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        usage, orders = b.where("request IS NOT NULL"), b.where("top_up IS NOT NULL").select("top_up.*", "part", "batch_id")
        usage = usage.select("request.*", "part", "batch_id")
        overwrite_partitions(usage.where("is_new").select("id", *CHARGE_PAYLOAD, "part", "batch_id"), rows_p, ["part", "batch_id"], gather="part")
        overwrite_partitions(usage.select("id", "request_id", "api_key_id", "status", "created_us", "part", "batch_id"), labels_p, ["part", "batch_id"], gather="part")
        overwrite_partitions(orders, orders_p, ["part", "batch_id"], gather="part")
        parts = [r[0] for r in b.select("part").distinct().collect() if r[0] is not None]

        latest = read_or_empty(spark, latest_p, LATEST_COLUMNS).where(F.col("part").isin(parts))
        charges = usage.where("is_new AND status = 'applied'")
        first = balance_events(charges, orders).groupBy("user_id").agg(F.min(_place(F.col("_kind_order"))).alias("first"))
        behind = first.join(latest, "user_id").where(F.col("first") <= F.col("place")).select("user_id")
        # The earliest known charge of a request was the applied one until now.
        former = usage.where("NOT is_new AND request_id IS NOT NULL").groupBy("request_id", "api_key_id").agg(F.min(F.struct("created_us", "id", "status")).alias("f"))
        replaced = former.where("f.status <> 'applied'").select(F.col("f.id").alias("id"))
        moved = read_or_empty(spark, rows_p, ROW_COLUMNS).where(F.col("part").isin(parts)).join(replaced, "id", "left_semi").select("user_id")
        late = behind.unionByName(moved).distinct().persist()

        known = latest.select(F.col("user_id").alias("id"), "balance_after")
        # Narrow enough that adding to it rounds nothing.
        going_on = users.join(known, "id", "left").withColumn("balance", F.coalesce("balance_after", "balance").cast("decimal(28,10)")).drop("balance_after")
        on_time = running_balance(charges.join(late, "user_id", "left_anti"), orders.join(late, "user_id", "left_anti"), going_on)
        again = running_balance(*history(late, parts), users)
        balances = on_time.unionByName(again).persist()

        reset = late.select("user_id", *(F.lit(None).cast(kind).alias(c) for c, kind in zip(EVENT_COLUMNS[1:], ("long", "timestamp", "decimal(38,10)"))), F.lit(True).alias("reset"))
        events = balances.where("crossed").select(*EVENT_COLUMNS, F.lit(False).alias("reset")).unionByName(reset)
        overwrite_partitions(events.withColumn("batch_id", F.lit(batch_id)), out, ["batch_id"])
        place = _place(F.when(F.col("kind") == "charge", 1).otherwise(0))
        now = balances.groupBy("user_id").agg(F.max(place).alias("place"), F.max_by("balance_after", place).alias("balance_after")).withColumn("part", _bucket("user_id"))
        unchanged = latest.join(now.select("user_id").unionByName(late).distinct(), "user_id", "left_anti")
        overwrite_partitions(unchanged.unionByName(now), latest_p, ["part"], gather="part")
        for df in (balances, late, b):
            df.unpersist()

    requests = accept_stream(usage_stream, CHARGE_PAYLOAD, _bucket("user_id"))
    fields = [c for c in requests.columns if c != "part"]
    order_type = f"struct<{', '.join(c.strip().replace(' ', ': ', 1) for c in ORDER_COLUMNS.rsplit(', part', 1)[0].split(', '))}>"
    both = requests.select(F.struct(*fields).alias("request"), F.lit(None).cast(order_type).alias("top_up"), "part").unionByName(
        order_stream.select(F.lit(None).cast(requests.select(F.struct(*fields).alias("r")).schema["r"].dataType).alias("request"), F.struct(*ORDER_FIELDS).alias("top_up"), _bucket("user_id").alias("part"))
    )
    return both.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", os.path.join(folder, "ckpt")).trigger(availableNow=True).start()


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The crossings as they stand: of each user those since the last time that all were computed again."""
    events = read_or_empty(spark, os.path.join(folder, "events"), STORED_EVENTS)
    since = events.where("reset").groupBy("user_id").agg(F.max("batch_id").alias("since"))
    return events.where("NOT reset").join(since, "user_id", "left").where(F.col("batch_id") >= F.coalesce("since", F.lit(-1))).select(*EVENT_COLUMNS)


def stream_quota_events(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, folder: str | None = None) -> DataFrame:
    """Run both streams until drained and return all crossings."""
    folder = folder or run_folder(spark, "stream_quota_events")
    charges, orders = (stream_table(spark, root, name, max_files_per_trigger) for name in ("usage_logs", "payment_orders"))
    start_quota_events(spark, charges, orders, read_table(spark, root, "app_users"), folder).awaitTermination()
    return read_events(spark, folder)
