"""Stream sources, run folders and the request-key acceptance operator.

``accept_stream`` is the one stateful operator the streams share. It groups
usage rows by their request key and keeps, per key, the members seen so far
(id, time, fingerprint and what a sink needs) in the state store. Each micro-batch emits the
current label of every member of the keys it touched, so a late row that
precedes the stored winner demotes it. Copies of an id change nothing.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.measures import trim_blanks
from meterbook.operators.ledger import fingerprint
from meterbook.session import checkpoint_root, ensure_utc
from meterbook.sources.files import holds_data, make_folder, overwrite_partitions, stream_parquet
from meterbook.sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a folder of parts, or one file) as a file stream."""
    ensure_utc(spark)
    return stream_parquet(spark, posixpath.join(root, f"{name}.parquet"), SCHEMAS[name], max_files_per_trigger)


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run's checkpoints and tables under the shared checkpoint root."""
    folder = posixpath.join(checkpoint_root(spark), job, run_id or uuid.uuid4().hex)
    make_folder(spark, folder)
    return folder


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Every partition has a store of its own, which would reserve disk space ahead of its rows.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def accept_stream(usage: DataFrame, payload: list[str] | None = None, part: Column | None = None, archive: DataFrame | None = None) -> DataFrame:
    """Labels (applied, duplicate, conflict, rejected) of the members of each touched request key.

    The members of a key are a set that Spark aggregates and keeps between micro-batches, so the stream has to be
    written in the output mode ``update``. ``payload`` columns travel with every member; those first seen in this
    micro-batch are marked ``is_new``, so a sink can stage them once.
    ``part`` (a long, e.g. a user bucket) is kept per member and emitted with
    every label, so label events can be staged in the member's own partition.

    Keys never expire, so their state lies on disk. ``archive`` (request_id, api_key_id, fingerprint) holds keys
    that were applied before the stream began; a charge on one of them is never applied.
    """
    for name, value in STATE_STORE.items():
        usage.sparkSession.conf.set(name, value)
    payload = list(payload or [])
    keyed = usage.select(
        trim_blanks("request_id").alias("request_id"),
        "api_key_id",
        "id",
        F.unix_micros("created_at").alias("t"),
        F.unhex(fingerprint()).alias("fp"),
        (part if part is not None else F.lit(0)).cast("long").alias("part"),
        F.struct(F.lit(True).alias("_"), *payload).alias("payload"),
    )
    # Spark filters the archive by the keys of the micro-batch before it moves any of it.
    old = None if archive is None else archive.groupBy("request_id", "api_key_id").agg(F.min("fingerprint").alias("archived"))
    keyed = keyed.withColumn("archived", F.lit(None).cast("string")) if old is None else keyed.join(old, ["request_id", "api_key_id"], "left")
    # The same for all rows of a micro-batch, also when it is replayed.
    now = F.current_timestamp()
    keyed = keyed.withColumn("member", F.struct("t", "id", now.alias("seen"), "fp", "part", "archived", "payload"))
    # Rows without a request id are never merged: each is its own charge, rejected by billing.
    alone = F.when(F.col("request_id").isNull(), F.col("id")).alias("alone")
    members = keyed.groupBy("request_id", "api_key_id", alone).agg(F.array_sort(F.collect_set("member")).alias("members"))
    return (
        members.select(
            "request_id",
            "api_key_id",
            F.col("members")[0].alias("first"),
            # A key that came to the archive later is still known here, with the charge that was applied.
            F.array_min(F.transform("members", lambda m: F.struct(m["seen"], m["archived"])))["archived"].alias("archived"),
            # Of the copies of an id the one seen first.
            F.filter("members", lambda m, i: (i == 0) | (m["id"] != F.col("members")[F.greatest(i - 1, F.lit(0))]["id"])).alias("members"),
        )
        .select("request_id", "api_key_id", "first", "archived", F.explode("members").alias("m"))
        .select(
            "m.id",
            "request_id",
            "api_key_id",
            F.when(F.col("request_id").isNull(), "rejected")
            .when(F.col("archived").isNotNull(), F.when(F.lower(F.hex("m.fp")) == F.col("archived"), "duplicate").otherwise("conflict"))
            .when(F.col("m.id") == F.col("first.id"), "applied")
            .when(F.col("m.fp") == F.col("first.fp"), "duplicate")
            .otherwise("conflict")
            .alias("status"),
            F.col("m.t").alias("created_us"),
            "m.part",
            (F.col("m.seen") == now).alias("is_new"),
            *[F.col("m.payload")[c].alias(c) for c in payload],
        )
    )


ACCEPTED_STATUSES = ("applied", "rejected")


def latest_labels(events: DataFrame) -> DataFrame:
    """The current label of each id: the one from the latest micro-batch."""
    return events.groupBy("id").agg(F.max_by(F.struct("request_id", "api_key_id", "status", "created_us"), "batch_id").alias("l")).select(
        "id", "l.request_id", "l.api_key_id", "l.status", "l.created_us"
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if holds_data(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)
