"""Exact deduplication by a stream with disk-backed state.

Documents arrive as a stream. The state, kept in RocksDB and never expired, has one entry for
each distinct text: its digest, the best document so far (stable identifier and, with the text's
own key, the locator of its content) and the number of documents. Copies that arrive years apart still meet.
After the stream is drained, every hit is checked: the full text of each document is
compared with that of the document that stays. Texts that differ under one digest are grouped by
their bytes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.tables import kept, run_folder, table, text_key
from meterbook.sources.files import stream_parquet

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: str | Column = "text") -> Column:
    """The text without its white space (space, and tab to carriage return)."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digests(docs: DataFrame, digest_bytes: int = 32) -> DataFrame:
    """doc_id, text_key, chars and digest of each document; the last two belong to the original and the normalised text."""
    whole = F.sha2(normalised(), 256)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"),
        whole.alias("text_sha256"), F.substring(F.unhex(whole), 1, digest_bytes).alias("digest"),
    )


def _best() -> Column:
    """Most characters first, then the smallest document id; a missing id comes last."""
    return F.max(F.struct("chars", F.col("doc_id").isNotNull().alias("named"), (-F.col("doc_id")).alias("order"), "text_key"))


def remember(arriving: DataFrame, state_folder: str) -> DataFrame:
    """Drain the stream of digests into keyed state; returns it: digest, best, group_size.

    A later call with the same folder and more documents goes on from the state that is there.
    """
    spark = arriving.sparkSession
    # Many small stores shouldn't each reserve disk space in advance.
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB, "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        groups = arriving.groupBy("digest").agg(_best().alias("best"), F.count(F.lit(1)).alias("group_size"))
        groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_folder).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    state = spark.read.format("statestore").load(state_folder)
    best, count = (state.schema["value"].dataType.names[i] for i in (0, 1))
    return state.select(F.col("key.digest").alias("digest"), F.col(f"value.`{best}`").alias("best"), F.col(f"value.`{count}`").alias("group_size"))


def exact_copies(docs: DataFrame, seen: DataFrame, state: DataFrame, folder: str) -> DataFrame:
    """For each document: doc_id, keep_id, group_size, kept and text_sha256.

    ``seen`` has the digests of ``docs``, ``state`` what the stream remembers of them. Texts are
    equal when they are the same without white space. Of equal texts the one with the most
    characters stays, then the smallest id. A missing text is empty; rows repeated verbatim count
    as often as they occur and share one verdict; documents without an id stay only among themselves.
    """
    labelled = seen.join(state, "digest")
    hits = labelled.filter("group_size > 1").select("doc_id", "text_key", "digest", F.col("best.order").alias("best_order"), F.col("best.text_key").alias("best_key")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), text_key().alias("_key"), "text").join(
        hits, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    ).select("doc_id", "text_key", "digest", normalised().alias("bytes"), ((-F.col("doc_id")).eqNullSafe(F.col("best_order")) & (F.col("text_key") == F.col("best_key"))).alias("stays"))
    stays = texts.filter("stays").groupBy("digest").agg(F.first("bytes").alias("kept_bytes"))
    compared = texts.join(stays, "digest").select("doc_id", "text_key", "digest", (F.col("bytes") == F.col("kept_bytes")).alias("same"))
    differing = kept(compared.filter("not same").select("doc_id", "text_key", "digest").distinct(), folder, "differing")

    columns = ["doc_id", (-F.col("best.order")).alias("keep_id"), "group_size", (F.col("best.order").eqNullSafe(-F.col("doc_id")) & (F.col("best.text_key") == F.col("text_key"))).alias("kept"), "text_sha256"]
    if differing.isEmpty():
        return labelled.select(*columns)
    # One digest, several texts: group what shares such a digest by its bytes.
    doubtful = differing.select("digest").distinct()
    again = seen.join(doubtful, "digest", "left_semi").join(
        docs.select(F.col("doc_id").cast("long").alias("_id"), text_key().alias("_key"), normalised().alias("bytes")).distinct(), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    )
    groups = again.groupBy("bytes").agg(_best().alias("best"), F.count(F.lit(1)).alias("group_size"))
    return labelled.join(doubtful, "digest", "left_anti").select(*columns).unionByName(again.join(groups, "bytes").select(*columns))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    folder = run_folder(spark, "exact-copies")
    docs = table(spark, root, "documents").select("doc_id", "text")
    path = f"{root.rstrip('/')}/documents.parquet"
    found = f"{folder}/digests"
    arriving = digests(stream_parquet(spark, path, spark.read.parquet(path).schema))
    arriving.writeStream.format("parquet").option("checkpointLocation", f"{folder}/reader").trigger(availableNow=True).start(found).awaitTermination()
    seen = spark.read.schema(arriving.schema).parquet(found)
    state = remember(spark.readStream.schema(arriving.schema).parquet(found), f"{folder}/state")
    return exact_copies(docs, seen, state, folder)
