"""Questions about stored paths, asked through Spark's own file systems so that any store works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _located(spark, path)
    return store.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, where = _located(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``: it has an entry that readers don't skip."""
    store, where = _located(spark, path)
    return store.exists(where) and any(not s.getPath().getName().startswith(("_", ".")) for s in store.listStatus(where))


def make_folder(spark: SparkSession, path: str) -> None:
    store, where = _located(spark, path)
    store.mkdirs(where)


def stream_parquet(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path``, a folder of parts or one file, as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A single file: a one-character glob keeps the parent folder as the base path.
    return reader.option("basePath", path.rpartition("/")[0]).parquet(path[:-1] + "[" + path[-1] + "]")


def overwrite_partitions(df: DataFrame, path: str, cols: list[str], gather: str | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite); a replayed batch rewrites its own.

    Each task writes a file to every partition it has rows of. Where these are many, name their column
    as ``gather``: rows are then brought together by it first, and Spark splits what is too large for one task.
    """
    spark = df.sparkSession
    # Streams turn adaptive execution off for their state; what is written here comes after that.
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.adaptive.enabled": "true"}
    prev = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        (df.hint("rebalance", gather) if gather else df).write.mode("overwrite").partitionBy(*cols).parquet(path)
    finally:
        for name, value in prev.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Make ``df`` the content of the partitions ``values`` of the table at ``path``; one that ``df`` has no rows for becomes empty."""
    spark = df.sparkSession
    former = [value for value in values if exists(spark, f"{path}/{column}={value}")]
    overwrite_partitions(df, path, [column])
    filled = {r[0] for r in df.select(column).distinct().collect()} if former else set()
    for value in former:
        if value not in filled:
            spark.createDataFrame([], df.drop(column).schema).write.mode("overwrite").parquet(f"{path}/{column}={value}")
