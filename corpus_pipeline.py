"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's result
as Parquet in a new folder under ``spark.checkpoint.dir`` and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import mixing, packing, repeated_lines, similar_texts, toxicity
from meterbook.llm.encoding import tokenizer_file
from meterbook.llm.tables import kept, run_folder, table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that the learned lexicon marks as toxic."""
    lexicon = toxicity.fit(docs, table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, lexicon).filter(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without later copies of repeated runs of lines. A document that consists of nothing else goes."""
    cleaned = repeated_lines.without_repeated_lines(docs, run_folder(spark, "repeated-lines"))
    remaining = cleaned.filter((F.col("lines_deleted") == 0) | (F.trim("text") != ""))
    return remaining.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similar_texts.one_of_each(docs, run_folder(spark, "similar-texts"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources in their target proportions."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of even length, each a sample of the mixture."""
    return packing.pack(docs, run_folder(spark, "packing"), tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from ``<root>/documents.parquet`` to the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = kept(stage(spark, docs, root), folder, f"stage-{number}")
    return docs
