"""Similar documents, joined on partition signatures of their shingle sets.

A document is the set of its five-word shingles. The domain of shingles is cut into partitions, as
many as a set's size band has; each signature is what a set holds in one partition. Two sets that differ
little agree in many partitions and so share signatures; unrelated ones share none. Several
independent cuts give small sets enough signatures.

Sets that share enough signatures with one another form families, found without
listing pairs: everyone only meets the first member of each signature. Inside a family all links
are decided exactly, on bit sets, by a search that skips whoever is already connected. Equal sets are
one member, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.tables import kept, run_folder, slices, table, text_key, tidy

WORDS = 5
#: Linked sets share at least this part of their union, in hundredths.
SIMILARITY = 75
#: Signatures of each set and size band, and the shingles that one of them holds on average.
SIGNATURES, PER_PARTITION = 56, 4
#: Signatures that two sets share before one family holds both. Linked sets share about 18, and fewer than
#: three with odds below one in a million.
SHARED = 3
#: Shingles of one chunk of a family; larger families are compared chunk by chunk.
CHUNK_SHINGLES = 500_000
#: Words of bit sets that are compared with one set at a time.
COMPARED_WORDS = 1_000_000

_MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted 64-bit shingles of each text; a text of fewer words is one shingle, one without words has none."""
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    flat = np.empty(sum(map(len, words)), dtype=object)
    at = 0
    for w in words:
        flat[at : at + len(w)] = w
        at += len(w)
    codes = _mixed(pd.util.hash_array(flat, categorize=False)) if len(flat) else np.zeros(0, np.uint64)
    out, at = [], 0
    for w in words:
        own = codes[at : at + len(w)]
        at += len(w)
        span = min(WORDS, len(own))
        total = np.zeros(max(0, len(own) - span + 1) if span else 0, np.uint64)
        for k in range(span):
            total = _mixed(total * np.uint64(3) + own[k : k + len(total)] + np.uint64(span))
        out.append(np.unique(total))
    return out


def _band_signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    """One set's signatures for the sizes from ``2 ** band`` up."""
    partitions = max(2, (1 << band) * 3 // 2 // PER_PARTITION)
    cuts = min(len(_MULTIPLIERS), -(-SIGNATURES // partitions))
    out = []
    for cut in range(cuts):
        spread = _mixed(shingles * _MULTIPLIERS[cut] + np.uint64(band))
        part = (spread >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
        if partitions > SIGNATURES:
            near = part < SIGNATURES
            part, spread = part[near], spread[near]
        if len(part):
            held = np.zeros(min(partitions, SIGNATURES), np.uint64)
            np.add.at(held, part.astype(np.int64), _mixed(spread))
            filled = np.unique(part).astype(np.int64)
            out.append(_mixed(held[filled] + np.uint64(cut << 20 | band << 8) + filled.astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of one set: for its own size band and, near the upper end, for the next one too."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    low, high = len(shingles).bit_length() - 1, (len(shingles) * 100 // SIMILARITY).bit_length() - 1
    return np.concatenate([_band_signatures(shingles, band) for band in range(low, high + 1)])


def _members(docs: DataFrame) -> DataFrame:
    """doc_id, key, n, node (a fingerprint of the set) and its signatures."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words in Python take many times the room of their text, so few are held at once.
        for batch in (part for whole in batches for part in slices(whole)):
            sets = shingle_sets(batch.column("text").to_pylist())
            node = np.array([_fingerprint(s) for s in sets], np.uint64).view(np.int64)
            signed = [signatures(s).view(np.int64) for s in sets]
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in signed]))).astype(np.int32)
            arrays = [batch.column("doc_id"), batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(node), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*signed, np.zeros(0, np.int64)])))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "key", "n", "node", "signatures"])

    return docs.select("doc_id", "key", "text").mapInArrow(run, "doc_id long, key long, n long, node long, signatures array<long>")


def _fingerprint(shingles: np.ndarray) -> int:
    return int(_mixed(np.array([_mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))[0])


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """node and root, the smallest node that its links (a, b) reach. Every round at least halves long chains."""
    links = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), folder, f"{name}-0")
    step = 0
    while True:
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # All larger neighbours of a node are tied to the smallest one around it, then all smaller ones.
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").unionByName(lowest.select("a", F.col("m").alias("b")))
        after = kept(small.distinct(), folder, f"{name}-{step}")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _linked(sets: list[np.ndarray], label: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets that connect everything that is connected. ``label`` tells what is connected already."""
    size = np.array([len(s) for s in sets])
    every, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    owner = np.repeat(np.arange(len(sets)), size)
    keep = count[where] > 1
    words = (int((count > 1).sum()) + 63) // 64
    bits = np.zeros((len(sets), words), np.uint64)
    spot = shared[where[keep]]
    np.bitwise_or.at(bits, (owner[keep], spot >> 6), np.uint64(1) << (spot & 63).astype(np.uint64))
    links, label, step = [], label.copy(), max(1, COMPARED_WORDS // max(1, words))
    for i in range(len(sets)):
        other = np.flatnonzero((label[i + 1 :] != label[i]) & (100 * np.minimum(size[i + 1 :], size[i]) >= SIMILARITY * np.maximum(size[i + 1 :], size[i]))) + i + 1
        for at in range(0, len(other), step):
            some = other[at : at + step]
            common = np.bitwise_count(bits[some] & bits[i]).sum(axis=1, dtype=np.int64)
            for j in some[100 * common >= SIMILARITY * (size[some] + size[i] - common)]:
                if label[j] != label[i]:
                    links.append((i, int(j)))
                    label[label == label[j]] = label[i]
    return links


def family_links(sets: DataFrame, folder: str) -> DataFrame:
    """a, b: enough links to connect what is connected, from rows of family, node, n and text."""
    # A family of more shingles than a chunk is dealt to several; each pair of chunks is one piece of work.
    chunks = sets.groupBy("family").agg(F.ceil(F.sum("n") / CHUNK_SHINGLES).alias("chunks"))
    dealt = sets.join(chunks, "family").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda k: F.struct(F.least("chunk", k).alias("low"), F.greatest("chunk", k).alias("high")))
    spread = dealt.select("family", "node", "text", F.explode(pairs).alias("pair"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        nodes, found = frame["node"].to_numpy(), shingle_sets(frame["text"].tolist())
        links = _linked(found, np.arange(len(found)))
        return pd.DataFrame({"a": [int(nodes[i]) for i, _ in links], "b": [int(nodes[j]) for _, j in links]}, dtype="int64")

    return spread.groupBy("family", "pair").applyInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, key (of the text), n_shingles and component_id, the smallest document id that links reach.

    Documents without words are linked with nothing. One without an id is kept but can't name a
    component; rows repeated verbatim are one document and get one row each.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    members = kept(_members(keyed), folder, "members")
    nodes = members.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "key")).alias("one"), F.first("n").alias("n"))
    distinct = members.filter("n > 0").select("node", "signatures").dropDuplicates(["node"])
    signed = kept(distinct.select("node", F.explode("signatures").alias("signature")), folder, "signatures")
    first = signed.groupBy("signature").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    # Small sets have few filled partitions, so for them fewer shared signatures are enough.
    near = signed.join(first, "signature").filter("node <> first").groupBy("node", "first").agg(F.count(F.lit(1)).alias("shared")).filter(F.col("shared") >= SHARED)
    families = components(near.select(F.col("node").alias("a"), F.col("first").alias("b")), folder, "families")
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    chosen = nodes.join(families, "node").select("node", F.col("root").alias("family"), "n", F.col("one.doc_id").alias("_id"), F.col("one.key").alias("_key"))
    texts = keyed.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))).select("family", "node", "n", "text").dropDuplicates(["node"])
    links = components(family_links(texts, folder), folder, "links")
    rooted = nodes.join(links, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    return members.select("doc_id", "key", "node", F.col("n").alias("n_shingles")).join(named, "node", "left").select(
        "doc_id", "key", "n_shingles", F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of similar documents that it belongs to."""
    return similar_documents(table(spark, root, "documents"), run_folder(spark, "similar-texts")).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; rows without an id or words stay."""
    found = similar_documents(docs, folder).filter("component_id <> doc_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("_id"), "left_anti")
