"""Mixing sources to target weights, exactly and without replacement.

Every source's words, its documents in a fixed shuffled order, are cut into blocks of even
length. A source's target is so many blocks: some whole passes over all of them, and a draw of
different blocks for the rest, the last one in part, so that the words taken meet the target.
The blocks are dealt to output shards by a splitting tree: at each node the number of blocks
that go left is drawn for each source from the multivariate hypergeometric distribution, so
every shard holds a random share of each source and the counts add up exactly. Shards then
take their blocks from the source's shuffled list, one range each, and order their pieces on their own.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.tables import table

SEED = 20
#: No document is taken more often.
MOST_REPEATS = 3
#: Blocks a source is cut into at most, and the words a block has at least.
MOST_BLOCKS, BLOCK_WORDS = 1024, 2048
#: The tree has this many levels: 8 output shards.
LEVELS = 3
#: Parts of one source's shuffled order that are summed on their own.
SUM_PART_BITS = 10

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame) -> DataFrame:
    """queue, source_size -> adds ``target``: weights 1, 2, 3 in turn, none above ``MOST_REPEATS`` times its source.

    Sharing the excess again and again by weight ends where every source has the smaller of its
    limit and one common multiple of its weight. The sources that reach their limit are those with
    the smallest limit for their weight, so the multiple follows from running sums in that order.
    """
    by_name = Window.orderBy(F.col("queue").isNull(), "queue")
    weighed = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("most", F.col("source_size") * MOST_REPEATS)
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("queue").isNull(), "queue")
    before, everything = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    shared = (
        weighed.withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("_share", F.col("_left") / F.col("_weights"))
        # The first source that its share doesn't fill sets the multiple for all from there on.
        .withColumn("_common", F.min(F.when(F.col("_share") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), F.col("_share").alias("share")))).over(everything)["share"])
    )
    return shared.select("queue", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("_common") * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def hypergeometric(good: Column, total: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` from ``total`` items are among the ``good`` ones; ``chance`` is uniform in [0, 1).

    Walks the distribution outward from its mode, where its terms are largest, so nothing underflows.
    """

    def sides(p: Column) -> Column:
        low, high = F.greatest(F.lit(0.0), p["draws"] - (p["total"] - p["good"])), F.least(p["good"], p["draws"])
        mode = F.greatest(low, F.least(high, F.floor((p["draws"] + 1) * (p["good"] + 1) / (p["total"] + 2)).cast("double")))
        return F.struct(low.alias("low"), high.alias("high"), mode.alias("mode"))

    def walk(ks: Column, term_of, start: Column, goal: Column) -> Column:
        def step(s: Column, k: Column) -> Column:
            return _let(
                F.struct(term_of(s["term"], k).alias("term"), s["mass"].alias("mass"), s["pick"].alias("pick")),
                lambda t: F.struct(t["term"].alias("term"), (t["mass"] + t["term"]).alias("mass"), F.when((t["pick"] < 0) & (t["mass"] + t["term"] > goal), k.cast("double")).otherwise(t["pick"]).alias("pick")),
            )

        return F.aggregate(ks, start, step)

    def begin(mass: Column, pick: Column) -> Column:
        return F.struct(F.lit(1.0).alias("term"), mass.alias("mass"), pick.alias("pick"))

    def pick(p: Column, m: Column) -> Column:
        none = F.array().cast("array<int>")
        up = F.when(m["high"] > m["mode"], F.sequence((m["mode"] + 1).cast("int"), m["high"].cast("int"))).otherwise(none)
        down = F.when(m["mode"] > m["low"], F.sequence((m["mode"] - 1).cast("int"), m["low"].cast("int"))).otherwise(none)

        def up_term(term: Column, k: Column) -> Column:
            return term * (p["good"] - k + 1) * (p["draws"] - k + 1) / (k * (p["total"] - p["good"] - p["draws"] + k))

        def down_term(term: Column, k: Column) -> Column:
            return term * (k + 1) * (p["total"] - p["good"] - p["draws"] + k + 1) / ((p["good"] - k) * (p["draws"] - k))

        endless, unset = F.lit(float("inf")), F.lit(-1.0)
        mass = walk(up, up_term, begin(F.lit(1.0), unset), endless)["mass"] + walk(down, down_term, begin(F.lit(0.0), unset), endless)["mass"]

        def found(goal: Column) -> Column:
            first = begin(F.lit(1.0), F.when(goal < 1, m["mode"]).otherwise(unset))
            return _let(walk(up, up_term, first, goal), lambda above: walk(down, down_term, begin(above["mass"], above["pick"]), goal)["pick"])

        return _let(_let(mass * p["chance"], found), lambda k: F.when(k < 0, m["mode"]).otherwise(k).cast("long"))

    given = F.struct(good.cast("double").alias("good"), total.cast("double").alias("total"), draws.cast("double").alias("draws"), chance.alias("chance"))
    return _let(given, lambda p: _let(sides(p), lambda m: pick(p, m)))


def _uniform(*parts: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def split_quotas(quotas: DataFrame, levels: int = LEVELS) -> DataFrame:
    """queue, quota -> queue, shard, blocks: each source's blocks dealt to ``2 ** levels`` shards of even size.

    A node of the tree is one row with the quotas of all sources.
    """
    item = F.struct(F.col("queue").isNull().alias("none"), F.col("queue").alias("queue"), F.col("quota").cast("long").alias("quota"))
    nodes = quotas.agg(F.sort_array(F.collect_list(item)).alias("items")).withColumn("shard", F.lit(0))
    empty = "array<struct<none:boolean,queue:string,quota:bigint>>"
    for level in range(levels):
        total = F.aggregate("items", F.lit(0).cast("long"), lambda s, x: s + x["quota"])
        nodes = nodes.withColumn("_all", total).withColumn("_half", F.floor((F.col("_all") + F.pmod(F.xxhash64(F.lit(SEED), F.lit(level), "shard"), F.lit(2))) / 2))

        def draw(s: Column, x: Column) -> Column:
            some = hypergeometric(x["quota"], s["total"], s["draws"], _uniform(F.lit(level), F.col("shard"), x["queue"], x["none"]))
            return _let(some, lambda n: F.struct((s["total"] - x["quota"]).alias("total"), (s["draws"] - n).alias("draws"), F.concat(s["left"], F.array(F.struct(x["none"], x["queue"], n.alias("quota")))).alias("left")))

        start = F.struct(F.col("_all").alias("total"), F.col("_half").cast("long").alias("draws"), F.array().cast(empty).alias("left"))
        nodes = nodes.withColumn("_left", F.aggregate("items", start, draw)["left"].cast(empty))
        right = F.zip_with("items", "_left", lambda a, b: F.struct(a["none"].alias("none"), a["queue"].alias("queue"), (a["quota"] - b["quota"]).alias("quota")))
        nodes = nodes.select(F.posexplode(F.array(F.col("_left"), right.cast(empty))).alias("side", "items"), "shard").select("items", (F.col("shard") * 2 + F.col("side")).alias("shard"))
    return nodes.select("shard", F.explode("items").alias("x")).select("x.queue", "shard", F.col("x.quota").alias("blocks"))


def draw_blocks(goals: DataFrame) -> DataFrame:
    """queue, source_size, target -> adds passes, block_words and ``drawn``, one entry for each block of the source.

    An entry has the words that the draw takes from the start of the block, those taken from all blocks
    before it, and the shard that gets them.
    """
    blocks = F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.floor(F.col("source_size") / BLOCK_WORDS))).cast("int")
    planned = (
        goals.filter("source_size > 0")
        .withColumn("passes", F.floor(F.col("target") / F.col("source_size")))
        .withColumn("rest", F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size"))
        .withColumn("block_words", F.ceil(F.col("source_size") / blocks))
    )
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("source_size") / F.col("block_words")) - 1)).alias("block")
    listed = planned.select("queue", "source_size", "rest", "block_words", block).withColumn(
        "words", F.least(F.col("block_words"), F.col("source_size") - F.col("block") * F.col("block_words"))
    )
    shuffled = Window.partitionBy("queue").orderBy(F.xxhash64(F.lit(SEED), "queue", "block"), "block")
    ahead = F.coalesce(F.sum("words").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = listed.withColumn("take", F.greatest(F.lit(0).cast("long"), F.least(F.col("words"), F.col("rest") - ahead))).withColumn("rank", F.row_number().over(shuffled))

    quotas = taken.groupBy("queue").agg(F.sum(F.when(F.col("take") > 0, 1).otherwise(0)).alias("quota"))
    sharded = split_quotas(quotas).withColumn("upto", F.sum("blocks").over(Window.partitionBy("queue").orderBy("shard")))
    ends = sharded.groupBy("queue").agg(F.sort_array(F.collect_list("upto")).alias("ends"))
    shard = F.size(F.filter("ends", lambda e: e < F.col("rank")))
    in_order = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entry = F.struct("block", "take", F.coalesce(F.sum("take").over(in_order), F.lit(0)).alias("before"), shard.alias("shard"))
    drawn = taken.join(ends, taken["queue"].eqNullSafe(ends["queue"])).drop(ends["queue"]).withColumn("entry", entry)
    gathered = drawn.groupBy("queue").agg(F.sort_array(F.collect_list("entry")).alias("drawn"))
    plan = planned.select("queue", "source_size", "target", "passes", "block_words")
    return goals.select("queue", "source_size", "target").join(
        plan.join(gathered, plan["queue"].eqNullSafe(gathered["queue"])).select(plan["queue"].alias("_queue"), "passes", "block_words", "drawn"),
        goals["queue"].eqNullSafe(F.col("_queue")), "left"
    ).drop("_queue")


def mix(docs: DataFrame) -> DataFrame:
    """Adds to each document: size (words), source_size, target, taken, and what to take of it.

    ``passes`` counts how often the whole document is taken, ``first`` is its place in its
    source's shuffled word order, and ``drawn`` with ``block_words`` tells which further words
    are drawn. A missing text has no words; documents without a source are a source of their own,
    named last; rows repeated verbatim are documents of their own. Equal input gives equal output.
    """
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("_row"), F.col("source").cast("string").alias("queue"), F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(SEED), "doc_id", "text").alias("_mix"))
    rows = rows.withColumn("_part", F.shiftright(F.col("_mix"), 64 - SUM_PART_BITS))
    # None of these is ever null, so the texts that the window has sent are in place for the join.
    same = ["_none", "_name", "_part"]

    def identified(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"_none": F.col("queue").isNull(), "_name": F.coalesce("queue", F.lit(""))})

    # A source's order is cut into parts, so that a hot source is summed by many tasks.
    parts = rows.groupBy("queue", "_part").agg(F.sum("size").alias("_words"))
    ahead = Window.partitionBy("queue").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_words").over(ahead), F.lit(0)))
    plan = draw_blocks(targets(parts.groupBy("queue").agg(F.sum("_words").alias("source_size"))))
    inside = Window.partitionBy(*same).orderBy("_mix", "_row.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = identified(rows).withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(identified(starts).select(*same, "_start"), same)
    placed = placed.join(plan.withColumnRenamed("queue", "_plan"), placed["queue"].eqNullSafe(F.col("_plan")))
    first = F.col("_start") + F.col("_inside")

    def drawn_before(spot: Column) -> Column:
        at = F.get("drawn", F.floor(spot / F.col("block_words")).cast("int"))
        last = F.element_at("drawn", -1)
        return F.coalesce(at["before"] + F.least(at["take"], spot % F.col("block_words")), last["before"] + last["take"])

    extra = drawn_before(first + F.col("size")) - drawn_before(first)
    taken = F.when(F.col("size") == 0, 0).otherwise(F.col("size") * F.col("passes") + extra).cast("long")
    return placed.select("_row", "size", "source_size", "target", taken.alias("taken"), "passes", first.alias("first"), "block_words", "drawn")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: the columns of ``docs``, with a row for each whole pass and each drawn part of a document.

    A part keeps the white space between its words. Rows come shuffled by shard.
    """
    names = docs.columns
    found = mix(docs).filter("taken > 0")
    a, b = F.col("first"), F.col("first") + F.col("size")
    spans = F.transform(
        F.slice("drawn", (F.floor(a / F.col("block_words")) + 1).cast("int"), (F.floor((b - 1) / F.col("block_words")) - F.floor(a / F.col("block_words")) + 1).cast("int")),
        lambda x: F.struct((F.greatest(a, x["block"] * F.col("block_words")) - a).alias("from"), (F.least(b, x["block"] * F.col("block_words") + x["take"]) - a).alias("to"), x["shard"].alias("shard")),
    )
    whole = F.transform(F.when(F.col("passes") > 0, F.sequence(F.lit(1), F.col("passes").cast("int"))).otherwise(F.array().cast("array<int>")), lambda k: F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to"), F.pmod(F.xxhash64(k, a), F.lit(1 << LEVELS)).cast("int").alias("shard")))
    pieces = found.select("_row", "size", "first", F.explode(F.concat(whole, F.filter(spans, lambda s: s["to"] > s["from"]))).alias("p"))
    words = F.regexp_extract_all(F.col("_row.text"), F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"))
    text = F.when((F.col("p.from") == 0) & (F.col("p.to") == F.col("size")), F.col("_row.text")).otherwise(F.array_join(F.slice(words, (F.col("p.from") + 1).cast("int"), (F.col("p.to") - F.col("p.from")).cast("int")), ""))
    out = pieces.withColumn("_text", text)
    columns = {name: F.col(f"_row.`{name}`") for name in names} | {"text": F.col("_text")}
    if "n_chars" in names:
        columns["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return out.repartition("p.shard", F.pmod(F.xxhash64("first", "p.from"), F.lit(64))).sortWithinPartitions("p.shard", F.xxhash64(F.lit(SEED), "first", "p.from")).select(*[c.alias(n) for n, c in columns.items()])


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes of each document, against its source's target."""
    return mix(table(spark, root, "documents").select("doc_id", "source", "text")).select("_row.doc_id", "size", "source_size", "target", "taken")
