"""Order-dependent computations that stay distributed.

``running_sum`` is a two-level prefix sum: totals per (key, time bucket) give
each bucket its offset, and the in-bucket running sum is a window over one
(key, bucket). A hot key is thereby split by time instead of landing in one task.

``ordered_fold`` streams each key's rows, sorted by Spark's spillable sort,
through a Python state machine in Arrow batches. Memory per task is one batch
plus the state of the current key, whatever the size of the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window


def running_sum(df: DataFrame, keys: list[str], order: list[Column], value: Column, bucket: Column, out: str = "running") -> DataFrame:
    """Inclusive running sum of ``value`` per ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (for example the
    hour of the event time when ``order`` starts with the event time).
    """
    b = df.withColumn("_bk", bucket).withColumn("_val", value)
    totals = b.groupBy(*keys, "_bk").agg(F.sum("_val").alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0))).drop("_bt")
    inner = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("_off") + F.sum("_val").over(inner)
    kind = b.schema["_val"].dataType
    if isinstance(kind, DecimalType):
        # Keep the type of a plain running SUM: adding two decimal(38, s) values
        # would otherwise round the result to s - 1 digits.
        exact = DecimalType(min(38, kind.precision + 10), kind.scale)
        wide = DecimalType(min(37, exact.precision), kind.scale)
        total = (F.col("_off").cast(wide) + F.sum("_val").over(inner).cast(wide)).cast(exact)
    return b.join(offsets, [*keys, "_bk"]).withColumn(out, total).drop("_bk", "_val", "_off")


FoldFn = Callable[[object, pd.DataFrame, dict], pd.DataFrame]


def ordered_fold(df: DataFrame, keys: list[str], order: list[str], step: Callable, schema: str, num_partitions: int | None = None) -> DataFrame:
    """Apply ``step(key, batch, state) -> DataFrame`` to each key's rows in order.

    Rows are hash-partitioned by ``keys`` and sorted within partitions by
    ``keys + order``; batches arrive in that order and ``state`` (a dict) is
    reset whenever the key changes, so one key's rows are never held at once.
    """
    parts = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state: dict = {}
        for batch in batches:
            if batch.empty:
                continue
            k = batch[keys].apply(tuple, axis=1) if len(keys) > 1 else batch[keys[0]]
            change = (k != k.shift()).to_numpy()
            starts = [i for i in range(len(batch)) if change[i]] + [len(batch)]
            for a, b in zip(starts[:-1], starts[1:]):
                key = k.iloc[a]
                if key != current:
                    current, state = key, {}
                out = step(key, batch.iloc[a:b], state)
                if out is not None and len(out):
                    yield out

    return ordered.mapInPandas(run, schema)


#: Rows of one key from which on its windows are found in several tasks.
SPLIT_ABOVE = 1_000_000
#: Windows that a piece of a split key is long.
WINDOWS_PER_PIECE = 8


def greedy_windows(df: DataFrame, keys: list[str], t: str, lengths: dict[str, int], split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Add one column per ``{out: length}``: the start of each row's window,
    where per key, in order of the integer column ``t``, a row at or after the
    current window's end opens a new window of ``length`` at its own ``t``.

    Only openings are computed in order, one row per window. The window holding a
    row is the latest opening at or before it, which lies in the row's bucket
    of the longest length ``L`` or the one before, so rows find their windows
    by one equi-join on ``(keys, bucket)`` that never multiplies rows and
    spreads a hot key over its buckets. Per bucket each length keeps at most
    about ``2 * L / length + 2`` openings. Keys with more than ``split_above`` rows are worked on in
    pieces of time. Rows with a null key or ``t`` get null windows.
    """
    names = list(lengths)
    span = max(lengths.values())
    times = df.select(*keys, F.col(t).alias("_t")).dropna()
    hot = times.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > split_above).select(*keys)
    opens = _openings_in_order(times.join(hot, keys, "left_anti"), keys, list(lengths.values())).unionByName(
        _openings_in_pieces(times.join(hot, keys, "left_semi").distinct(), keys, list(lengths.values()))
    )

    # Each opening is listed in its own bucket and in the next one.
    placed = opens.select(*keys, "_i", "_open", F.explode(F.array(_bucket(F.col("_open"), span), _bucket(F.col("_open"), span) + 1)).alias("_b"))
    slots = placed.groupBy(*keys, "_b").agg(
        *[F.collect_list(F.when(F.col("_i") == i, F.col("_open"))).alias(f"_o{i}") for i in range(len(names))]
    )
    joined = df.withColumn("_b", _bucket(F.col(t), span)).join(slots, [*keys, "_b"], "left")
    return joined.withColumns(
        {name: F.array_max(F.filter(F.col(f"_o{i}"), lambda o: o <= F.col(t))) for i, name in enumerate(names)}
    ).drop("_b", *[f"_o{i}" for i in range(len(names))])


def _bucket(c: Column, length: int) -> Column:
    """The number of the stretch of ``length`` that an integer lies in."""
    return ((c - F.pmod(c, F.lit(length))) / F.lit(length)).cast("long")


def _opening_schema(times: DataFrame, keys: list[str]) -> StructType:
    return StructType([*(times.schema[k] for k in keys), StructField("_i", IntegerType()), StructField("_open", LongType())])


def _openings_in_order(times: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """The openings of every key, by one walk over its times. All keys of a batch jump from window to window together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, ends = None, {}
        for batch in batches:
            if batch.empty:
                continue
            t = batch["_t"].to_numpy(dtype=np.int64)
            change = np.r_[True, (batch[keys].iloc[1:].to_numpy() != batch[keys].iloc[:-1].to_numpy()).any(axis=1)]
            if tuple(batch[keys].iloc[0]) != last:
                ends = {}
            for i, length in enumerate(lengths):
                rows = window_openings(np.flatnonzero(change), t, length, ends.get(i))
                if len(rows) and rows[-1] >= np.flatnonzero(change)[-1]:
                    ends[i] = int(t[rows[-1]]) + length
                yield batch[keys].iloc[rows].assign(_i=np.int32(i), _open=t[rows])
            last = tuple(batch[keys].iloc[-1])

    return times.repartition(*keys).sortWithinPartitions(*keys, "_t").mapInPandas(run, _opening_schema(times, keys))


def _openings_in_pieces(times: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """The same openings with each key cut into pieces of time that are worked on side by side.

    What a piece does depends on the end of the window that reaches into it. So each piece is first reduced to a
    map from any such end to the end of the last window that it opens. Walking a key's maps in order, one
    lookup each, gives the end that really enters every piece; then all pieces open their windows at once.
    """
    pieces = F.array(*(F.struct(F.lit(i).alias("_i"), _bucket(F.col("_t"), WINDOWS_PER_PIECE * n).alias("_piece")) for i, n in enumerate(lengths)))
    cut = times.select(*keys, "_t", F.explode(pieces).alias("p")).select(*keys, "p._i", "p._piece", "_t")
    named = [*keys, "_i", "_piece"]
    fields = [cut.schema[k] for k in named]

    def summarise(key: tuple, piece: pd.DataFrame) -> pd.DataFrame:
        ends, after = passing_ends(np.sort(piece["_t"].to_numpy(dtype=np.int64)), lengths[int(key[-2])])
        return pd.DataFrame([[*key, ends, after]], columns=[*named, "ends", "after"])

    def walk(key: tuple, batch: pd.DataFrame, state: dict) -> pd.DataFrame:
        entering = []
        for ends, after in zip(batch["ends"], batch["after"]):
            entering.append(state.get("end"))
            at = 0 if state.get("end") is None else int(np.searchsorted(ends, state["end"]))
            if at < len(after):
                state["end"] = int(after[at])
        return batch[named].assign(entering=pd.array(entering, dtype="Int64"))

    def begin(key: tuple, piece: pd.DataFrame) -> pd.DataFrame:
        t, entering = np.sort(piece["_t"].to_numpy(dtype=np.int64)), piece["entering"].iloc[0]
        rows = window_openings(np.zeros(1, np.int64), t, lengths[int(key[-2])], None if pd.isna(entering) else int(entering))
        return pd.DataFrame({**{k: [v] * len(rows) for k, v in zip([*keys, "_i"], key)}, "_open": t[rows]})

    maps = cut.groupBy(*named).applyInPandas(summarise, StructType([*fields, StructField("ends", ArrayType(LongType())), StructField("after", ArrayType(LongType()))]))
    entered = ordered_fold(maps, [*keys, "_i"], ["_piece"], walk, StructType([*fields, StructField("entering", LongType())]))
    return cut.join(entered, named).groupBy(*named).applyInPandas(begin, _opening_schema(times, keys))


def window_openings(firsts: np.ndarray, t: np.ndarray, length: int, entering: int | None = None) -> np.ndarray:
    """Rows that open a window. Groups begin at the rows ``firsts`` and are sorted by ``t``; a window that ends at ``entering`` reaches into the first one."""
    ends = np.append(firsts[1:], len(t))
    owner = np.repeat(np.arange(len(firsts)), ends - firsts)
    at = firsts.copy()
    if entering is not None:
        at[0] = np.searchsorted(t[: ends[0]], entering)
    # Groups lie one after the other on one axis, further apart than any window is long.
    place = (t - t.min()) + owner * (int(t.max() - t.min()) + length + 1)
    following = np.searchsorted(place, place + length)
    found = []
    while len(at):
        inside = at < ends
        at, ends = at[inside], ends[inside]
        found.append(at)
        at = following[at]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def passing_ends(t: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a window that ends at e reaches into the sorted times ``t``: the last window opened here ends at after[first i with ends[i] >= e].

    An e beyond all ``ends`` opens nothing. Ends with the same outcome share one entry.
    """
    following = np.searchsorted(t, t + length)
    # No window reaches further into a piece than its own length.
    last = np.arange(min(len(t), int(np.searchsorted(t, t[0] - t[0] % (WINDOWS_PER_PIECE * length) + length)) + 1))
    after = following[last]
    while (open_ := after < len(t)).any():
        last[open_] = after[open_]
        after[open_] = following[after[open_]]
    outcome = t[last] + length
    distinct = np.r_[outcome[1:] != outcome[:-1], True]
    return t[: len(last)][distinct], outcome[distinct]
