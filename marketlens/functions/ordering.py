"""Global order without a single-partition window.

A window with an ORDER BY but no PARTITION BY makes Spark move every row into
one task. Ranks, tiles, running totals and quantiles over all customers are
computed here instead in three distributed steps:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced boundaries) and sort each partition locally;
2. count (and sum) the rows of each partition, a table with one row per
   partition, and turn it into offsets with a running sum over those few rows;
3. broadcast the offsets (their size is the partition count, a parameter)
   and add each row's index inside its partition.

A sort key that ends in a unique column gives every row a single position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHIFT = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    running: dict[str, str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based global ``position`` in ``order`` and optional running sums.

    ``running`` maps an output column to a numeric input column; the output is
    the sum of the input over all rows up to and including the current one.
    """
    running = running or {}
    nb = _partitions(df, buckets)
    # The range boundaries come from a sample of the input. Both the partition
    # counts and the rows must see the same boundaries, so the partitioned rows
    # are written once to the reliable checkpoint folder and read back by both;
    # a recomputation after a lost executor also reads them from there.
    ranged = (
        df.repartitionByRange(nb, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _SHIFT))
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_s_{out}") for out, src in running.items()]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.sum(f"_s_{out}").over(before).alias(f"_o_{out}") for out in running],
    )
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(position, (F.col("_offset") + F.col("_local") + 1).cast("long"))
    if running:
        inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        for name, src in running.items():
            local_sum = F.sum(src).over(inside)
            out = out.withColumn(name, F.coalesce(F.col(f"_o_{name}"), F.lit(0)) + local_sum)
    drop = ["_part", "_local", "_offset", *[f"_o_{n}" for n in running]]
    return out.drop(*drop)


def ntile_of(position: str | Column, total: str | Column, tiles: int) -> Column:
    """The SQL ``ntile(tiles)`` of a 1-based position among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more than the others.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1).otherwise(r + F.floor((p - 1 - big) / q) + 1).cast("int")


def with_ntiles(
    df: DataFrame,
    key: str,
    measures: dict[str, tuple[str, bool]],
    tiles: int,
    buckets: int | None = None,
) -> DataFrame:
    """Several ``ntile(tiles)`` scores of one table with a single distributed sort.

    ``measures`` maps an output column to (measure column, descending). Each
    score orders the rows by its measure (nulls first when ascending) and then
    by the unique ``key``. The measures are stacked under a score index and
    ordered together, so one range partitioning serves every score; a row's
    position within its score is its global position minus the rows of the
    scores before it.
    """
    names = list(measures)
    common = "decimal(38,6)"
    stacked = F.array(
        *[
            F.struct(
                F.lit(i).alias("_score"),
                (-F.col(col).cast(common) if desc else F.col(col).cast(common)).alias("_v"),
            )
            for i, (col, desc) in enumerate(measures.values())
        ]
    )
    # The input's columns ride along with each stacked copy, so the input is
    # computed once (inside the checkpoint) and never joined back.
    long = df.select(*df.columns, F.inline(stacked))
    order = [F.col("_score").asc(), F.col("_v").asc_nulls_first(), F.col(key).asc()]
    pos = with_position(long, order, position="_pos", buckets=buckets)
    total = pos.agg((F.count(F.lit(1)) / len(names)).cast("long").alias("_total"))
    scored = pos.crossJoin(F.broadcast(total)).withColumn(
        "_tile", ntile_of(F.col("_pos") - F.col("_score") * F.col("_total"), F.col("_total"), tiles)
    )
    others = [c for c in df.columns if c != key]
    return scored.groupBy(key).agg(
        *[F.first(c).alias(c) for c in others],
        *[F.max(F.when(F.col("_score") == i, F.col("_tile"))).alias(n) for i, n in enumerate(names)],
    ).select(*df.columns, *names)


def with_rank_desc(df: DataFrame, value: str, rank: str = "rank", buckets: int | None = None) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending: ties share a rank and the next rank skips.

    The rank of a value is one more than the number of rows with a larger
    value. It is computed on the table of distinct values and their counts
    (partial aggregation makes a frequent value cost one row), ordered with
    :func:`with_position`, and joined back on the value.
    """
    freq = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    pos = with_position(freq, [F.col(value).desc_nulls_last()], position="_k", running={"_cum": "_c"}, buckets=buckets)
    ranks = pos.select(F.col(value).alias("_rank_value"), (F.col("_cum") - F.col("_c") + 1).cast("int").alias(rank))
    return df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"])).drop("_rank_value")


def lag_by_day(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    out: str = "previous_ts",
) -> DataFrame:
    """The previous ``ts`` of the same ``key`` in (ts, tiebreak) order, null for the first.

    A plain ``lag`` over ``partitionBy(key)`` puts all rows of a key into one
    task, which breaks on a key that holds a large share of the rows. Here the
    rows are split by (key, calendar day of ts): the lag runs inside each day,
    and the first row of a day takes the last ts of the key's previous day
    with rows, looked up in a table with at most one row per key and day.
    """
    day = F.to_date(F.col(ts))
    rows = df.withColumn("_day", day)
    within = Window.partitionBy(key, "_day").orderBy(F.col(ts), F.col(tiebreak))
    rows = rows.withColumn("_prev_in_day", F.lag(ts).over(within))
    days = rows.groupBy(key, "_day").agg(F.max(ts).alias("_last_of_day"))
    by_key = Window.partitionBy(key).orderBy("_day")
    days = days.select(key, "_day", F.lag("_last_of_day").over(by_key).alias("_last_before_day"))
    joined = rows.join(days, [key, "_day"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_prev_in_day"), F.col("_last_before_day"))).drop(
        "_day", "_prev_in_day", "_last_before_day"
    )
