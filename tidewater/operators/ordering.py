"""Order-dependent building blocks that never put a whole key in one task.

A window partitioned only by a series key sends that whole series to one
task; when one series holds a third of the data that task is the job.  These
helpers split each key into bounded buckets (by time or by sorted position),
do the ordered work inside a bucket, and pass what crosses a bucket border
through a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def nearest_known(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    bucket: str,
    out: str,
    direction: str = "forward",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the nearest non-null ``value`` at or before (``forward``)
    or at or after (``backward``) each row, within ``keys`` ordered by ``order``.
    With ``inclusive=False`` the row itself is skipped (strictly before/after).

    ``bucket`` is a column that is constant over consecutive runs of ``order``
    (for example the month of a timestamp).  Windows run per (keys, bucket);
    the value that crosses from one bucket into the next comes from a table
    with one row per (keys, bucket), whose window is small.
    """
    keys = list(keys)
    known = F.col(value).isNotNull()
    if direction == "forward":
        local_w = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        local = F.last(value, ignorenulls=True).over(local_w)
        edge = F.max(F.when(known, F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
        carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        carry = F.last("_edge", ignorenulls=True).over(carry_w)
    elif direction == "backward":
        local_w = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(
            0 if inclusive else 1, Window.unboundedFollowing
        )
        local = F.first(value, ignorenulls=True).over(local_w)
        edge = F.min(F.when(known, F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
        carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
        carry = F.first("_edge", ignorenulls=True).over(carry_w)
    else:
        raise ValueError(f"direction must be forward or backward, not {direction!r}")

    edges = (
        df.groupBy(*keys, bucket)
        .agg(edge.getField("v").alias("_edge"))
        .withColumn("_carry", carry)
        .select(*keys, bucket, "_carry")
    )
    return (
        df.withColumn("_local", local)
        .join(edges, on=[*keys, bucket], how="left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry")
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order: str, values: dict[str, str | Column], bucket: str
) -> DataFrame:
    """Add one column per ``values`` entry: the sum of that value over rows at
    or before each row within ``keys`` ordered by ``order`` (unique per key).
    All sums share one pass: they run inside (keys, bucket) windows, and the
    totals of earlier buckets come from one small table joined once."""
    keys = list(keys)
    names = list(values)
    tmp = {n: f"_v_{i}" for i, n in enumerate(names)}
    staged = df.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(tmp[n]) for n, v in values.items()])
    local_w = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = staged.groupBy(*keys, bucket).agg(*[F.sum(tmp[n]).alias(f"_t{tmp[n]}") for n in names]).select(
        *keys, bucket, *[F.coalesce(F.sum(f"_t{tmp[n]}").over(carry_w), F.lit(0)).alias(f"_c{tmp[n]}") for n in names]
    )
    local = staged.select(
        *[c for c in staged.columns if c not in tmp.values()],
        *[F.sum(tmp[n]).over(local_w).alias(f"_l{tmp[n]}") for n in names],
    )
    joined = local.join(totals, on=[*keys, bucket], how="left")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_l{tmp[n]}") + F.col(f"_c{tmp[n]}")).alias(n) for n in names],
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order: str, value: str | Column, bucket: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows at or before each row within
    ``keys`` ordered by ``order`` (unique per key).  Sums run inside
    (keys, bucket) windows; earlier buckets' totals come from a small table."""
    return running_sums(df, keys, order, {out: value}, bucket)


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], pos: str = "pos") -> DataFrame:
    """Add ``pos``: the 0-based position of each row within ``keys`` in ``order``.

    A global sort range-partitions the rows, so a hot key spreads over many
    tasks.  Each row's position is the count of its key's rows in earlier sort
    partitions plus its index inside its own partition.  The sorted, numbered
    rows are checkpointed so both uses of them see the same numbering.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    numbered = (
        df.orderBy(*_cols(keys), *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        numbered.groupBy(*keys, "_pid")
        .agg(F.min("_rid").alias("_base"), F.count(F.lit(1)).alias("_cnt"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_cnt").over(
                    Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*keys, "_pid", "_base", "_off")
    )
    return (
        numbered.join(offsets, on=[*keys, "_pid"], how="inner")
        .withColumn(pos, F.col("_off") + F.col("_rid") - F.col("_base"))
        .drop("_pid", "_rid", "_base", "_off")
    )


def lag_cross_products(
    df: DataFrame,
    keys: Sequence[str],
    step_index: str,
    x: str,
    max_lag: int,
    bucket_steps: int = 168,
) -> DataFrame:
    """Per key, ``s_k = sum_t x_t * x_(t-k)`` for k = 1..max_lag on a regular grid.

    ``step_index`` numbers the grid (hours since the epoch, say).  Rows are
    cut into buckets of ``bucket_steps`` steps; the last ``max_lag`` steps of
    each bucket are copied into the next one, so every lag is found inside a
    bucket-sized window.  A lag counts only when the row ``k`` steps back
    exists.  Returns one row per key with columns ``s_1`` .. ``s_max_lag``.
    """
    keys = list(keys)
    size = max(bucket_steps, max_lag)
    base = df.select(*keys, F.col(step_index).alias("_t"), F.col(x).alias("_x")).withColumn(
        "_b", F.floor(F.col("_t") / size)
    )
    own = base.withColumn("_halo", F.lit(False))
    halo = (
        base.where(F.col("_t") - F.col("_b") * size >= size - max_lag)
        .withColumn("_b", F.col("_b") + 1)
        .withColumn("_halo", F.lit(True))
    )
    w = Window.partitionBy(*keys, "_b").orderBy("_t")
    lagged = own.unionByName(halo).select(
        *keys,
        "_halo",
        *[
            F.when(F.lag("_t", k).over(w) == F.col("_t") - k, F.col("_x") * F.lag("_x", k).over(w)).alias(f"s_{k}")
            for k in range(1, max_lag + 1)
        ],
    )
    return lagged.where(~F.col("_halo")).groupBy(*keys).agg(
        *[F.sum(f"s_{k}").alias(f"s_{k}") for k in range(1, max_lag + 1)]
    )


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    step_index: str,
    cols: Sequence[str],
    max_lag: int,
    bucket_steps: int = 512,
) -> DataFrame:
    """Add ``<col>_l<k>`` for k = 1..max_lag: the value ``k`` grid steps back
    within the key (NULL when that step has no row).

    Same bucket-and-halo layout as :func:`lag_cross_products`: windows never
    span more than one bucket plus ``max_lag`` copied rows.
    """
    keys = list(keys)
    size = max(bucket_steps, max_lag)
    base = df.withColumn("_b", F.floor(F.col(step_index) / size))
    own = base.withColumn("_halo", F.lit(False))
    halo = (
        base.where(F.col(step_index) - F.col("_b") * size >= size - max_lag)
        .withColumn("_b", F.col("_b") + 1)
        .withColumn("_halo", F.lit(True))
    )
    w = Window.partitionBy(*keys, "_b").orderBy(step_index)
    lagged = own.unionByName(halo).select(
        "*",
        *[
            F.when(F.lag(step_index, k).over(w) == F.col(step_index) - k, F.lag(c, k).over(w)).alias(f"{c}_l{k}")
            for c in cols
            for k in range(1, max_lag + 1)
        ],
    )
    return lagged.where(~F.col("_halo")).drop("_b", "_halo")
