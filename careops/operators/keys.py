"""Ordering primitives: first row per key, dense surrogate keys, positions in a group.

All three avoid the patterns that break at scale: an unpartitioned window
(one task sorts everything) and a per-key window over a hot key (one task
holds a third of the table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on rows per bucket when dense keys are numbered bucket by bucket.
DEFAULT_BUCKET_ROWS = 1 << 16
# Cells in a block, as a multiple of the rows in a cell.
CELLS_PER_ROW = 1 << 5


def first_per_key(df: DataFrame, key: str | Sequence[str], order: str, keep: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``order`` for every value of ``key``.

    Written as a ``min_by`` aggregate rather than a ``row_number`` window: the
    aggregate combines map-side, so a key repeated across a third of the table
    is reduced to one row per partition before the shuffle.
    Returns the key columns, ``order`` (as the winner's value) and ``keep``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in keep])
    agg = df.groupBy(*keys).agg(F.min_by(payload, F.col(order)).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *keep]])


def cell_of(order_col: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """The cell of a row: a run of at most ``bucket_rows`` consecutive values of a long column."""
    return F.shiftright(F.col(order_col).cast("long"), (bucket_rows - 1).bit_length())


def running_counts(
    df: DataFrame, order_col: str, counters: dict[str, Column], bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Add, for each ``name -> weight`` in ``counters``, the running sum of the
    weight in the order of ``order_col`` (inclusive of the row itself).

    With weight 1 on every row this is a 1-based row number; with a 0/1 flag
    it numbers the flagged rows. ``order_col`` is a unique long.

    Method: the values of the order key are cut into cells of ``bucket_rows``
    (a power of two) and the cells into blocks of 32 times as many cells.
    Weights are summed per cell and per block, the sums give each cell's start,
    and a window sums inside the cell. As the key is unique, no cell holds more
    than ``bucket_rows`` rows, however the values are spread: one id far above
    all others gets a cell of its own. Cells are small, so that a million rows
    are work for many tasks. Only the blocks meet in one task; ids without wide
    gaps make one block for each 2**37 of them at the default size.

    ``df`` is read twice; write it first if it is costly to compute.
    """
    weights = {name: f"_w_{i}" for i, name in enumerate(counters)}
    earlier = (Window.unboundedPreceding, -1)
    rows = df.select(
        "*", cell_of(order_col, bucket_rows).alias("_cell"),
        *[counters[name].cast("long").alias(w) for name, w in weights.items()],
    )
    cells = rows.groupBy("_cell").agg(*[F.sum(w).alias(w) for w in weights.values()])
    cells = cells.withColumn("_block", cell_of("_cell", bucket_rows * CELLS_PER_ROW))
    blocks = cells.groupBy("_block").agg(*[F.sum(w).alias(w) for w in weights.values()])
    across = Window.orderBy("_block").rowsBetween(*earlier)
    blocks = blocks.select("_block", *[F.coalesce(F.sum(w).over(across), F.lit(0)).alias(f"_b{w}") for w in weights.values()])
    in_block = Window.partitionBy("_block").orderBy("_cell").rowsBetween(*earlier)
    cells = cells.select("_cell", "_block", *[F.coalesce(F.sum(w).over(in_block), F.lit(0)).alias(f"_c{w}") for w in weights.values()])
    starts = cells.join(blocks, "_block").select("_cell", *[(F.col(f"_b{w}") + F.col(f"_c{w}")).alias(f"_s{w}") for w in weights.values()])
    in_cell = Window.partitionBy("_cell").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.select(*df.columns, "_cell", *[F.sum(w).over(in_cell).alias(w) for w in weights.values()])
    return summed.join(starts, "_cell").select(
        *df.columns, *[(F.col(f"_s{w}") + F.col(w)).cast("long").alias(name) for name, w in weights.items()]
    )


def assign_dense_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    start: int = 1,
    weight_col: str | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_col``, with no gaps.

    The order key is a unique long. With ``weight_col`` each row reserves that many
    consecutive ids and ``id_col`` is the first of them (line items per bill).
    See :func:`running_counts` for how this avoids a global sort.
    """
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    counted = running_counts(df.withColumn("_own_w", weight), order_col, {"_run": F.col("_own_w")}, bucket_rows)
    return counted.withColumn(id_col, (F.lit(start) + F.col("_run") - F.col("_own_w")).cast("long")).drop(
        "_run", "_own_w"
    )


def positions_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    coarse_cols: Sequence[str],
    fine_cols: Sequence[str],
    pos_col: str = "pos",
    size_col: str | None = "group_size",
) -> DataFrame:
    """0-based position of each row inside its group, ordered by coarse then fine columns.

    A one-step ``row_number`` over the group would put a hot group (a patient
    with a third of all visits) in one task. Instead rows are first counted per
    (group, coarse key), a running sum over those counts gives each coarse
    key's starting position (that table has at most one row per distinct coarse
    key of the group, e.g. one per date and time), and rows are numbered inside
    their (group, coarse key) cell. ``size_col`` receives the group's row count.
    """
    g = list(group_cols)
    c = list(coarse_cols)
    cells = df.groupBy(*g, *c).agg(F.count(F.lit(1)).alias("_cell_n"))
    before = Window.partitionBy(*g).orderBy(*c).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    cells = cells.withColumn("_cell_start", F.coalesce(F.sum("_cell_n").over(before), F.lit(0)))
    if size_col:
        cells = cells.withColumn(size_col, F.sum("_cell_n").over(whole))
    cells = cells.drop("_cell_n")
    in_cell = Window.partitionBy(*g, *c).orderBy(*fine_cols)
    ranked = df.withColumn("_in_cell", F.row_number().over(in_cell) - 1)
    return (
        ranked.join(cells, on=[*g, *c], how="inner")
        .withColumn(pos_col, (F.col("_cell_start") + F.col("_in_cell")).cast("long"))
        .drop("_cell_start", "_in_cell")
    )


def rank_column(df: DataFrame, order_col: str, rank_col: str = "rank0") -> DataFrame:
    """0-based rank of a unique long column in ascending order (a positional index)."""
    return assign_dense_ids(df, order_col, rank_col, start=0)
