"""Skew-tolerant row numbering within ordered groups.

`row_number` sorts a whole group in one task. Here a large group is first split into *blocks*
of consecutive rows, using only its key and order columns:

1. Sample roughly every n-th row by hash as a cut point. Rows between two cut points form a *cell*.
2. Count the rows in each cell to get its exact start offset.
3. Merge adjacent cells into blocks.

The full rows are then shuffled once, by group and block. Cut points are full sort keys, so groups
with constant or missing timestamps still split evenly. They depend only on the data, so
partitioning is deterministic across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions.sql import columns, with_expressions
from kinemill.operators.joins import null_safe_join
from kinemill.sources.storage import materialize

BLOCK_ROWS_SETTING = "spark.kinemill.blockRows"
_BLOCK_ROWS = 16_384
# Splitting costs two extra narrow scans, so only do it when a group exceeds this many blocks.
_SPLIT_THRESHOLD_BLOCKS = 4
_CELLS_PER_BLOCK = 8
# Cell size grows to stay within this count, which bounds both broadcasts at any table size.
_MAX_CELLS = 250_000
# AQE sizes tasks by compressed bytes, but rows grow about 20x when sorted, exploded into
# overlapping windows and aggregated. Large tables are therefore partitioned by row count.
_ROWS_PER_TASK = 250_000
_MAX_TASKS = 200_000
_SINGLE_BLOCK_BOUNDS = {"block_start": "0L", "block_end": f"{2**63 - 1}L"}


def num_sort_tasks(row_count: int) -> int:
    """Return the number of tasks needed to sort `row_count` rows in memory; 0 for small inputs."""
    return min(row_count // _ROWS_PER_TASK, _MAX_TASKS)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, sizing partitions from the estimated `row_count` to avoid spills."""
    if (
        num_tasks := num_sort_tasks(row_count)
    ) > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_tasks, *keys)
    return rows.repartition(*keys)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column `name` with the 0-based row number in each group. `order_by` must have no ties.

    If `keys` is empty, the whole table is one group. The key and order columns are scanned up to
    four times, so materialize expensive inputs first.
    """
    if not keys:
        # Always 0. A literal would be constant-folded, leaving the joins below without a join key.
        single_group = rows.selectExpr("*", f"hash({order_by[0]}) % 1 AS _all")
        return number_rows(single_group, ["_all"], order_by, name).drop("_all")
    return number_in_blocks(rows, keys, order_by, name).drop(*_SINGLE_BLOCK_BOUNDS)


def number_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    lookahead: int = 0,
    lag_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like `number_rows`, but keep the blocks so consecutive rows need no further shuffle.

    The result is partitioned by `keys` and `block_start`. A block owns the row numbers in
    [`block_start`, `block_end`) and also holds copies of at least the next `lookahead` rows.
    `lag_exprs` maps output column names to expressions evaluated on the previous row of the block.
    """
    return Division(rows, keys, order_by, lookahead).number(rows, name, lag_exprs)


def count_rows_by_cut_point(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute `count` and any extra aggregates, grouped by `group_by` and cut point (`_cut`)."""
    cut_expr = _cut_point(", ".join(order_by), _min_cell_rows(rows))
    return rows.groupBy(*group_by, *columns(_cut=cut_expr)).agg(
        *columns(aggregates, count="count(*)")
    )


class Division:
    """The block boundaries for each group of a table.

    Computing them takes up to three narrow scans. They can then be reused for any table with the
    same rows, even if its other columns differ or entire groups are missing.

    Pass `row_counts`, a materialized `count_rows_by_cut_point` result grouped by the keys and
    dictionary columns, to skip two of those scans and the one that builds the dictionary. All
    tables must then share that dictionary.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lookahead: int,
        row_counts: DataFrame | None = None,
    ) -> None:
        self.lookahead = lookahead
        self._tally = row_counts
        self._keys = keys
        self._sort_columns = order_by
        self._order = ", ".join(order_by)
        block_rows = _block_rows(rows)
        group_sizes = (
            rows.groupBy(*keys).count()
            if row_counts is None
            else _sum_counts(row_counts, *keys)
        )
        self._census = group_sizes.selectExpr(
            "coalesce(sum(count), 0) AS all_rows",
            f"sum(count) FILTER (WHERE count > {block_rows}) AS large_rows",
            "coalesce(max(count), 0) AS largest",
        ).first()
        self._is_needed = self._census.largest > _SPLIT_THRESHOLD_BLOCKS * block_rows
        if self._is_needed:
            required_cell_rows = self._census.large_rows // _MAX_CELLS + 1
            self._cell_rows = max(_min_cell_rows(rows), required_cell_rows)
            block_rows = max(block_rows, self._cell_rows * _CELLS_PER_BLOCK)
            self._cuts = materialize(self._cut_points(rows, block_rows))
            with_cells = self._placed(rows).filter("_group IS NOT NULL")
            if row_counts is None:
                cell_counts = with_cells.groupBy("_group", "_cell").count()
            else:
                group_by = "_group", "_cell", *row_counts.drop("_cut", "count").columns
                self._cell_tally = materialize(with_cells.groupBy(*group_by).count())
                cell_counts = _sum_counts(self._cell_tally, "_group", "_cell")
            self._routes = materialize(
                _map_cells_to_blocks(cell_counts, block_rows, lookahead)
            )

    def number(
        self,
        rows: DataFrame,
        name: str,
        lag_exprs: Mapping[str, str] | None = None,
        dictionary_cols: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Number the rows using these block boundaries. See `number_in_blocks`.

        `dictionary_cols` names a code column and the wide value column it encodes. Data rows are
        shuffled with a null value, and each block ends with one extra row per distinct pair.
        """
        blocks, partition_by, order_by = self._dealt_out(rows, dictionary_cols)
        over_block = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
        return blocks.selectExpr(
            "*",
            f"block_start + row_number() {over_block} - 1 AS {name}",
            *(
                f"lag({expr}) {over_block} AS {alias}"
                for alias, expr in (lag_exprs or {}).items()
            ),
        )

    def arrange(
        self, rows: DataFrame, dictionary_cols: tuple[str, str] | None = None
    ) -> DataFrame:
        """Shuffle rows into contiguous sorted blocks like `number`, without adding row numbers."""
        blocks, partition_by, order_by = self._dealt_out(rows, dictionary_cols)
        return blocks.sortWithinPartitions(*map(F.expr, (*partition_by, *order_by)))

    def _dealt_out(
        self, rows: DataFrame, dictionary_cols: tuple[str, str] | None
    ) -> tuple[DataFrame, Sequence[str], Sequence[str]]:
        """Repartition by block and return the rows, partition columns and sort expressions."""
        if self._is_needed:
            blocks = self._in_blocks(self._placed(rows))
            partition_by = [*self._keys, "block_start"]
        else:
            blocks = with_expressions(rows, _SINGLE_BLOCK_BOUNDS)
            partition_by = self._keys
        order_by = self._sort_columns
        if dictionary_cols:
            source = blocks if self._tally is None else self._tally_in_blocks()
            entries = source.select(
                *self._keys, *_SINGLE_BLOCK_BOUNDS, *dictionary_cols
            ).distinct()
            blocks = blocks.drop(dictionary_cols[1]).unionByName(
                entries, allowMissingColumns=True
            )
            order_by = [f"{dictionary_cols[1]} IS NOT NULL", *order_by]

        return (
            repartition_by_keys(blocks, partition_by, self._census.all_rows),
            partition_by,
            order_by,
        )

    def _tally_in_blocks(self) -> DataFrame:
        """Assign the precomputed row counts to their blocks."""
        if not self._is_needed:
            return with_expressions(self._tally, _SINGLE_BLOCK_BOUNDS)
        large_groups = F.broadcast(self._cuts.select(*self._keys))
        small_groups = null_safe_join(
            self._tally, large_groups, self._keys, "left_anti"
        )
        return self._in_blocks(
            self._cell_tally.unionByName(small_groups, allowMissingColumns=True)
        )

    def _cut_points(self, rows: DataFrame, block_rows: int) -> DataFrame:
        if self._tally is None:
            cut_expr = _cut_point(self._order, self._cell_rows)
            counts = rows.groupBy(*self._keys, *columns(_cut=cut_expr)).count()
        else:
            # Precomputed cut points assume the minimum cell size. Subsample them for larger cells.
            is_sampled = f"pmod(hash(_cut), {self._cell_rows}) < {_min_cell_rows(rows)}"
            counts = with_expressions(
                self._tally, {"_cut": f"IF({is_sampled}, _cut, NULL)"}
            )
        return (
            counts.groupBy(*self._keys)
            .agg(*columns(_rows="sum(count)", _cuts="sort_array(collect_list(_cut))"))
            .filter(f"_rows > {block_rows}")
            .selectExpr(*self._keys, "_cuts", "monotonically_increasing_id() AS _group")
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        with_cuts = null_safe_join(rows, F.broadcast(self._cuts), self._keys, "left")
        expected_cuts = self._census.largest // self._cell_rows
        return _assign_cells(with_cuts, f"struct({self._order})", expected_cuts)

    def _in_blocks(self, with_cells: DataFrame) -> DataFrame:
        """Replicate each row to every block that needs its cell."""
        default_bounds = ", ".join(
            f"{value} AS {name}" for name, value in _SINGLE_BLOCK_BOUNDS.items()
        )
        return (
            with_cells.join(F.broadcast(self._routes), ["_group", "_cell"], "left")
            .selectExpr(
                "*", f"inline(coalesce(_blocks, array(struct({default_bounds}))))"
            )
            .drop("_group", "_cell", "_blocks")
        )


def _block_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(_BLOCK_ROWS)))


def _min_cell_rows(rows: DataFrame) -> int:
    return max(_block_rows(rows) // _CELLS_PER_BLOCK, 1)


def _cut_point(order_by: str, cell_rows: int) -> str:
    """Build SQL that returns the sort key for about one in `cell_rows` rows, otherwise null."""
    return f"IF(pmod(xxhash64({order_by}), {cell_rows}) = 0, struct({order_by}), NULL)"


def _sum_counts(row_counts: DataFrame, *keys: str) -> DataFrame:
    return row_counts.groupBy(*keys).agg(*columns(count="sum(count)"))


def _assign_cells(rows: DataFrame, sort_key: str, expected_cuts: int) -> DataFrame:
    """Replace `_cuts` with `_cell`, the number of cut points at or before the row.

    The binary search is unrolled into projections that fuse with the preceding join, so the cut
    points are read in place. Cut points beyond the search range would only enlarge the last cell.

    The search is wrapped in two single-row generators. The first gives it its own codegen method,
    small enough for the JVM to compile. The second stops the optimizer from tracing `_cell`
    back through the projections, which would triple the expression size at every step.
    """
    rows = rows.selectExpr("*", f"{sort_key} AS _key").selectExpr(
        "*", "explode(array(0)) AS _cell"
    )
    for power in reversed(range(expected_cuts.bit_length() + 1)):
        step = 2**power
        next_cell = f"IF(get(_cuts, _cell + {step - 1}) <= _key, _cell + {step}, _cell)"
        rows = rows.withColumn("_cell", F.expr(next_cell))
    return rows.selectExpr(
        "* EXCEPT (_cuts, _key, _cell)", "explode(array(_cell)) AS _cell"
    )


def _map_cells_to_blocks(
    counts: DataFrame, block_rows: int, lookahead: int
) -> DataFrame:
    """Map each cell of a large group to `_blocks`: its own and any whose lookahead overlaps it."""
    group_window = "PARTITION BY _group ORDER BY"
    over_block = f"OVER (PARTITION BY _group, start DIV {block_rows})"
    cells = (
        counts.selectExpr(
            "*", f"sum(count) OVER ({group_window} _cell) - count AS start"
        )
        .selectExpr(
            "*",
            f"""struct(min(start) {over_block} AS block_start,
                       max(start + count) {over_block} AS block_end) AS own""",
        )
        .selectExpr("*", f"lag(own) OVER ({group_window} start) AS before")
    )
    preceding_blocks = (
        f"collect_set(before) OVER ({group_window} start RANGE {lookahead} PRECEDING)"
    )
    return cells.selectExpr(
        "*", f"array_union(array(own), {preceding_blocks}) AS nearby"
    ).selectExpr(
        "_group",
        "_cell",
        f"filter(nearby, block -> start < block.block_end + {lookahead}) AS _blocks",
    )
