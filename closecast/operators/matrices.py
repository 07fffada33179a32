"""Grouped Arrow UDF helpers that run NumPy linear algebra on each portfolio's rows.

Spark groups the rows and runs one call per group. A group has at most one row per calendar date.
Only the 75 scaled lags are sent to Python; the features, several times as many, are derived there.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast.functions.formulas import INPUT_LAGS, RECIPE_FIELDS
from closecast.numerics.candidates import evaluate_recipes
from closecast.numerics.correlation import pearson_with_labels
from closecast.operators.lags import date_window
from closecast.operators.partitioning import sort_merge_join
from closecast.operators.scaling import has_all_inputs
from closecast.settings import LABEL_NAME, LAG_COUNT, TIE_TOLERANCE

# A batch of result rows yielded by a per-group function: either a mapping of names to equal-length
# columns, or a list of row dicts in which missing keys become null.
Block = Mapping[str, Iterable] | list[dict]


@dataclass(frozen=True)
class FeatureMatrix:
    """The values of a group's manifest features on each of its dates."""

    group: dict
    """The values of the grouping columns."""
    rows: pa.Table
    """One row per date, in date order."""
    entries: pa.Table
    """One row per feature, in manifest order."""
    series: np.ndarray
    """One row per feature and one column per date."""
    labels: np.ndarray

    def complete(self) -> np.ndarray:
        """Return a boolean mask of the complete dates, which belong in the model table."""
        return self.rows["has_inputs"].to_numpy() & ~np.isnan(self.series).any(axis=0)

    def ranking(
        self, dates: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return feature positions in rank order, and absolute label correlations by position.

        The order matches :func:`closecast.operators.ranking.rank_features`. Ranking a matrix that
        is already in memory takes a millisecond and avoids a second pass over the panel.
        """
        abs_corr = np.abs(
            pearson_with_labels(self.series[:, dates], self.labels[dates])
        )
        order = np.argsort(-abs_corr, kind="stable")
        is_tied = -np.diff(abs_corr[order], prepend=np.inf) <= TIE_TOLERANCE
        return order[np.lexsort((order, np.cumsum(~is_tied)))], abs_corr


def lag_series(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``scaled_lags`` column to a matrix with one row per lag."""
    values = pc.list_flatten(rows["scaled_lags"]).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(-1, LAG_COUNT).T)


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def map_lag_matrices(
    scaled: DataFrame,
    key: str,
    func: Callable[[np.ndarray, np.ndarray], Iterable[Block]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func(lags, labels)`` per key. It must yield blocks matching ``output_ddl``."""
    schema = _result_schema(scaled, [key], output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group_key, rows):
        rows = rows.sort_by("trade_date")
        return _as_table(
            group_key, func(lag_series(rows), rows["target"].to_numpy()), arrow_schema
        )

    inputs = scaled.select(key, "trade_date", "target", "scaled_lags")
    return inputs.groupBy(key).applyInArrow(process_group, schema)


def map_feature_matrices(
    scaled: DataFrame,
    entries: DataFrame,
    keys: list[str],
    func: Callable[[FeatureMatrix], Iterable[Block]],
    output_ddl: str,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``func`` to each group's matrix, built from scaled rows and resolved manifest entries.

    The matrix's rows include ``extra_columns``. ``func`` must yield blocks matching ``output_ddl``.
    """
    schema = _result_schema(scaled, keys, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def generate_blocks(
        group_key, rows: pa.Table, features: pa.Table
    ) -> Iterable[Block]:
        if rows.num_rows:
            key_values = {name: value.as_py() for name, value in zip(keys, group_key)}
            try:
                yield from func(_build_matrix(key_values, rows, features))
            except np.linalg.LinAlgError as exc:
                raise ArithmeticError(
                    f"The fit for {key_values} broke down: {exc}"
                ) from exc

    def process_group(group_key, rows, features):
        return _as_table(
            group_key, generate_blocks(group_key, rows, features), arrow_schema
        )

    inputs = _select_matrix_columns(scaled, keys, extra_columns)
    recipes = entries.select(*keys, "ordinal", "feature", *RECIPE_FIELDS)
    # Both sides may share lineage; re-alias the columns to avoid ambiguous references.
    left, right = (df.toDF(*df.columns).groupBy(keys) for df in (inputs, recipes))
    return left.cogroup(right).applyInArrow(process_group, schema)


def stream_feature_matrices(
    scaled: DataFrame,
    entries: DataFrame,
    key: str,
    func: Callable[[FeatureMatrix], Iterable[Block]],
    output_ddl: str,
) -> DataFrame:
    """Like :func:`map_feature_matrices`, but for results that are too large to hold in memory.

    Each block is emitted before the next is computed, and a key's blocks stay in one partition.
    Keys without manifest entries are dropped.
    """
    schema = _result_schema(scaled, [key], output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        features = pa.Table.from_struct_array(pc.list_flatten(rows["entries"]))
        with np.errstate(all="ignore"):
            matrix = _build_matrix(
                {key: group_key[0].as_py()}, rows.drop_columns("entries"), features
            )
            for block in func(matrix):
                yield from _as_table(group_key, [block], arrow_schema).to_batches()

    entry = F.struct("ordinal", "feature", *RECIPE_FIELDS)
    entries_by_key = entries.groupBy(key).agg(F.collect_list(entry).alias("entries"))
    rows = _select_matrix_columns(scaled, [key]).withColumn(
        "row_no", F.row_number().over(date_window(key))
    )
    first_row_entries = F.when(F.col("row_no") == 1, F.col("entries"))
    rows = sort_merge_join(rows, entries_by_key, key).withColumn(
        "entries", first_row_entries
    )
    return rows.groupBy(key).applyInArrow(process_group, schema)


def _select_matrix_columns(
    scaled: DataFrame, keys: list[str], extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    has_inputs = has_all_inputs().alias("has_inputs")
    return scaled.select(
        *keys, "trade_date", "target", has_inputs, "scaled_lags", *extra_columns
    )


def _build_matrix(key_values: dict, rows: pa.Table, entries: pa.Table) -> FeatureMatrix:
    rows, entries = _ensure_sorted(rows, "trade_date"), _ensure_sorted(
        entries, "ordinal"
    )
    formulas = entries["formula"].fill_null(-1).to_numpy()
    lag_indices = np.column_stack(
        [entries[lag].fill_null(0).to_numpy() for lag in INPUT_LAGS]
    )
    series = evaluate_recipes(lag_series(rows), formulas, lag_indices)
    labels = rows["target"].to_numpy().astype(float)
    series[entries["feature"].to_numpy() == LABEL_NAME] = labels
    return FeatureMatrix(key_values, rows, entries, series, labels)


def _ensure_sorted(table: pa.Table, column: str) -> pa.Table:
    """Sort the table by a column, avoiding a copy in the usual case that it is already sorted."""
    values = table[column].to_numpy()
    return table if (values[:-1] <= values[1:]).all() else table.sort_by(column)


def _result_schema(df: DataFrame, keys: list[str], output_ddl: str) -> StructType:
    key_fields = [f"{key} {df.schema[key].dataType.simpleString()}" for key in keys]
    return StructType.fromDDL(", ".join([*key_fields, output_ddl]))


def _as_table(group_key: tuple, blocks: Iterable[Block], schema: pa.Schema) -> pa.Table:
    value_fields = list(schema)[len(group_key) :]
    tables = [schema.empty_table()]
    # Zero denominators and missing values are expected; they end up as nulls.
    with np.errstate(all="ignore"):
        for block in blocks:
            build_table = (
                pa.Table.from_pylist
                if isinstance(block, list)
                else pa.Table.from_pydict
            )
            values = build_table(block, pa.schema(value_fields))
            key_columns = [pa.repeat(value, values.num_rows) for value in group_key]
            tables.append(
                pa.table(
                    [*key_columns, *map(_nan_as_null, values.columns)], schema=schema
                )
            )
    return pa.concat_tables(tables).combine_chunks()


def _nan_as_null(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        pc.if_else(pc.is_nan(column), None, column)
        if column.type == pa.float64()
        else column
    )
