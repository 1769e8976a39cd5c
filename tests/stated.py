"""Helpers for computing reference results from the SQL files and comparing Spark output to them."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.plans import sql
from freshet.sources.datasets import SCHEMAS


class ReferenceResults:
    """Runs the reference SQL on an archive in DuckDB, caching each intermediate result."""

    def __init__(self, archive: str) -> None:
        self.connection = duckdb.connect()
        self.built: set[str] = set()
        for table in SCHEMAS:
            self.connection.read_parquet(f"{archive}/{table}.parquet").create_view(
                table
            )

    def __getitem__(self, name: str) -> pa.Table:
        for step, query in sql.resolve_query_steps(name).items():
            if step not in self.built:
                self.connection.execute(f"CREATE TABLE {step} AS {query}")
                self.built.add(step)
        return self.connection.table(name).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last so rounding errors do not affect the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    if pa.types.is_list(expected.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    values = actual.drop_null().to_numpy(), expected.drop_null().to_numpy()
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, name)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        _assert_same_values(name, actual[name], expected[name])
