"""Compare query results ignoring row order, with a floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa

from fundmill.plans import sql

INPUT_TABLES = (
    "funds_raw",
    "funds_legacy",
    "fund_updates",
    "fund_csv_lines",
    "score_profiles",
)


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.load_statement(query_name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Rows are aligned by sorting on non-float columns first."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name in float_columns:
            is_close = np.isclose(
                np.array(actual_values, float),
                np.array(expected_values, float),
                rtol=1e-9,
                atol=1e-9,
            )
            matches = [
                ok or (a is None and b is None)
                for ok, a, b in zip(
                    is_close, actual_values, expected_values, strict=True
                )
            ]
        else:
            matches = [
                a == b for a, b in zip(actual_values, expected_values, strict=True)
            ]
        mismatches = [index for index, ok in enumerate(matches) if not ok]
        examples = [
            (expected_values[index], actual.slice(index, 1).to_pylist())
            for index in mismatches[:1]
        ]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows; expected value and actual row: {examples}"
