"""Helpers to build input tables and to compare results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_pandas(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def write_table(folder, table, rows, like, part="part-0"):
    """Add a file of rows to a table; columns that a row does not give are null."""
    target = Path(folder) / f"{table}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    schema = pq.ParquetDataset(f"{like}/{table}.parquet").schema
    pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{part}.parquet")
    return str(folder)


def read_saved_record(folder, name):
    """The one JSON object that was saved under a name."""
    (line,) = [
        line
        for part in (Path(folder) / name).glob("part-*")
        for line in part.read_text(encoding="utf-8").splitlines()
    ]
    return json.loads(line)


def to_sorted_pandas(frame, *key):
    """A result as pandas, in key order."""
    return frame.toArrow().to_pandas().sort_values(list(key)).reset_index(drop=True)


def run_sql(statement, folder):
    with duckdb.connect() as database:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(database.sql(statement))


def assert_matches_sql(frame, statement, folder):
    """The same columns, types and rows in any order, with doubles equal to nine digits."""
    actual = frame.toArrow()
    expected = run_sql(statement, folder)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def _normalize_type(kind):
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return f"list<{_normalize_type(kind.value_type)}>"
    return str(kind).removeprefix("large_")


def _sort_key(row):
    exact = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact, [f"{value:.6e}" for value in row.values() if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
