"""Test helpers for converting rows between Python, Parquet and Spark, and for comparing results."""

import math
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewmap import schemas


@dataclass(frozen=True)
class InputDataset:
    """A directory of Parquet input tables, with each table also loaded as a list of dicts."""

    folder: str
    tables: dict

    @classmethod
    def read(cls, folder):
        tables = {
            name: pq.read_table(f"{folder}/{name}.parquet")
            for name in schemas.TABLE_SCHEMAS
        }
        return cls(
            str(folder), {name: table.to_pylist() for name, table in tables.items()}
        )

    @classmethod
    def write(cls, folder, **tables):
        """Write all input tables to Parquet and read them back. Omitted tables are written empty."""
        for name in schemas.TABLE_SCHEMAS:
            write_table(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
        return cls.read(folder)


def sample_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@cache
def _arrow_schema(ddl):
    return to_arrow_schema(StructType.fromDDL(ddl))


def write_table(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, _arrow_schema(schemas.TABLE_SCHEMAS[table_name])),
        path,
    )


def make_df(spark, schema, *rows):
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    arrow_schema = _arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect rows in DataFrame order as tuples, or as scalars if a single column is requested."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row):
    non_float_key = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(row, expected_row):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float)
            else a == b
        )
        for a, b in zip(row, expected_row)
    )


def assert_same_rows(df, expected):
    """Assert that the DataFrame matches the expected dicts, ignoring row order and any extra dict keys."""

    def to_sorted_tuples(rows):
        def normalize(value, dtype):
            return (
                (-math.inf if value is None else float(value))
                if dtype == "double"
                else value
            )

        normalized_rows = (
            tuple(normalize(row[name], dtype) for name, dtype in dtypes) for row in rows
        )
        return sorted(normalized_rows, key=_sort_key)

    dtypes = df.dtypes
    actual_rows = to_sorted_tuples(collect_rows(df))
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"{df.columns}\nfound  {row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)
