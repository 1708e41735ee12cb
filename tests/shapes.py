"""Expected schema and unique key of each query, which downstream consumers rely on."""

import tomllib
from pathlib import Path

from tests.support import values

EXPECTED_SCHEMAS = tomllib.loads(
    Path(__file__).with_suffix(".toml").read_text(encoding="utf-8")
)


def validate_schema_and_key(query_name, df):
    """Assert column names, order, types and key uniqueness. Checkpoints the result to avoid recomputation."""
    expected = EXPECTED_SCHEMAS[query_name]
    assert df.dtypes == [
        tuple(column.split()) for column in expected["columns"].split(",")
    ]
    df = df.checkpoint()
    keys = values(df, *expected["key"])
    assert len(set(keys)) == len(keys)
    return df
