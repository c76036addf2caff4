"""Test every job that can be expressed in SQL against its reference query."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from earworm.jobs import JOBS
from tests.support import assert_same_rows, get_reference_sql, run_sql


def get_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
@pytest.mark.parametrize("case", ["sample", "cramped", "untrained", "empty"])
def test_job_output_matches_reference_sql(result, job, folder):
    expected = run_sql(get_reference_sql(job), folder)
    assert get_schema_string(result) == get_schema_string(expected)
    assert_same_rows(result, expected)
