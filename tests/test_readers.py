"""Sources are read with their declared schemas and fail loudly when a documented column is missing."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopmarts.sources import SourceSchemaError, read_source


def test_missing_column_fails_and_widening_is_accepted(spark, tmp_path):
    # Quit rows made up for the test: one file lacks quit_date, one stores the id as int32.
    missing = tmp_path / "missing.parquet"
    pq.write_table(pa.table({"employee_id": pa.array([1], pa.int64()), "_fivetran_synced": pa.array([None], pa.timestamp("us"))}), str(missing))
    with pytest.raises(SourceSchemaError, match="quit_date"):
        read_source(spark, str(missing), "hr_quits")
    narrow = tmp_path / "narrow.parquet"
    pq.write_table(
        pa.table(
            {
                "employee_id": pa.array([7], pa.int32()),
                "quit_date": pa.array([None], pa.date32()),
                "_fivetran_synced": pa.array([None], pa.timestamp("us")),
            }
        ),
        str(narrow),
    )
    df = read_source(spark, str(narrow), "hr_quits")
    assert df.schema["employee_id"].dataType.simpleString() == "bigint"
    assert [r.employee_id for r in df.collect()] == [7]
