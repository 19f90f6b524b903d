"""Results stay correct when tasks fail partway through and are retried."""

import zipfile

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from obsgrid.operators.means import nest_readings_by_location
from obsgrid.operators.ordering import unnest
from obsgrid.plans import publishing
from obsgrid.sources.storage import write_files
from tests.builders import WORKED_EXAMPLE, WORKED_MONTHLY_MEANS, unzip
from tests.compare import assert_rows


@pytest.fixture
def shaky(raw) -> DataFrame:
    """A raw DataFrame whose tasks each fail on their first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = raw(WORKED_EXAMPLE).repartition(3, "obs_date")
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_histories_have_no_missing_or_duplicate_rows(raw, shaky):
    expected = unnest(
        nest_readings_by_location(raw(WORKED_EXAMPLE)), "readings"
    ).collect()
    assert_rows(unnest(nest_readings_by_location(shaky), "readings"), expected)


def test_rows_are_written_exactly_once(spark, shaky, tmp_path):
    publishing.publish_by_year(shaky, str(tmp_path))
    assert publishing.read_published(spark, str(tmp_path)).count() == len(
        WORKED_EXAMPLE
    )
    publishing.merge_delivery(shaky, 1, f"{tmp_path}/monthly")
    means_df = publishing.read_monthly_means(spark, f"{tmp_path}/monthly")
    assert_rows(means_df.drop("deliveries", "last_delivery"), WORKED_MONTHLY_MEANS)


def test_retried_task_writes_complete_file(spark, tmp_path):
    def write_zip(file, rows):
        with zipfile.ZipFile(file, "w") as archive:
            for (row_id,) in rows:
                archive.writestr(str(row_id), b"")
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("executor lost")

    write_files(
        spark.range(3).withColumn("target", lit("a.zip")),
        str(tmp_path),
        ["id"],
        write_zip,
    )
    assert {path.name: list(unzip(path)) for path in tmp_path.iterdir()} == {
        "a.zip": ["0", "1", "2"]
    }
