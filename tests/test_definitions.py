"""Tests that every job with a SQL definition returns exactly the same result as that query."""

import pytest

from casework.catalog import JOBS
from casework.definitions import build_sql_definition
from casework.operators.lineage import materialize_to_parquet
from tests.compare import assert_results_equal, run_reference_sql
from tests.plans import UNSCALABLE_OPERATORS, executed_plans

JOBS_WITH_SQL = [job for job in JOBS if build_sql_definition(job)]


@pytest.mark.parametrize("inputs", ["city_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, inputs):
    data_dir = request.getfixturevalue(inputs)
    expected = run_reference_sql(job, data_dir)
    with executed_plans(spark) as plans:
        assert_results_equal(job(spark, data_dir), expected)
    assert plans and not any(map(UNSCALABLE_OPERATORS.search, plans))


def test_captures_plans_upstream_of_materialization(spark):
    with executed_plans(spark) as plans:
        materialize_to_parquet(
            spark.range(2).crossJoin(spark.range(2).toDF("other"))
        ).collect()
    assert any(map(UNSCALABLE_OPERATORS.search, plans))
