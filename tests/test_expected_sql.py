"""Check that every query with a reference SQL implementation matches its result exactly."""

import pytest

from starload.catalog import snapshot_queries
from starload.expected_sql import GENERATED_IDS, expected_sql, has_expected_sql
from starload.session import temporary_settings
from tests.awkward import write_snapshot
from tests.building import LARGE_DATA_SETTINGS
from tests.comparing import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in snapshot_queries().items() if has_expected_sql(name)
}
STEP_QUERIES = snapshot_queries("steps")


def check(spark, folder, name):
    expected = run_sql(folder, expected_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, folder), expected, GENERATED_IDS.get(name))


@pytest.fixture(scope="module")
def on_the_sample(run_ahead, sample):
    return run_ahead(test_on_the_sample, lambda spark, name: check(spark, sample, name))


@pytest.fixture(scope="module")
def on_awkward_rows(run_ahead, tmp_path_factory):
    folder = write_snapshot(tmp_path_factory.mktemp("awkward"))

    def check_with_large_data_settings(spark, name):
        with temporary_settings(spark, LARGE_DATA_SETTINGS):
            check(spark, folder, name)

    return run_ahead(
        test_on_awkward_rows_handled_as_if_large, check_with_large_data_settings
    )


@pytest.mark.parametrize("name", QUERIES)
def test_on_the_sample(on_the_sample, name):
    on_the_sample[(name,)].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STEP_QUERIES])
def test_on_awkward_rows_handled_as_if_large(on_awkward_rows, name):
    on_awkward_rows[(name,)].result()
