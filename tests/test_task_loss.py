"""Tests that results remain complete and correct when running tasks are killed and retried."""

import pytest

from dbvitals.cli import all_jobs
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.sessions import killing_tasks


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name", ["full_diagnostic_run", "load_staged_orders", "lock_wait_roots"]
)
def test_jobs_recover_from_killed_tasks(cluster, odd_dir, name):
    job = all_jobs()[name]
    with killing_tasks(cluster) as killed_tasks:
        assert_same_rows(
            job(cluster, odd_dir), run_sql(get_reference_sql(job), odd_dir)
        )
    assert killed_tasks
