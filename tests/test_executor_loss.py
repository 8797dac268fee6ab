"""Check that results are unchanged when shuffle output is repeatedly lost, as on executor loss."""

import pytest

from rollbook.linkage.chains import patron_clusters
from rollbook.linkage.duckdb_sql import PATRON_CLUSTERS
from rollbook.plans.cycle import daily_cycle
from rollbook.plans.duckdb_sql import DAILY_CYCLE, EXPORT_REVIEW
from rollbook.plans.review import export_review
from rollbook.reports.duckdb_sql import REPEAT_GROUPS
from rollbook.reports.intake import repeat_groups
from rollbook.streaming.duckdb_sql import STREAM_REPEAT_ALERTS
from rollbook.streaming.signups import stream_repeat_alerts
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(daily_cycle, DAILY_CYCLE, id="numbers"),
        pytest.param(export_review, EXPORT_REVIEW, id="file order"),
        pytest.param(repeat_groups, REPEAT_GROUPS, id="hot groups"),
        pytest.param(patron_clusters, PATRON_CLUSTERS, id="node ids"),
        pytest.param(stream_repeat_alerts, STREAM_REPEAT_ALERTS, id="stream state"),
    ],
)
def test_query_matches_sql_after_shuffle_loss(
    spark, built_tables, as_if_large, failed_tasks, query, sql
):
    data_dir = str(built_tables / "awkward")
    for _ in range(10):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)
        if failed_tasks():
            return
    pytest.fail("no task ever missed its input")
