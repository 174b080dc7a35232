import pytest

from meterbook.plans import usage_jobs as J
from meterbook.plans.sql import reference_sql

from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_spending_ranking_top_row_holds_the_largest_cost(spark, sf001):
    rows = J.spending_ranking(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["actual_cost"] >= b["actual_cost"] for a, b in zip(rows, rows[1:]))
    assert len({r["total_actual_cost"] for r in rows}) == 1


def test_more_rows_are_dealt_to_more_tasks(spark, sf0001):
    from meterbook.sources.ingest import accepted_usage
    from meterbook.sources.tables import read_table

    session = spark.newSession()
    for name, value in {"shuffle.partitions": "2", "adaptive.advisoryPartitionSizeInBytes": "1k", "adaptive.coalescePartitions.minPartitionSize": "1b"}.items():
        session.conf.set(f"spark.sql.{name}", value)
    usage = accepted_usage(read_table(session, sf0001, "usage_logs"))
    assert usage.select("id", "user_id").rdd.getNumPartitions() > 2
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1k"
