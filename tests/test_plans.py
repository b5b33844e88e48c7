"""Physical plans: pruned scans, pushed filters, the checked broadcast of the
category dictionary, pre-aggregation before joins, and no Python in hot paths."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paysift.plans.parted_table import PartedTable, PaymentsById
from paysift.operators import dedupe
from paysift.sources.raw import SOURCE_ORDER, RawTables, shuffle_tasks, table_path
from paysift import queries
from paysift.operators import churn, loyalty


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_flagship_prunes_and_preaggregates(spark, root):
    plan = _formatted(queries.flagship_groups(spark, root))
    assert "ReadSchema: struct<client_id:bigint,amount:string,mcc:int>" in plan
    assert "PushedFilters: [IsNotNull(client_id)]" in plan
    assert "BroadcastHashJoin LeftOuter" in plan
    assert plan.count("partial_sum") >= 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_segment_filter_reaches_the_scan(spark, root):
    plan = _formatted(queries.marts.low_credit_high_income(queries.users_clean(spark, root)))
    assert "LessThan(credit_score,650)" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, root):
    plan = _formatted(queries.top_clients_per_category(spark, root))
    assert "WindowGroupLimit" in plan


def test_dedupe_combines_map_side(spark, root):
    plan = _formatted(queries.payments_deduped(spark, root))
    assert "partial_max_by" in plan


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_churn_training_reads_payments_once(spark):
    """The scores come from stored snapshots, not from the payments again."""
    as_of = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
    paid = spark.range(60).selectExpr("id % 6 client_id", "timestamp '2019-09-01' - make_dt_interval(cast(id * 9 as int)) date")
    assert "Aggregate" not in _optimized(churn.churn_scores(paid, spark.range(6), as_of))


def _before_shuffle(df) -> str:
    """What the plan does with payments between their scan and their first shuffle."""
    return re.split(r"FileScan parquet [^\n]*card_txns", _plan(df))[0].rsplit("Exchange", 1)[1]


def test_dedupe_holds_no_split_in_memory(spark, root):
    """Payments are sorted by id in shuffle partitions, not in whole input splits."""
    steps = _before_shuffle(queries.dedupe_transactions(spark, root))
    assert "Sort" not in steps and "Aggregate" not in steps


def test_recurring_payments_hold_no_split_in_memory(spark, root):
    steps = _before_shuffle(queries.recurring_payments(spark, root))
    assert "Sort" not in steps and "Aggregate" not in steps


def test_receipts_are_counted_after_the_shuffle(spark, root):
    assert "Aggregate" not in _before_shuffle(queries.reconcile_receipts(spark, root))


def test_labels_are_combined_after_the_shuffle(spark, root):
    """Labels are sorted by payment id in shuffle partitions, not in whole input splits."""
    steps = _plan(queries.labels(spark, root)).split("FileScan parquet")[0].rsplit("Exchange", 1)[1]
    assert "Sort" not in steps and "Aggregate" not in steps


def test_a_large_batch_is_merged_by_more_tasks(spark, tmp_path, monkeypatch):
    """Tasks grow in number with the id ranges of a batch, not in size."""
    plans = []
    monkeypatch.setattr(PartedTable, "replace", lambda table, rows, *_, **__: plans.append(_plan(rows)))
    place = F.struct(F.lit("a").alias("file"), F.lit(0).cast("bigint").alias("block"), F.col("id").alias("row"))
    PaymentsById(spark, str(tmp_path / "t"), "id bigint").merge(spark.range(0, 10 << 20, 1 << 20).select("id", place.alias(SOURCE_ORDER)), 0)
    assert re.search(r"hashpartitioning\(id_range[^)]*, 40\)", plans[0])


def test_a_large_table_is_shared_by_more_tasks(spark, root):
    """One row per id is picked by tasks that grow in number with the table, not in size."""
    path = table_path(root, "card_txns")
    assert shuffle_tasks(spark, path, task_bytes=1 << 40) is None
    tasks = shuffle_tasks(spark, path, task_bytes=1000)
    assert tasks > 8
    picked = dedupe.dedupe_latest(RawTables(spark, root).transactions(with_source_order=True), tasks=tasks)
    assert re.search(rf"hashpartitioning\(id[^)]*, {tasks}\)", _plan(picked))


def test_partitions_that_spark_merges_are_not_enough(spark, root):
    """Many small partitions would be merged into a few large ones, so the number of tasks is given."""
    path = table_path(root, "card_txns")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    tasks = shuffle_tasks(spark, path, task_bytes=1000)
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * tasks))
    try:
        assert shuffle_tasks(spark, path, task_bytes=1000) == tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_recurring_payments_move_once_to_as_many_tasks_as_given(spark):
    """All steps run where a customer's payments to a merchant were dealt to, so no task grows with the table."""
    paid = spark.range(9).selectExpr("id % 2 client_id", "id % 3 merchant_id", "timestamp_seconds(id) date", "1 amount")
    plan = _plan(loyalty.recurring_payments(paid, spark.range(2), tasks=40))
    assert re.findall(r"hashpartitioning\(([^)]*)\)", re.sub(r"#\d+L?", "", plan)) == ["client_id, merchant_id, 40"]
