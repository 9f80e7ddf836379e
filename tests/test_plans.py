"""Check physical plans for performance problems that would not show up on small test data."""

import re

import pytest
from pyspark.sql.functions import col

from smeltery.catalog import jobs
from smeltery.operators.joins import BROADCAST_LIMIT_SETTING
from smeltery.operators.merge import GroupUpsert
from smeltery.plans.bronze import classify_lines
from smeltery.plans.gold import denormalize_fact
from smeltery.plans.layers import Layers
from smeltery.reports.customers import compute_rfm_metrics
from smeltery.schemas import CUSTOMERS, SALES
from smeltery.session import create_child_session
from smeltery.sources.delimited import LineReader
from smeltery.sources.warehouse import Table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_file_load_scans_and_splits_once_without_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "sales.csv").write_text("header\n")
    plan = plan_of(classify_lines(LineReader(spark).read(str(tmp_path)), SALES))
    assert (plan.count("FileScan"), plan.count("split("), plan.count("Exchange")) == (
        1,
        1,
        0,
    )


def test_widest_file_load_codegen_stays_under_jit_limit(spark, tmp_path, plan_of):
    # The JVM does not JIT-compile methods over 8000 bytes, which makes a load several times slower.
    (tmp_path / "sales.csv").write_text("header\n")
    code = plan_of(
        classify_lines(LineReader(spark).read(str(tmp_path)), SALES), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_customers_are_partially_deduplicated_before_shuffle(
    spark, dirty_extract, plan_of
):
    plan = plan_of(Layers(spark, dirty_extract).silver(CUSTOMERS))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_small_dimensions_are_broadcast_without_shuffling_sales(
    spark, dirty_extract, plan_of
):
    plan = plan_of(Layers(spark, dirty_extract).star("customer_key", "category"))
    assert (
        plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan
    )
    assert "ReadSchema: struct<sls_prd_key:string,sls_cust_id:bigint>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "product_abc_classes",
        "customer_rfm_scores",
        "sales_cube",
        "fact_sales_point_in_time",
    ],
)
def test_large_inputs_avoid_single_partition_broadcast_cross_join_and_python_udfs(
    spark_at_scale, dirty_extract, plan_of, name
):
    plan = plan_of(jobs()[name](spark_at_scale, dirty_extract))
    assert not re.search("SinglePartition|Broadcast|Cartesian|EvalPython", plan)


@pytest.mark.parametrize(
    "name", ["sales_cube", "sales_reconciliation", "monthly_sales_trend"]
)
def test_sales_are_scanned_and_joined_once(
    spark_at_scale, dirty_extract, plan_of, name
):
    plan = plan_of(jobs()[name](spark_at_scale, dirty_extract))
    assert (
        plan.count("FileScan"),
        plan.count("SortMergeJoin"),
        plan.count("Expand"),
    ) == (1, 2, 0)


def test_rfm_aggregates_before_joining_large_customer_table(
    spark, dirty_extract, plan_of
):
    layers = Layers(
        create_child_session(spark, {BROADCAST_LIMIT_SETTING: "0"}), dirty_extract
    )
    plan = plan_of(compute_rfm_metrics(layers, layers.run_time.date()))
    assert plan.index("Join") < plan.index("Aggregate")


def test_snapshot_does_not_sort_gap_filled_months(
    spark, dirty_extract, plan_of, monkeypatch
):
    monkeypatch.setattr(Table, "replace", lambda table, df: df)
    plan = plan_of(jobs()["customer_monthly_snapshot"](spark, dirty_extract))
    assert not re.search("Sort|Window", plan[: plan.index("Generate")])


def assert_small_tasks(df):
    for name in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"):
        assert df.sparkSession.conf.get(f"spark.sql.{name}") == str(16 * 2**20)


def test_rfm_scores_use_small_partitions_without_changing_session_config(
    spark, empty_extract
):
    original_conf = spark.conf.getAll
    assert_small_tasks(jobs()["customer_rfm_scores"](spark, empty_extract))
    assert spark.conf.getAll == original_conf


def test_group_upsert_broadcasts_only_once(spark, plan_of):
    target_df, updates_df = (
        spark.range(9).selectExpr("id", f"{n} AS version") for n in (1, 2)
    )
    upsert = GroupUpsert(target_df, updates_df, "id", "version", col("id") % 2)
    assert plan_of(upsert.apply(target_df)).count("BroadcastExchange") == 1


def test_adhoc_sql_uses_small_partitions(spark, empty_extract):
    assert_small_tasks(jobs()["gold_adhoc_sql"](spark, empty_extract))


def test_quality_gate_uses_one_concurrent_writer_per_output(
    spark, empty_extract, monkeypatch
):
    writer_limits, original_stage = [], Table.stage

    def stage_spy(table, df, split_by):
        writer_limits.append(
            df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        return original_stage(table, df, split_by)

    monkeypatch.setattr(Table, "stage", stage_spy)
    jobs()["sales_quality_gate"](spark, empty_extract)
    assert writer_limits == ["3"]


def test_orphan_check_aggregates_sales_before_joining(spark, dirty_extract, plan_of):
    plan = plan_of(jobs()["check_fact_orphans"](spark, dirty_extract))
    assert re.findall("Join|partial_sum", plan) == ["Join", "partial_sum"] * 2


def test_sales_cube_uses_small_partitions(spark, empty_extract):
    assert_small_tasks(jobs()["sales_cube"](spark, empty_extract))


def test_monthly_sales_trend_uses_small_partitions(spark, empty_extract):
    assert_small_tasks(jobs()["monthly_sales_trend"](spark, empty_extract))
