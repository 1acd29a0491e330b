"""Physical plans keep the properties large inputs rely on.

Filters reach the Parquet scans, scans read only the columns a job needs, report plans
hold no Python, and no job pairs every row with every other row.
"""

from __future__ import annotations

import re

import pytest

from ordermill import jobs

BATCH_JOBS = [
    "prepared_order_lines", "clean_customer_names", "parse_order_dates", "round_profit", "check_not_empty",
    "check_not_null", "check_key_length", "check_unique_master_key", "quality_report", "key_length_profile",
    "null_profile", "source_repeat_summary", "order_file_checks", "order_file_novelty", "customers_missing_id",
    "orphan_keys", "dimension_key_fanout", "cleaned_name_collisions", "join_customer_left", "profit_by_year",
    "profit_by_year_category", "profit_by_customer", "profit_by_year_customer", "master_line_stats",
    "report_totals_agree", "enriched_orders", "late_line_impact", "products_missing_category",
    "join_product_left", "profit_bridge",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> dict[str, set[str]]:
    """Columns read per landed table, from the plan's file scans."""
    out: dict[str, set[str]] = {}
    for line in plan.splitlines():
        m = re.search(r"FileScan parquet \[([^\]]*)\].*Location: \w+\(\d+ paths\)\[[^\]]*/(\w+)\.parquet", line)
        if m:
            cols = {re.sub(r"#\d+L?$", "", c.strip()) for c in m.group(1).split(",")}
            out.setdefault(m.group(2), set()).update(cols)
    return out


def test_report_scans_are_pruned_and_filtered(spark, sf0001):
    plan = physical_plan(jobs.profit_by_year(spark, sf0001))
    read = scans(plan)
    assert read["customer_roster"] == {"customer_id", "customer_name", "country"}
    assert read["product_catalog"] == {"product_id", "category", "sub_category"}
    assert "source_file" not in read["order_feed"] and "landed_at" not in read["order_feed"]
    assert "PushedFilters: [IsNotNull(customer_id)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


DEDUP = re.compile(r"HashAggregate\(keys=\[[^\]]*(ship_mode|ShipMode)", re.IGNORECASE)


def test_max_only_jobs_skip_the_raw_order_deduplication(spark, sf0001):
    # Jobs that count lines must deduplicate raw records; the maximum never needs to.
    assert DEDUP.search(physical_plan(jobs.prepared_order_lines(spark, sf0001)))
    assert not DEDUP.search(physical_plan(jobs.profit_by_customer(spark, sf0001)))


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_job_pairs_all_rows_or_runs_python(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES), "Python runs on executors"
