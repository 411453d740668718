"""Every job that has reference SQL returns the rows the SQL returns."""

from __future__ import annotations

import pytest

from autotrail.plans import job_sql, jobs
from tests.oracle_compare import compare, duck

CASES = {
    "spec_counts": job_sql.SPEC_COUNTS_SQL,
    "model_counts": job_sql.MODEL_COUNTS_SQL,
    "models_per_make": job_sql.MODELS_PER_MAKE_SQL,
    "count_listings": job_sql.COUNT_LISTINGS_SQL,
    "rank_report": job_sql.RANK_REPORT_SQL,
    "price_history_report": job_sql.PRICE_HISTORY_REPORT_SQL,
    "join_history": job_sql.JOIN_HISTORY_SQL,
    "check_integrity": job_sql.CHECK_INTEGRITY_SQL,
    "scan_listings": job_sql.SCAN_LISTINGS_SQL,
    "compact_table": job_sql.COMPACT_TABLE_SQL,
    "evolve_listings_schema": job_sql.EVOLVE_LISTINGS_SCHEMA_SQL,
    "export_listings_json": job_sql.EXPORT_LISTINGS_JSON_SQL,
    "drop_keyless": job_sql.DROP_KEYLESS_SQL,
    "coerce_payload": job_sql.COERCE_PAYLOAD_SQL,
    "match_existing": job_sql.MATCH_EXISTING_SQL,
    "order_batches": job_sql.ORDER_BATCHES_SQL,
    "listing_id_from_url": job_sql.LISTING_ID_FROM_URL_SQL,
    "explode_features": job_sql.EXPLODE_FEATURES_SQL,
    "batch_timestamp": job_sql.BATCH_TIMESTAMP_SQL,
    "batch_name": job_sql.BATCH_NAME_SQL,
    "consume_once": job_sql.CONSUME_ONCE_SQL,
    "page_frontier": job_sql.PAGE_FRONTIER_SQL,
    "write_batch": job_sql.WRITE_BATCH_SQL,
    "carry_forward": job_sql.CARRY_FORWARD_SQL,
    "changed_columns": job_sql.CHANGED_COLUMNS_SQL,
    "classify_changes": job_sql.CLASSIFY_CHANGES_SQL,
    "merge_listings": job_sql.MERGE_LISTINGS_SQL,
    "build_history": job_sql.BUILD_HISTORY_SQL,
    "assign_history_ids": job_sql.ASSIGN_HISTORY_IDS_SQL,
    "load_batches": job_sql.LOAD_BATCHES_SQL,
    "resume_interrupted_load": job_sql.RESUME_INTERRUPTED_LOAD_SQL,
    "two_step_load": job_sql.TWO_STEP_LOAD_SQL,
    "load_summary": job_sql.LOAD_SUMMARY_SQL,
    "history_after_load": job_sql.HISTORY_AFTER_LOAD_SQL,
    "price_history_after_load": job_sql.PRICE_HISTORY_AFTER_LOAD_SQL,
    "apply_late_batch": job_sql.APPLY_LATE_BATCH_SQL,
    "time_to_sell": job_sql.TIME_TO_SELL_SQL,
    "search_listings": job_sql.SEARCH_LISTINGS_SQL,
}


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_small, con, name):
    df = getattr(jobs, name)(spark, sf_small)
    compare(df, con, CASES[name])


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["merge_listings", "classify_changes", "price_history_report",
                                  "explode_features", "order_batches", "assign_history_ids"])
def test_no_python_in_plans(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_only_the_page_pass_uses_python(spark, sf_small):
    from autotrail.operators import extract
    pages = extract.classified_pages(jobs._pages(spark, sf_small))
    plan = extract.union_feeds(pages)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInArrow")
