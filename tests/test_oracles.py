"""Spark queries against their DuckDB reference SQL on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from nextoffer.plans import popularity_jobs, profiling_jobs, transition_jobs
from nextoffer.plans.oracles import oracle_queries

QUERIES = {
    "dataset_overview": profiling_jobs.dataset_overview,
    "monthly_coverage": profiling_jobs.monthly_coverage,
    "customer_history": profiling_jobs.customer_history,
    "consistency_checks": profiling_jobs.consistency_checks,
    "signup_cohorts": profiling_jobs.signup_cohorts,
    "popularity_prior": popularity_jobs.popularity_prior,
    "monthly_prevalence": profiling_jobs.monthly_prevalence,
    "portfolio_sizes": profiling_jobs.portfolio_sizes,
    "split_summary": popularity_jobs.split_summary,
    "target_prevalence": popularity_jobs.target_prevalence,
    "pair_summary": transition_jobs.pair_summary,
    "monthly_missing_rates": profiling_jobs.monthly_missing_rates,
    "date_summary": profiling_jobs.date_summary,
    "monthly_transitions": transition_jobs.monthly_transitions,
    "monthly_addition_rates": transition_jobs.monthly_addition_rates,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("customer_snapshots", "products", "api_requests", "prediction_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(oracle_queries()[name]).fetchall())
    got = sorted(tuple(_norm(v) for v in r) for r in QUERIES[name](spark, folder).collect())
    assert got == want
