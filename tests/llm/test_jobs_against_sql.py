"""Test jobs that have a SQL equivalent against their DuckDB reference queries."""

import pytest

from pigeonhole.llm import jobs, jobs_sql
from tests.support import assert_matches_sql, run_duckdb_sql

REFERENCE_SQL_BY_JOB = {
    jobs.embedding_near_dedup: jobs_sql.COSINE_COMPONENTS,
    jobs.exact_top_k_search: jobs_sql.HIGHEST_INNER_PRODUCTS,
    jobs.balanced_shards: jobs_sql.DOCUMENT_BYTES,
    jobs.curriculum_mix: jobs_sql.SOURCE_TARGETS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_shared_columns(spark, generated_dir, job):
    data_dir = str(generated_dir / "sf0.01")
    reference_columns = run_duckdb_sql(data_dir, REFERENCE_SQL_BY_JOB[job]).column_names
    assert_matches_sql(
        job(spark, data_dir).select(*reference_columns),
        data_dir,
        REFERENCE_SQL_BY_JOB[job],
    )
