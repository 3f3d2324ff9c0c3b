"""Tests that corpus jobs with exact results return the same rows and types as their reference SQL."""

import pytest

from tests.support import assert_matches_sql
from tierworks.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.deduplicated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.near_duplicate_groups: queries_sql.SIMILARITY_COMPONENTS_SQL,
    queries.exact_duplicates: queries_sql.EXACT_DEDUP_SQL,
    queries.nearest_vectors: queries_sql.TOP_INNER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir).toArrow(), REFERENCE_SQL[job], sample_dir)
