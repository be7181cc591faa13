import duckdb
import pytest

from stressledger.llm import definitions, jobs
from tests.comparison import assert_same_rows
from tests.llm.corpus import SCHEMAS

REFERENCE_QUERIES = {
    jobs.similar_documents: definitions.SIMILAR_DOCUMENTS_SQL,
    jobs.nearest_embeddings: definitions.NEAREST_EMBEDDINGS_SQL,
    jobs.archive_round_trip: definitions.ARCHIVED_PAYLOADS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_QUERIES[job]).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(job(spark, sample_dir), expected)
