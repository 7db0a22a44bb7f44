"""Check that every job with an exact result matches its reference SQL definition."""

from bellwether.cli import discover_jobs
from tests.support import assert_all_match_definitions


def test_jobs_match_sql_definitions_on_sample_tables(spark, subtests, sample_dir):
    assert_all_match_definitions(spark, subtests, discover_jobs().values(), sample_dir)


def test_jobs_match_sql_definitions_on_empty_tables(spark, subtests, empty_dir):
    assert_all_match_definitions(spark, subtests, discover_jobs().values(), empty_dir)
