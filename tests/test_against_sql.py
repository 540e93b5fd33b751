"""Every query with SQL beside it returns the same rows as DuckDB running
that SQL, on the regular tables and on the odd ones (nulls, repeated rows,
repeated keys)."""

from __future__ import annotations

import os

import pytest

from linestats.plans import access_log, job_runs, ratings, sales, text_files
from tests.conftest import assert_same

CASES = [
    (text_files.lines, text_files.LINES_SQL),
    (text_files.tokens, text_files.TOKENS_SQL),
    (text_files.non_blank_lines, text_files.NON_BLANK_LINES_SQL),
    (text_files.line_audit, text_files.LINE_AUDIT_SQL),
    (text_files.word_counts, text_files.WORD_COUNTS_SQL),
    (text_files.word_counts_with_position, text_files.WORD_POSITIONS_SQL),
    (text_files.most_frequent_words, text_files.TOP_WORDS_SQL),
    (text_files.word_counts_by_file, text_files.WORDS_BY_FILE_SQL),
    (text_files.document_frequency, text_files.DOCUMENT_FREQUENCY_SQL),
    (text_files.file_snapshot, text_files.SNAPSHOT_SQL),
    (text_files.latest_word_counts, text_files.LATEST_WORD_COUNTS_SQL),
    (text_files.manifest, text_files.MANIFEST_SQL),
    (sales.parsed_sales, sales.PARSED_SALES_SQL),
    (sales.rejected_sales, sales.REJECTED_SALES_SQL),
    (sales.routed_sales, sales.ROUTED_SALES_SQL),
    (sales.brand_totals, sales.BRAND_TOTALS_SQL),
    (sales.brand_totals_ranked, sales.BRAND_TOTALS_RANKED_SQL),
    (sales.store_brand_totals, sales.STORE_TOTALS_SQL),
    (sales.daily_brand_totals, sales.DAILY_TOTALS_SQL),
    (sales.brand_totals_first_uploads, sales.FIRST_UPLOAD_TOTALS_SQL),
    (ratings.movie_keys, ratings.MOVIE_KEYS_SQL),
    (ratings.movie_key_counts, ratings.MOVIE_KEY_COUNTS_SQL),
    (ratings.top_movie_keys, ratings.TOP_MOVIE_KEYS_SQL),
    (ratings.field_profile, ratings.FIELD_PROFILE_SQL),
    (ratings.typed_ratings, ratings.TYPED_RATINGS_SQL),
    (ratings.movie_summary, ratings.MOVIE_SUMMARY_SQL),
    (ratings.similar_movies, ratings.SIMILAR_MOVIES_SQL),
    (access_log.user_agents, access_log.USER_AGENTS_SQL),
    (access_log.agent_attributes, access_log.AGENT_ATTRIBUTES_SQL),
    (access_log.browser_counts, access_log.BROWSER_COUNTS_SQL),
    (access_log.browser_counts_once, access_log.BROWSER_COUNTS_ONCE_SQL),
    (access_log.os_platform_counts, access_log.OS_PLATFORM_SQL),
    (access_log.engine_version_counts, access_log.ENGINE_VERSION_SQL),
    (access_log.lost_ranges, access_log.LOST_RANGES_SQL),
    (access_log.line_audit, access_log.LINE_AUDIT_SQL),
    (access_log.distinct_log, access_log.DISTINCT_LOG_SQL),
    (access_log.requests, access_log.REQUESTS_SQL),
    (access_log.quarantine_report, access_log.QUARANTINE_REPORT_SQL),
    (access_log.clients_per_browser, access_log.CLIENTS_PER_BROWSER_SQL),
    (access_log.browser_counts_by_day, access_log.BROWSER_BY_DAY_SQL),
    (access_log.error_share_by_browser, access_log.ERROR_SHARE_SQL),
    (access_log.hourly_requests, access_log.HOURLY_SQL),
    (access_log.top_clients, access_log.TOP_CLIENTS_SQL),
    (access_log.bytes_by_host, access_log.BYTES_BY_HOST_SQL),
    (access_log.browser_share_by_host, access_log.BROWSER_SHARE_SQL),
    (access_log.status_counts_by_day, access_log.STATUS_BY_DAY_SQL),
    (access_log.late_lines_by_collector, access_log.LATE_LINES_SQL),
    (access_log.client_sessions, access_log.SESSIONS_SQL),
    (access_log.entry_exit_pages, access_log.ENTRY_EXIT_SQL),
    (access_log.client_retention, access_log.RETENTION_SQL),
    (access_log.concurrent_visits, access_log.CONCURRENT_VISITS_SQL),
    (text_files.version_changes, text_files.VERSION_CHANGES_SQL),
    (job_runs.recommendations_written, ratings.RECOMMENDATIONS_SQL),
    (access_log.referral_edges, access_log.REFERRAL_EDGES_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__module__.split(".")[-1] + "." + q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, data_root, which, query, sql):
    tables = os.path.join(data_root, which)
    assert_same(query(spark, tables), sql, tables)
