"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from linefold.plans import activations, documents, events, files, layout, lists, pairs, text, withdrawals
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("row_count", text.row_count, text.ROW_COUNT_SQL),
    ("tokens_whitespace", text.tokens_whitespace_table, text.TOKENS_WHITESPACE_SQL),
    ("tokens_space", text.tokens_space_table, text.TOKENS_SPACE_SQL),
    ("tokens_nonempty", text.tokens_nonempty_table, text.TOKENS_NONEMPTY_SQL),
    ("explode_tokens", text.token_rows, text.TOKEN_ROWS_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("word_count_by_file", text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL),
    ("word_bigram_count", text.word_bigram_count, text.WORD_BIGRAM_COUNT_SQL),
    ("word_file_frequency", text.word_file_frequency, text.WORD_FILE_FREQUENCY_SQL),
    ("token_length_histogram", text.token_length_histogram, text.TOKEN_LENGTH_HISTOGRAM_SQL),
    ("top_words", text.top_words, text.TOP_WORDS_SQL),
    ("top_words_per_file", text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    ("file_text_profile", text.file_text_profile, text.FILE_TEXT_PROFILE_SQL),
    ("repeated_line_groups", text.repeated_line_groups, text.REPEATED_LINE_GROUPS_SQL),
    ("late_arrival_profile", text.late_arrival_profile, text.LATE_ARRIVAL_PROFILE_SQL),
    ("wordcount_whitespace_job", text.wordcount_whitespace_job, text.WORD_COUNT_SQL),
    ("wordcount_space_sharded_job", text.wordcount_space_sharded_job, text.SPACE_WORD_COUNT_SQL),
    ("wordcount_report_job", text.wordcount_report_job, text.WORDCOUNT_REPORT_SQL),
    ("wordcount_tuple_report_job", text.wordcount_tuple_report_job, text.WORDCOUNT_TUPLE_REPORT_SQL),
    ("cache_shared_result", text.cache_shared_result, text.CACHE_SHARED_RESULT_SQL),
    ("repartition_table", layout.repartition_table, layout.TEXT_LINES_SQL),
    ("device_retention", activations.device_retention, activations.DEVICE_RETENTION_SQL),
    ("event_value_by_type", events.event_value_by_type, events.EVENT_VALUE_BY_TYPE_SQL),
    ("event_sessions", events.event_sessions, events.EVENT_SESSIONS_SQL),
    ("rising_words_per_day", text.rising_words_per_day, text.RISING_WORDS_SQL),
    ("parse_pairs_strict", pairs.parse_pairs_strict, pairs.PARSE_PAIRS_STRICT_SQL),
    ("pair_composite_min_quarantined", pairs.pair_composite_min_quarantined, pairs.DISTINCT_KV_SQL),
    ("coalesce_table", layout.coalesce_table, layout.TEXT_LINES_SQL),
    ("redelivered_line_dedup", layout.redelivered_line_dedup, layout.FIRST_DELIVERIES_SQL),
    ("incremental_word_count_merge", layout.incremental_word_count_merge, text.WORD_COUNT_SQL),
    ("parse_pairs_lenient", pairs.parse_pairs_lenient, pairs.PARSE_PAIRS_LENIENT_SQL),
    ("pair_bad_line_report", pairs.pair_bad_line_report, pairs.PAIR_BAD_LINE_REPORT_SQL),
    ("sum_by_key", pairs.sum_by_key, pairs.SUM_BY_KEY_SQL),
    ("min_by_key", pairs.min_by_key, pairs.MIN_BY_KEY_SQL),
    ("group_values", pairs.group_values, pairs.GROUP_VALUES_SQL),
    ("aggregation_stats", pairs.aggregation_stats, pairs.AGGREGATION_STATS_SQL),
    ("count_by_bucket", pairs.count_by_bucket, pairs.COUNT_BY_BUCKET_SQL),
    ("flag_values_above", pairs.flag_values_above, pairs.FLAG_VALUES_ABOVE_SQL),
    ("pair_key_stats", pairs.pair_key_stats, pairs.PAIR_KEY_STATS_SQL),
    ("pair_repeat_counts", pairs.pair_repeat_counts, pairs.PAIR_REPEAT_COUNTS_SQL),
    ("pair_key_skew_report", pairs.pair_key_skew_report, pairs.PAIR_KEY_SKEW_REPORT_SQL),
    ("persist_then_release", pairs.persist_then_release, pairs.VALID_LINE_COUNT_SQL),
    ("checkpoint_result", pairs.checkpoint_result, pairs.ROWS_PER_KEY_SQL),
    ("bucket_flag_cache_checkpoint_job", pairs.bucket_flag_cache_checkpoint_job, pairs.BUCKET_FLAGS_SQL),
    ("secondary_sort_write", pairs.secondary_sort_write, pairs.VALID_KV_SQL),
    ("pair_sort_by_key_quarantined", pairs.pair_sort_by_key_quarantined, pairs.VALID_KV_SQL),
    ("pair_distinct_sorted_quarantined", pairs.pair_distinct_sorted_quarantined, pairs.DISTINCT_KV_SQL),
    ("pair_first_per_key_quarantined", pairs.pair_first_per_key_quarantined, pairs.FIRST_PER_KEY_SQL),
    ("withdraw_latest_state", withdrawals.withdraw_latest_state, withdrawals.LATEST_STATE_SQL),
    ("withdraw_totals_by_account", withdrawals.withdraw_totals_by_account, withdrawals.TOTALS_BY_ACCOUNT_SQL),
    ("withdraw_view_status_counts", withdrawals.withdraw_view_status_counts, withdrawals.STATUS_COUNTS_ORACLE_SQL),
    ("first_row_per_group", activations.first_row_per_group, activations.FIRST_ACTIVATION_SQL),
    ("parquet_checkpoint_reshape_job", activations.parquet_checkpoint_reshape_job, activations.ACTIVATIONS_SQL),
    ("list_last_element_job", lists.list_last_element_job, lists.LAST_ELEMENT_SQL),
    ("file_keywords", text.file_keywords, text.FILE_KEYWORDS_SQL),
    ("withdraw_history_job", withdrawals.withdraw_history_job, withdrawals.WITHDRAW_HISTORY_SQL),
    ("withdraw_last_activation_job", withdrawals.withdraw_last_activation_job, withdrawals.LAST_ACTIVATION_SQL),
    ("warehouse_run_audit_job", files.warehouse_run_audit_job, files.WAREHOUSE_RUN_AUDIT_SQL),
    ("directory_size_rollup", files.directory_size_rollup, files.DIRECTORY_SIZE_ROLLUP_SQL),
    ("small_file_candidates", files.small_file_candidates, files.SMALL_FILE_CANDIDATES_SQL),
    ("document_word_count", documents.document_word_count, documents.DOCUMENT_WORD_COUNT_SQL),
    ("document_word_count_by_language", documents.document_word_count_by_language,
     documents.DOCUMENT_WORD_COUNT_BY_LANGUAGE_SQL),
    ("document_word_count_space", documents.document_word_count_space, documents.DOCUMENT_WORD_COUNT_SPACE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    from tests.conftest import scale_dir

    folder = scale_dir(scale)
    assert_same_rows(query(spark, folder), duck_for(folder), sql)
