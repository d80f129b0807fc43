"""Each batch job against its DuckDB statement, on the sf0.01 and odd tables."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from corpuslog.plans import comparison, feed, outputs, text, visitors, vocabulary, weblog

CASES = [
    (weblog.ip_count_job, weblog.CLIENT_REQUEST_COUNTS_DUCKDB),
    (weblog.ip_count_combiner_job, weblog.CLIENT_REQUEST_COUNTS_DUCKDB),
    (weblog.ip_month_count_job, weblog.CLIENT_MONTH_COUNTS_DUCKDB),
    (weblog.ip_octet_count_job, weblog.CLIENT_OCTET_COUNTS_DUCKDB),
    (weblog.parse_access_log, weblog.PARSED_ACCESS_LOG_DUCKDB),
    (weblog.top_ips_sql, weblog.TOP_CLIENTS_PARSED_DUCKDB),
    (weblog.status_distribution_sql, weblog.STATUS_TOTALS_DUCKDB),
    (weblog.top_404_sql, weblog.TOP_404_PAIRS_DUCKDB),
    (weblog.status_distribution_common, weblog.STATUS_TOTALS_COMMON_DUCKDB),
    (weblog.top_clients_raw, weblog.TOP_CLIENTS_RAW_DUCKDB),
    (weblog.requests_by_month_status, weblog.MONTH_STATUS_COUNTS_DUCKDB),
    (weblog.client_error_rates, weblog.CLIENT_ERROR_RATES_DUCKDB),
    (weblog.bytes_by_client, weblog.CLIENT_BYTES_DUCKDB),
    (weblog.top_paths, weblog.TOP_PATHS_DUCKDB),
    (weblog.top_404_paths, weblog.TOP_MISSING_PATHS_DUCKDB),
    (weblog.top_agents, weblog.TOP_AGENTS_DUCKDB),
    (weblog.top_referer_hosts, weblog.TOP_REFERER_HOSTS_DUCKDB),
    (weblog.hourly_traffic, weblog.HOURLY_TRAFFIC_DUCKDB),
    (weblog.daily_traffic, weblog.DAILY_TRAFFIC_DUCKDB),
    (weblog.distinct_clients_by_month, weblog.MONTHLY_DISTINCT_CLIENTS_DUCKDB),
    (weblog.subnet_counts, weblog.SUBNET_COUNTS_DUCKDB),
    (weblog.bucket_load_report, weblog.BUCKET_LOAD_DUCKDB),
    (weblog.preview_buckets, weblog.PREVIEW_MONTH_BUCKETS_DUCKDB),
    (weblog.malformed_log_lines, weblog.MALFORMED_LINES_DUCKDB),
    (weblog.log_quality_by_file, weblog.FILE_QUALITY_DUCKDB),
    (weblog.late_arrivals, weblog.LATE_LINES_DUCKDB),
    (weblog.dedupe_redelivered_lines, weblog.DEDUPED_LINES_DUCKDB),
    (weblog.client_ips, weblog.CLIENT_FIELDS_DUCKDB),
    (weblog.ip_months, weblog.CLIENT_MONTHS_DUCKDB),
    (text.word_count_job, text.TOKEN_COUNTS_DUCKDB),
    (text.avg_word_length_job, text.MEAN_WORD_LENGTH_DUCKDB),
    (text.avg_word_length_folded_job, text.MEAN_WORD_LENGTH_FOLDED_DUCKDB),
    (text.avg_word_length_by_corpus_job, text.MEAN_WORD_LENGTH_BY_CORPUS_DUCKDB),
    (text.top_words_sql, text.TOP_ALPHA_WORDS_DUCKDB),
    (text.top_words_raw, text.TOP_TOKEN_COUNTS_DUCKDB),
    (text.word_count_by_corpus, text.TOKEN_COUNTS_BY_CORPUS_DUCKDB),
    (text.tokens, text.TOKEN_ROWS_DUCKDB),
    (text.letter_words, text.LETTER_WORD_ROWS_DUCKDB),
    (text.alpha_words, text.ALPHA_WORD_ROWS_DUCKDB),
    (text.vocabulary_size_by_corpus, text.VOCABULARY_BY_CORPUS_DUCKDB),
    (text.top_words_by_corpus, text.TOP_ALPHA_WORDS_BY_CORPUS_DUCKDB),
    (text.word_length_histogram, text.WORD_LENGTH_HISTOGRAM_DUCKDB),
    (text.initial_letter_counts, text.INITIAL_LETTER_COUNTS_DUCKDB),
    (text.corpus_member_stats, text.MEMBER_STATS_DUCKDB),
    (text.corpus_only_words, text.WORDS_IN_ONE_CORPUS_DUCKDB),
    (outputs.merge_counts, outputs.MERGED_RUN_COUNTS_DUCKDB),
    (outputs.read_results, outputs.OUTPUT_LINES_DUCKDB),
    (outputs.ip_totals_upsert, outputs.CLIENT_TOTALS_UPSERT_DUCKDB),
    (outputs.compare_runs, outputs.RUN_COMPARISON_DUCKDB),
    (visitors.client_retention, visitors.CLIENT_RETENTION_DUCKDB),
    (vocabulary.word_index, vocabulary.WORD_INDEX_DUCKDB),
    (vocabulary.next_word_model, vocabulary.NEXT_WORDS_DUCKDB),
    (feed.missing_log_files, feed.MISSING_LOG_FILES_DUCKDB),
    (comparison.characteristic_words, comparison.CHARACTERISTIC_WORDS_DUCKDB),
    (comparison.similar_texts, comparison.SIMILAR_TEXTS_DUCKDB),
    (comparison.glossary_usage, comparison.GLOSSARY_USAGE_DUCKDB),
]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, np.ndarray)):
        return [int(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == datetime.time(0) else v
    return v


def _rows(pdf, cols):
    rows = [tuple(_norm(x) for x in r) for r in pdf[cols].itertuples(index=False)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, data_root, folder, job, statement):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir)
    cols = got.columns
    spark_rows = _rows(pd.DataFrame(got.collect(), columns=cols), cols)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["access_lines", "corpus_lines", "result_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    duck_rows = _rows(con.execute(statement).df(), cols)
    assert spark_rows == duck_rows
