"""Physical plans: pruning, pushdown, partial aggregation, no Python in batch jobs."""

import os

import pytest

from corpuslog.plans import archives, outputs, text, visitors, weblog


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [weblog.ip_count_job, weblog.top_404_paths, weblog.daily_traffic,
                                 text.word_count_job, text.avg_word_length_job,
                                 outputs.merge_counts, weblog.parse_access_log])
def test_batch_jobs_stay_in_the_jvm(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not any(n in plan for n in PYTHON_NODES)


def test_archive_reader_is_the_python_step(spark, sf):
    assert "MapInPandas" in _plan(archives.corpus_archive_load(spark, sf))


def test_counts_combine_before_the_shuffle(spark, sf):
    plan = _plan(weblog.ip_count_job(spark, sf))
    assert "partial_count" in plan
    plan = _plan(text.word_count_job(spark, sf))
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(weblog.ip_count_job(spark, sf))
    assert "ReadSchema: struct<file_name:string,byte_offset:bigint,line:string>" in plan


def test_bucket_filter_reaches_the_scan(spark, sf):
    plan = _plan(outputs.read_results(spark, sf, bucket=3))
    assert "PushedFilters: [IsNotNull(part_file), EqualTo(part_file,part-r-00003)]" in plan


@pytest.mark.parametrize("job", [weblog.top_ips_sql, weblog.status_distribution_sql, outputs.merge_counts, outputs.read_results,
                                 weblog.dedupe_redelivered_lines, text.corpus_member_stats, weblog.parse_access_log])
def test_repeats_are_dropped_by_hashing(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_runs_are_compared_without_a_join(spark, sf):
    assert "Join" not in _plan(outputs.compare_runs(spark, sf))


def test_reports_leave_the_views_of_a_session_alone(spark, sf):
    before = {t.name for t in spark.catalog.listTables()}
    text.top_words_sql(spark, sf).collect()
    weblog.top_ips_sql(spark, sf).collect()
    assert {t.name for t in spark.catalog.listTables()} == before


def test_top_k_is_not_a_full_sort(spark, sf):
    assert "TakeOrderedAndProject" in _plan(weblog.top_clients_raw(spark, sf))


def test_per_group_top_k_is_cut_before_the_shuffle(spark, sf):
    assert "WindowGroupLimit" in _plan(text.top_words_by_corpus(spark, sf))


def test_visits_shuffle_requests_once_and_half_hours_once(spark, sf):
    assert _plan(visitors.client_visits(spark, sf)).count("Exchange hashpartitioning") == 2
