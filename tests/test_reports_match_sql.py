"""Check every job and report expressible in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from threading import get_ident

import pytest

from linemill.jobs import chains, ingest, numbers, people, stations, text, weather
from linemill.jobs import sql as job_sql
from linemill.plans.citations import counts, network
from linemill.plans.citations import sql as citation_sql
from linemill.plans.files import inventory
from linemill.plans.files import sql as file_sql
from linemill.plans.numbers import audit, statistics
from linemill.plans.numbers import sql as number_sql
from linemill.plans.people import exams, mail, salaries, social
from linemill.plans.people import sql as people_sql
from linemill.plans.stations import quality, reconcile
from linemill.plans.stations import sql as station_sql
from linemill.plans.text import anagrams, index, phrases, words
from linemill.plans.text import sql as text_sql
from linemill.plans.weather import climate, series, summaries, tables
from linemill.plans.weather import sql as weather_sql
from linemill.streaming import accounts, alerts, readings, totals
from linemill.streaming import sql as stream_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
    session_settings,
    written_plans,
)

SQL_BY_REPORT = {
    text.word_count_job: text_sql.WORD_COUNTS_SQL,
    text.inverted_index_job: job_sql.POSTING_LISTS_SQL,
    text.anagram_groups_job: job_sql.ANAGRAM_GROUPS_SQL,
    text.cited_by_lists_job: job_sql.CITED_BY_LISTS_SQL,
    text.word_length_profile_job: job_sql.WORD_LENGTH_PROFILE_SQL,
    people.salary_range_job: job_sql.SALARY_RANGES_SQL,
    people.mail_provider_routing_job: people_sql.ADDRESS_COUNTS_SQL,
    people.profile_metric_routing_job: job_sql.ROUTED_METRICS_SQL,
    people.top_scorer_by_age_band_job: job_sql.TOP_SCORERS_SQL,
    people.top_search_index_job: job_sql.MOST_SEARCHED_SQL,
    ingest.bulk_text_ingest_job: job_sql.INGESTED_FILES_SQL,
    ingest.ingested_file_lines: job_sql.INGESTED_LINES_SQL,
    weather.station_mean_temperature_job: job_sql.STATION_MEANS_SQL,
    weather.overall_mean_temperature_job: job_sql.OVERALL_MEAN_SQL,
    stations.station_lookup_join_job: job_sql.READINGS_WITH_LATEST_STATION_SQL,
    stations.station_many_to_many_join_job: job_sql.STATION_READING_PAIRS_SQL,
    stations.station_name_join_job: job_sql.NAMED_READINGS_SQL,
    stations.station_prefiltered_join_job: job_sql.STATION_READING_PAIRS_SQL,
    numbers.key_mean_job: job_sql.KEY_MEANS_SQL,
    numbers.dept_max_job: job_sql.DEPT_MAXIMA_SQL,
    numbers.top_clicks_job: job_sql.TOP_CLICKS_SQL,
    numbers.global_sort_job: job_sql.SORTED_SERIALS_SQL,
    numbers.secondary_sort_job: job_sql.SORTED_PAIRS_SQL,
    inventory.source_file_inventory: file_sql.FILE_INVENTORY_SQL,
    reconcile.tagged_source_union: station_sql.TAGGED_SOURCE_UNION_SQL,
    reconcile.registered_readings_filter: station_sql.REGISTERED_READINGS_SQL,
    reconcile.station_feed_coverage: station_sql.FEED_COVERAGE_SQL,
    quality.station_register_changes: station_sql.REGISTER_CHANGES_SQL,
    quality.reading_arrival_delays: station_sql.ARRIVAL_DELAYS_SQL,
    quality.conflicting_readings: station_sql.READING_CONFLICTS_SQL,
    audit.malformed_line_audit: number_sql.LINE_AUDIT_SQL,
    statistics.top_clicks_per_file: number_sql.TOP_CLICKS_PER_FILE_SQL,
    statistics.dept_amount_extremes: number_sql.AMOUNT_EXTREMES_SQL,
    statistics.ordered_group_scan: number_sql.GROUP_MEDIANS_AND_GAPS_SQL,
    statistics.item_click_ranking: number_sql.ITEM_CLICK_RANKING_SQL,
    mail.mail_provider_summary: people_sql.PROVIDER_SUMMARY_SQL,
    exams.score_delimited_export: people_sql.EXPORTED_RESULTS_SQL,
    exams.score_standings: people_sql.STANDINGS_SQL,
    salaries.salary_quartiles_by_experience: people_sql.PAY_QUARTILES_SQL,
    social.top_accounts_per_metric: people_sql.LEADING_ACCOUNTS_SQL,
    social.search_follower_correlation: people_sql.INTEREST_CORRELATION_SQL,
    tables.weather_typed_load: weather_sql.TYPED_OBSERVATIONS_SQL,
    tables.daily_station_summary: weather_sql.DAILY_SUMMARY_SQL,
    tables.weather_corrections_upsert: weather_sql.CORRECTED_TEMPERATURES_SQL,
    summaries.warmest_stations_by_region: weather_sql.WARMEST_STATIONS_SQL,
    summaries.yearly_record_temperatures: weather_sql.YEARLY_RECORDS_SQL,
    summaries.monthly_temperature_anomalies: weather_sql.MONTHLY_ANOMALIES_SQL,
    summaries.region_year_temperature_totals: weather_sql.REGION_YEAR_TOTALS_SQL,
    summaries.weather_measure_completeness: weather_sql.MEASURE_COMPLETENESS_SQL,
    series.frost_spells: weather_sql.FROST_SPELLS_SQL,
    series.rolling_day_temperature: weather_sql.ROLLING_DAY_SQL,
    series.hourly_series_repair: weather_sql.REPAIRED_SERIES_SQL,
    words.term_frequency_by_file: text_sql.TERM_FREQUENCIES_SQL,
    words.file_keywords: text_sql.FILE_KEYWORDS_SQL,
    words.word_cooccurrence: text_sql.WORD_COOCCURRENCE_SQL,
    index.ranked_file_search: text_sql.RANKED_FILE_SEARCH_SQL,
    phrases.phrase_search: text_sql.PHRASE_OCCURRENCES_SQL,
    anagrams.unlisted_word_anagrams: text_sql.UNLISTED_WORD_ANAGRAMS_SQL,
    counts.most_cited_patents: citation_sql.MOST_CITED_SQL,
    counts.citation_count_histogram: citation_sql.CITING_COUNT_HISTOGRAM_SQL,
    counts.cocited_patent_pairs: citation_sql.COCITED_PAIRS_SQL,
    counts.two_hop_citation_reach: citation_sql.TWO_HOP_REACH_SQL,
    network.citation_descendants: citation_sql.DESCENDANTS_SQL,
    network.citation_chain_depth: citation_sql.CHAIN_DEPTH_SQL,
    network.citation_pagerank: citation_sql.PAGE_RANK_SQL,
    network.citation_components: citation_sql.COMPONENTS_SQL,
    network.citation_hubs_authorities: citation_sql.HUBS_AND_AUTHORITIES_SQL,
    climate.station_warming_trend: weather_sql.WARMING_TRENDS_SQL,
    totals.stream_word_count: text_sql.WORD_COUNTS_SQL,
    totals.stream_station_mean: weather_sql.STATION_TOTALS_SQL,
    totals.stream_mail_routing: people_sql.ADDRESS_COUNTS_SQL,
    readings.stream_reading_enrichment: stream_sql.ENRICHED_READINGS_SQL,
    readings.stream_reading_windows: stream_sql.READING_WINDOWS_SQL,
    readings.stream_reading_dedup: stream_sql.DISTINCT_READINGS_SQL,
    readings.stream_station_sessions: stream_sql.STATION_SESSIONS_SQL,
    accounts.stream_profile_upsert: stream_sql.LATEST_PROFILES_SQL,
    accounts.stream_search_leaders: stream_sql.SEARCH_LEADERS_SQL,
    alerts.stream_temperature_alerts: stream_sql.TEMPERATURE_ALERTS_SQL,
    chains.chained_top_clicks: job_sql.CHAINED_TOP_CLICKS_SQL,
    ingest.file_store_restore_job: job_sql.STORED_BLOCKS_SQL,
    weather.reading_archive_job: job_sql.ARCHIVED_READINGS_SQL,
}

# Run the edge-case dataset through the query plans intended for very large data.
SETTINGS_BY_FOLDER = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}

SLOW_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.fixture(scope="module", params=SETTINGS_BY_FOLDER)
def comparisons(spark, request):
    """Map each selected report to a future that compares it with DuckDB on one dataset.

    On inputs this small, single-threaded query planning dominates, so comparisons run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_reports = dict.fromkeys(
        item.callspec.params["report"] for item in test_items
    )

    def check_report(report):
        result_df = report(spark, data_dir)
        assert_matches_sql(result_df, data_dir, SQL_BY_REPORT[report])
        plan_text = "".join(
            [get_physical_plan(result_df), *plans_by_thread.pop(get_ident(), [])]
        )
        assert not [operator for operator in SLOW_OPERATORS if operator in plan_text]

    settings_context = session_settings(spark, SETTINGS_BY_FOLDER[request.param])
    with settings_context, written_plans() as plans_by_thread, ThreadPoolExecutor(
        4
    ) as pool:
        yield {report: pool.submit(check_report, report) for report in selected_reports}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_rows_columns_and_types_match(comparisons, report):
    comparisons[report].result()
