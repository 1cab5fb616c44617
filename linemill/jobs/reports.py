"""Jobs that compute a report from a data directory and write it as a Parquet table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.registry import register
from linemill.plans.citations import counts, network, suggestions
from linemill.plans.files import inventory
from linemill.plans.numbers import statistics
from linemill.plans.people import exams, mail, salaries, social
from linemill.plans.stations import quality, reconcile
from linemill.plans.text import anagrams, classifier, themes, words
from linemill.plans.weather import climate, forecast, series, summaries
from linemill.sources.tables import write_table

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: tuple[Report, ...] = (
    inventory.source_file_inventory,
    words.term_frequency_by_file,
    words.file_keywords,
    words.word_cooccurrence,
    words.approx_frequent_words,
    anagrams.unlisted_word_anagrams,
    classifier.file_topic_classifier,
    classifier.misfiled_text_files,
    themes.corpus_topic_model,
    summaries.warmest_stations_by_region,
    summaries.approx_temperature_percentiles,
    summaries.yearly_record_temperatures,
    summaries.monthly_temperature_anomalies,
    summaries.region_year_temperature_totals,
    summaries.weather_measure_completeness,
    series.frost_spells,
    series.rolling_day_temperature,
    series.hourly_series_repair,
    climate.station_warming_trend,
    climate.station_climate_clusters,
    forecast.next_hour_temperature_model,
    reconcile.tagged_source_union,
    reconcile.registered_readings_filter,
    reconcile.station_feed_coverage,
    quality.station_register_changes,
    quality.reading_arrival_delays,
    quality.conflicting_readings,
    counts.most_cited_patents,
    counts.citation_count_histogram,
    counts.cocited_patent_pairs,
    counts.two_hop_citation_reach,
    network.citation_pagerank,
    network.citation_hubs_authorities,
    network.citation_components,
    network.citation_communities,
    network.citation_descendants,
    network.citation_chain_depth,
    suggestions.citation_suggestions,
    suggestions.citation_suggestion_recall,
    statistics.top_clicks_per_file,
    statistics.dept_amount_extremes,
    statistics.item_click_ranking,
    statistics.ordered_group_scan,
    statistics.approx_sort_split_points,
    mail.mail_provider_summary,
    salaries.salary_quartiles_by_experience,
    salaries.salary_estimate_model,
    social.top_accounts_per_metric,
    social.search_follower_correlation,
    exams.score_standings,
)


def _write_report(
    report: Report, spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    return write_table(report(spark, data_dir), output)


for _report in REPORTS:
    register(_report, partial(_write_report, _report))
