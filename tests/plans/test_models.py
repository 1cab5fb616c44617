"""Tests for fitted models against exact solutions and held-out rows, using synthetic data."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from linemill.operators.clustering import assign_ntiles, k_means
from linemill.plans.citations import network, suggestions
from linemill.plans.people import salaries
from linemill.plans.text import classifier, themes
from linemill.plans.weather import climate, forecast
from linemill.plans.weather.observations import (
    parse_hourly_temperatures,
    parse_station_temperatures,
)
from linemill.runtime.session import create_local_dataframe
from tests.support import (
    create_lines_df,
    collect_sorted_rows,
    make_weather_line,
    write_data_folder,
)

MALFORMED_LINES = [None, "", " ", "# remark"]
TOPICS = ["ants", "bees", "cats"]


def weather_lines(spark, series):
    files = {
        f"w/hrly_{station:05}.txt": [
            *(make_weather_line(*point) for point in points),
            *MALFORMED_LINES,
        ]
        for station, points in enumerate(series)
    }
    return create_lines_df(spark, files)


def test_warming_trend_matches_least_squares_fit(spark):
    rng = np.random.default_rng(9)
    hours = rng.choice(np.arange(-50_000, 200_000), 400, replace=False)
    t = hours / 8766
    values = np.rint(
        80 + 0.7 * t + 90 * np.sin(math.tau * t + 1) + rng.normal(0, 20, len(t))
    )
    points = [
        (datetime(2000, 1, 1) + timedelta(hours=int(hour)), int(value))
        for hour, value in zip(hours, values, strict=True)
    ]
    too_few_years = [point for point in points if 2000 <= point[0].year < 2004]
    too_few_months = [point for point in points if point[0].month <= 5]
    lines = weather_lines(
        spark, [[(points[0][0], 999), *points], too_few_years, too_few_months]
    )

    design_matrix = np.column_stack(
        [np.ones(len(t)), t, np.sin(math.tau * t), np.cos(math.tau * t)]
    )
    _, slope, sin_coef, cos_coef = np.linalg.lstsq(design_matrix, values)[0]
    [(station, hour_count, *fit)] = collect_sorted_rows(
        climate.fit_warming_trends(parse_hourly_temperatures(lines))
    )
    assert (station, hour_count) == ("00000", 400)
    assert fit == pytest.approx([10 * slope, math.hypot(sin_coef, cos_coef)], rel=1e-9)


def test_climate_clusters_converge_and_are_no_worse_than_ntile_baseline(spark):
    rng = random.Random(10)
    values = [[rng.randint(-200, 300) for _ in range(1 + n % 3)] for n in range(41)]
    series = [
        [(datetime(2000, 1, 1), value) for value in readings] for readings in values
    ]
    rows = collect_sorted_rows(
        climate.cluster_stations_by_climate(
            parse_station_temperatures(weather_lines(spark, series))
        )
    )
    points = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert points == pytest.approx(
        np.array([(np.mean(readings), np.std(readings)) for readings in values])
    )

    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    buckets = np.array_split(points[points[:, 0].argsort(kind="stable")], 4)
    assert (assigned_distances**2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
    )


@pytest.mark.parametrize(
    ("values", "sizes"),
    [([0.1] * 20 + [1.0, 2.0, 3.0], [1, 1, 1, 20]), ([5.0, 5.0, 7.0], [1, 2])],
)
def test_k_means_maximizes_non_empty_clusters(spark, values, sizes):
    points = create_local_dataframe(spark, list(enumerate(values)), "id int, x double")
    clustered_df = k_means(
        assign_ntiles(points, ["x", "id"], 4, "cluster"), ["x"], "cluster", 4
    )
    assert (
        sorted(Counter(row.cluster for row in clustered_df.collect()).values()) == sizes
    )


def generate_daily_cycle(seed):
    rng = random.Random(seed)
    start = datetime(2017, 12, 1)
    return [
        (
            start + timedelta(hours=n),
            round(50 * math.sin(math.tau * n / 24) + rng.gauss(0, 3)),
        )
        for n in range(1500)
        if n % 97
    ]


def test_forecasts_beat_persistence_baseline_without_data_leakage(spark):
    def collect_forecasts(series):
        hourly_df = parse_hourly_temperatures(weather_lines(spark, series))
        return collect_sorted_rows(forecast.forecast_held_out_years(hourly_df))

    first_series = generate_daily_cycle(1)
    second_series = generate_daily_cycle(2)
    rows = collect_forecasts([first_series, second_series])
    value_by_time = dict(first_series)
    hour = timedelta(hours=1)
    assert [row[1:4] for row in rows if row[0] == "00000"] == [
        (time, value, value_by_time[time - hour])
        for time, value in first_series
        if time.year >= 2018 and time - hour in value_by_time
    ]
    actual, previous, predicted = np.array([row[2:] for row in rows]).T
    assert np.abs(predicted - actual).mean() < 0.5 * np.abs(previous - actual).mean()

    perturbed_rows = collect_forecasts(
        [first_series, [*second_series[:-1], (second_series[-1][0], 999)]]
    )
    assert [row[4] for row in perturbed_rows] == pytest.approx(predicted)


def test_pay_estimates_beat_mean_baseline_on_held_out_adverts(spark):
    rng = random.Random(11)
    lines = [
        *MALFORMED_LINES,
        "unseen unheard-of 10-20k",
        "r1 e1 9-3k",
        "r1 e1 1-5000k",
    ]
    for _ in range(2000):
        role, level = rng.randrange(20), rng.randrange(4)
        min_pay = round((8 + role) * (1 + level) * rng.uniform(0.9, 1.1))
        lines.append(f"r{role} e{level} {min_pay}-{min_pay + 4}k")
    adverts = salaries.parse_adverts(create_lines_df(spark, lines))
    held_out = salaries.predict_held_out_pay(adverts).toPandas()

    assert sorted(held_out.line_id) == list(range(5, len(lines) + 1, 5))
    assert np.isfinite(held_out.estimate).all()
    assert (held_out.groupby(["job_role", "experience"]).estimate.nunique() == 1).all()
    mae = (held_out.estimate - held_out.pay).abs().mean()
    assert mae < 0.25 * (held_out.pay.mean() - held_out.pay).abs().mean()


def generate_topic_files():
    """Generate 40 files per topic, using a separate 30-word vocabulary for each topic."""
    rng = random.Random(12)

    def generate_line(topic):
        return " ".join(f"The {topic}{rng.randrange(30)}," for _ in range(8))

    return {
        f"texts/{topic}/{file_index}.txt": [
            generate_line(topic),
            None,
            generate_line(topic),
        ]
        for topic in TOPICS
        for file_index in range(40)
    }


def test_classifier_predicts_topics_of_held_out_files(spark, at_any_size):
    files = generate_topic_files() | {
        "texts/bees/extra": MALFORMED_LINES,
        "texts/cats/wordless": [None],
    }
    rows = classifier.classify_held_out_files(create_lines_df(spark, files)).collect()
    assert len(rows) == 25
    misclassified = [tuple(row) for row in rows if row.predicted_topic != row.topic]
    assert misclassified == [("texts/cats", "wordless", "cats", "bees")]


def test_classifier_predicts_null_without_training_files(spark):
    lines = create_lines_df(spark, {"ants/a": ["x"]}, first_id=5)
    assert collect_sorted_rows(classifier.classify_held_out_files(lines)) == [
        ("ants", "a", "ants", None)
    ]


def test_detects_mislabelled_file(spark):
    files = generate_topic_files() | {"texts/cats/wordless": [None, ""]}
    files["texts/cats/stray.txt"] = files.pop("texts/ants/3.txt")
    mislabelled_df = classifier.find_mislabelled_files(create_lines_df(spark, files))
    assert collect_sorted_rows(mislabelled_df.drop("margin")) == [
        ("texts/cats", "stray.txt", "cats", "ants")
    ]
    assert mislabelled_df.first().margin > 5


def test_topic_model_recovers_topics_without_labels(spark, tmp_path):
    files = generate_topic_files() | {"texts/none/wordless": [None, "..."]}
    data_dir = write_data_folder(tmp_path, {"text_lines": files})
    topic_distributions = themes.corpus_topic_model(spark, data_dir).toPandas()
    weights_by_file = topic_distributions.groupby(["folder", "file_name"]).share
    assert weights_by_file.sum().tolist() == pytest.approx([1.0] * len(files))

    dominant_topics = topic_distributions.loc[weights_by_file.idxmax()].query(
        "file_name != 'wordless'"
    )
    topic_matches = [
        all(row.folder.endswith(word[:4]) for word in row.leading_words.split())
        for row in dominant_topics.itertuples()
    ]
    assert np.mean(topic_matches) > 0.9


def test_topic_model_handles_words_with_high_document_frequency(spark):
    rng = random.Random(3)
    files = {
        f"{group}/{file_index}": [
            " ".join(f"{group}{rng.randrange(20)}" for _ in range(150))
        ]
        for group in "abc"
        for file_index in range(40)
    }
    topic_distributions = themes.discover_themes(
        create_lines_df(spark, files), own_slots=45
    ).mixes.toPandas()
    dominant_topics = topic_distributions.loc[
        topic_distributions.groupby(["folder", "file_name"]).share.idxmax()
    ]
    assert dominant_topics.groupby("theme").folder.nunique().max() == 1


def generate_clustered_citations():
    """Generate citations where each patent cites five of the eight core patents in its cluster."""
    rng = random.Random(13)
    return [
        f"{patent},{100 * (patent % 20 + 1) + cited_offset}"
        for patent in range(5000, 5400)
        for cited_offset in rng.sample(range(8), 5)
    ]


def test_suggestions_are_earlier_uncited_patents_in_same_cluster(spark, tmp_path):
    citations = generate_clustered_citations()
    data_dir = write_data_folder(
        tmp_path, {"citation_lines": {"c/a": citations + MALFORMED_LINES}}
    )
    rows = collect_sorted_rows(suggestions.citation_suggestions(spark, data_dir))
    assert len(rows) == 400 * 3
    for patent, _, suggested, score in rows:
        assert f"{patent},{suggested}" not in citations and 0 < score < 1
        assert suggested // 100 == patent % 20 + 1


def test_suggestions_have_high_recall_on_held_out_citations(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"citation_lines": {"c/a": generate_clustered_citations()}}
    )
    rows = collect_sorted_rows(suggestions.citation_suggestion_recall(spark, data_dir))
    assert [row[0] for row in rows] == [1, 2, 3, 4, 5]
    _, held_out_count, model_recall, most_cited_recall = rows[-1]
    assert held_out_count > 150 and model_recall > 0.9 and most_cited_recall < 0.1


def test_suggests_citations_via_patent_with_high_out_degree(spark):
    edges = create_local_dataframe(
        spark, [(200, 100), *((100, n) for n in range(21))], "src long, dst long"
    )
    assert suggestions.suggest_citations(edges).where("patent = 200").count() == 5


def test_baseline_suggests_only_earlier_uncited_patents(spark):
    rng = random.Random(4)
    pairs = {(rng.randrange(900), rng.randrange(900)) for _ in range(3000)}
    in_degrees = Counter(dst for _, dst in pairs)
    ranking = sorted(in_degrees, key=lambda dst: (-in_degrees[dst], dst))
    expected = []
    for src in sorted({src for src, _ in pairs}):
        eligible = [dst for dst in ranking if dst < src and (src, dst) not in pairs]
        expected += [
            (src, *ranked_patent) for ranked_patent in enumerate(eligible[:3], start=1)
        ]
    edges = create_local_dataframe(spark, list(pairs), "src long, dst long")
    assert (
        collect_sorted_rows(suggestions.suggest_most_cited(edges, edges, 3)) == expected
    )


@pytest.mark.parametrize("folder", ["empty_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "report",
    [
        climate.station_warming_trend,
        climate.station_climate_clusters,
        forecast.next_hour_temperature_model,
        salaries.salary_estimate_model,
        classifier.file_topic_classifier,
        classifier.misfiled_text_files,
        themes.corpus_topic_model,
        network.citation_pagerank,
        network.citation_hubs_authorities,
        network.citation_components,
        network.citation_communities,
        suggestions.citation_suggestions,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_return_finite_values_with_insufficient_data(
    spark, request, report, folder
):
    rows = report(spark, request.getfixturevalue(folder)).collect()
    assert folder == "awkward_dir" or not rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
