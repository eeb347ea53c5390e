"""Compare each model with a simple baseline on held-out data and check for data leakage."""

import calendar
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from simtally import Tables
from simtally.history.facts import activation_facts, daily_counts
from simtally.models import predictions, seasonal, volumes
from simtally.models.prefixes import likeliest_label, probability_of, with_evidence
from simtally.models.profiles import SHARES, country_profile_clusters, refine_clusters
from simtally.models.sampling import audit_sample
from simtally.sources.files import materialize
from tests.support import bag, session_conf, run_sql

DAYS = np.arange(815)
FEED_IDS = "(SELECT DISTINCT sim_no FROM feeds WHERE market = 'EU' AND sim_no <> '')"


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, sample):
    return awkward_dir if request.param == "awkward" else sample


@pytest.fixture(scope="module")
def facts(spark, sample):
    return materialize(activation_facts(Tables.open(spark, sample)))


@pytest.fixture(scope="module")
def daily(sample):
    series = defaultdict(Counter)
    query = "SELECT market, country, activation_date, count(*) FROM facts GROUP BY ALL"
    for market, country, day, count in run_sql(sample, query):
        series[market, country][day] = count
    return series


def tables_from_facts(facts_df):
    return Tables(facts_df.sparkSession, {}.__getitem__, facts=facts_df)


def triple_activations_after(facts_df, cutoff):
    factor = when(col("activation_date") > cutoff, 3).otherwise(1)
    return tables_from_facts(
        facts_df.withColumn("activations", col("activations") * factor)
    )


def labels_by_prefix(source_dir, label_expr, prefix_length):
    """Return the label for each feed ID, and the labels of all other SIMs grouped by ID prefix."""
    rows = run_sql(
        source_dir,
        f"""
        SELECT sim_no, {label_expr}, sim_no IN {FEED_IDS}
        FROM (SELECT * FROM masters WHERE market = 'EU') FULL JOIN {FEED_IDS} USING (sim_no)
        WHERE sim_no <> '' GROUP BY sim_no""",
    )
    train_labels = defaultdict(list)
    for sim_no, label, in_feed in rows:
        if label is not None and not in_feed:
            train_labels[sim_no[:prefix_length]].append(label)
    return {sim_no: label for sim_no, label, in_feed in rows if in_feed}, train_labels


def mean_squared_error(pairs):
    return np.mean(
        [(y_true - y_pred) ** 2 for y_true, y_pred in pairs if y_true is not None]
    )


def test_country_imputation(spark, folder, sample):
    country_filter = "FILTER (trimmed_country NOT IN ('', 'Unknown'))"
    label_expr = f"if(count(DISTINCT trimmed_country) {country_filter} = 1, min(trimmed_country) {country_filter}, NULL)"
    feed_labels, train_labels = labels_by_prefix(folder, label_expr, 8)
    rows = predictions.country_imputation(spark, folder).collect()
    assert bag(row[:2] for row in rows) == bag(feed_labels.items())
    assert all(row.predicted_country and 0 < row.confidence <= 1 for row in rows)
    if folder == sample:
        baseline = {
            prefix: Counter(labels).most_common(1)[0][0]
            for prefix, labels in train_labels.items()
        }
        num_correct = sum(row.known_country == row.predicted_country for row in rows)
        assert num_correct > sum(
            country == baseline.get(sim_no[:8], "")
            for sim_no, country in feed_labels.items()
        )


def test_vcas_scoring(spark, folder, sample):
    label_expr = "bool_or(is_vcas) FILTER (group_name IS NOT NULL)"
    feed_labels, train_labels = labels_by_prefix(folder, label_expr, 9)
    rows = predictions.vcas_scoring(spark, folder).collect()
    assert bag(row[:2] for row in rows) == bag(feed_labels.items())
    assert all(0 <= row.vcas_probability <= 1 for row in rows)
    if folder == sample:
        baseline = {prefix: np.mean(labels) for prefix, labels in train_labels.items()}
        baseline_pairs = [
            (label, baseline.get(sim_no[:9], 0.15))
            for sim_no, label in feed_labels.items()
        ]
        assert mean_squared_error(row[1:] for row in rows) < mean_squared_error(
            baseline_pairs
        )


def test_vcas_scoring_has_no_target_leakage(spark):
    def score_sim(target_group):
        master_rows = [
            ("8901", "Peru", target_group),
            ("8902", "Peru", "TLSVCAS"),
            ("8903", "Peru", ""),
        ]
        tables = {
            "eu_feed": spark.createDataFrame([("8901", "")], ["iccid", "ga_date"]),
            "eu_master": spark.createDataFrame(
                master_rows, ["sim_no", "country", "group_name"]
            ),
        }
        return predictions.vcas_scoring(spark, tables).first()[1:]

    assert (score_sim("TLSVCAS"), score_sim("Retail")) == ((True, 0.5), (False, 0.5))


def test_country_imputation_retains_prefix_counts_for_rare_countries(spark):
    common_rows = [
        (f"{prefix}{suffix}", country, "")
        for prefix, country in enumerate("ABCDE", 1)
        for suffix in "1234"
    ]
    master_rows = [
        *common_rows,
        *((f"8900000{suffix}", "Rare", "") for suffix in "123"),
    ]
    tables = {
        "eu_feed": spark.createDataFrame([("89000009", "")], ["iccid", "ga_date"]),
        "eu_master": spark.createDataFrame(
            master_rows, ["sim_no", "country", "group_name"]
        ),
    }
    prediction = predictions.country_imputation(spark, tables).first()
    assert prediction[2:] == ("Rare", pytest.approx((3 + 2 * 3 / 25) / 5))


def test_evidence_size_does_not_grow_with_label_cardinality(spark):
    rare_rows = [(f"8900000{i}", f"rare {i}", False) for i in range(100, 300)]
    common_rows = [(f"77{i}", "common", False) for i in range(50)]
    neighbor_rows = [(f"890000099{i}", "near", False) for i in range(3)]
    sims_df = spark.createDataFrame(
        [*rare_rows, *common_rows, *neighbor_rows, ("8900000999", None, True)],
        "sim_no string, label string, is_target boolean",
    )

    def expected_probability(*label_counts):
        smoothed = 0
        for count, total in zip(label_counts, (253, 203, 3, 3), strict=True):
            smoothed = (count + 2 * smoothed) / (total + 2)
        return pytest.approx(smoothed)

    evidence, prediction = (
        with_evidence(sims_df).select("evidence", likeliest_label()).first()
    )
    assert [len(level.ranked) for level in evidence] == [2, 1, 1, 1]
    assert prediction == (expected_probability(3, 3, 3, 3), "near")

    label = lit("rare 100")
    evidence, probability = (
        with_evidence(sims_df, label).select("evidence", probability_of(label)).first()
    )
    assert [len(level.ranked) for level in evidence] == [1, 1, 0, 0]
    assert probability == expected_probability(1, 1, 0, 0)


def test_reactivation_propensity(spark, folder, sample):
    sims = run_sql(
        folder,
        """
        WITH dated AS (
            SELECT *, min(activation_date) OVER (PARTITION BY sim_no) AS first_date,
                   max(activation_date) OVER () - first_date AS age
            FROM histories WHERE market = 'EU' AND sim_no <> '' AND activation_date IS NOT NULL
        )
        SELECT sim_no, first_date,
               if(age >= 180, bool_or(activation_date - first_date BETWEEN 1 AND 180), NULL),
               min(group_label), age >= 360
        FROM dated LEFT JOIN eu_cards USING (sim_no) GROUP BY sim_no, first_date, age""",
    )
    rows = predictions.reactivation_propensity(spark, folder).collect()
    assert bag(row[:3] for row in rows) == bag(sim[:3] for sim in sims if not sim[4])
    assert all(0 < row.probability < 1 for row in rows)
    if folder == sample:
        train_labels = defaultdict(list)
        for _, _, reactivated, group, _ in filter(lambda sim: sim[4], sims):
            for key in {group, None}:
                train_labels[key].append(reactivated)
        baseline = {group: np.mean(labels) for group, labels in train_labels.items()}
        baseline_pairs = [
            (sim[2], baseline.get(sim[3], baseline[None])) for sim in sims if not sim[4]
        ]
        assert mean_squared_error(row[2:] for row in rows) <= 1.01 * mean_squared_error(
            baseline_pairs
        )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, facts, daily):
    rows = volumes.daily_volume_forecast(spark, tables_from_facts(facts)).collect()
    start = max(max(series) for series in daily.values()) - timedelta(days=27)
    forecast_dates = [start + timedelta(days=offset) for offset in range(28)]
    assert bag(row[:4] for row in rows) == bag(
        (*key, day, series[day])
        for key, series in daily.items()
        if min(series) < start
        for day in forecast_dates
    )

    def predict_seasonal_naive(row):
        return daily[row[:2]][
            start + timedelta(days=(row.forecast_date - start).days % 7 - 7)
        ]

    baseline_mse = mean_squared_error(
        (row.actual_count, predict_seasonal_naive(row)) for row in rows
    )
    assert mean_squared_error(row[3:] for row in rows) < 0.8 * baseline_mse

    perturbed_df = volumes.daily_volume_forecast(
        spark, triple_activations_after(facts, start - timedelta(days=1))
    )
    assert bag(perturbed_df.drop("actual_count")) == bag(
        (*row[:3], row[4]) for row in rows
    )


def test_projection_beats_run_rate_baseline_without_leakage(spark, facts, daily):
    latest_date = max(max(series) for series in daily.values())
    months = [latest_date.replace(day=1)]
    while len(months) < 7:
        months.append((months[-1] - timedelta(days=1)).replace(day=1))
    expected = []
    for key, series in daily.items():
        for month in months:
            counts = {
                day.day: n for day, n in series.items() if day.replace(day=1) == month
            }
            if mtd_count := sum(
                n for day, n in counts.items() if day <= latest_date.day
            ):
                month_total = None if month == months[0] else sum(counts.values())
                expected.append((*key, month, mtd_count, month_total))
    rows = volumes.month_end_projection(spark, tables_from_facts(facts)).collect()
    assert bag(row[:5] for row in rows) == bag(expected)
    assert all(row.projected_count >= row.mtd_count for row in rows)

    def project_run_rate(row):
        days_in_month = calendar.monthrange(
            row.month_start.year, row.month_start.month
        )[1]
        return row.mtd_count * days_in_month / min(latest_date.day, days_in_month)

    backtest_rows = [row for row in rows if row.actual_count is not None]
    abs_error = sum(
        abs(row.projected_count - row.actual_count) for row in backtest_rows
    )
    assert abs_error < sum(
        abs(project_run_rate(row) - row.actual_count) for row in backtest_rows
    )

    cutoff = months[3] + timedelta(days=latest_date.day - 1)
    perturbed_df = volumes.month_end_projection(
        spark, triple_activations_after(facts, cutoff)
    )
    assert bag(
        perturbed_df.where(col("month_start") <= cutoff).drop("actual_count")
    ) == bag((*row[:4], row[5]) for row in rows if row.month_start <= cutoff)


def simulate_counts(level, base_rate=40):
    seasonality = 1 + 0.35 * np.sin(DAYS / 58.13)
    trend = np.exp(DAYS / 2000)
    daily_factor = seasonality * trend * np.where(DAYS % 7 < 2, 0.5, 1.2)
    return (
        np.random.default_rng(5).poisson(base_rate * level * daily_factor).astype(float)
    )


def between(start, end, days=DAYS):
    return (days >= start) & (days < end)


@pytest.mark.parametrize(
    "level, shifts",
    [
        pytest.param(1, [], id="trend and season"),
        pytest.param(1 + 2 * between(300, 321), [], id="promotion"),
        pytest.param(1 + 2 * between(300, 342), [], id="long promotion"),
        pytest.param(1 - between(300, 310), [], id="outage"),
        pytest.param(1 - between(300, 350), [], id="long outage"),
        pytest.param(1 + 2 * between(150, 245, DAYS % 365), [], id="every summer"),
        pytest.param(1 + (DAYS >= 400), [400], id="doubling"),
        pytest.param(1 - 0.5 * (DAYS >= 600), [600], id="halving"),
        pytest.param(1 + (DAYS >= 250) + 2 * (DAYS >= 560), [250, 560], id="two rises"),
        pytest.param(between(200, 600), [200, 600], id="launch and withdrawal"),
        pytest.param(100 * (DAYS == 400), [], id="one batch"),
    ],
)
def test_detect_level_shifts(level, shifts):
    detected = seasonal.detect_level_shifts(simulate_counts(level), min_ratio=1.5)
    assert [shift.day for shift in detected] == pytest.approx(shifts, abs=2)


def test_level_shifts_report_date_and_kind(spark):
    start = date(2023, 1, 1)
    levels = {"Peru": 1, "Nepal": between(200, 600), "Chile": 1 + 2 * (DAYS >= 400)}
    rows = [("EU", "Peru", date(1970, 1, 1), 3)] + [
        ("EU", country, start + timedelta(days=offset), int(count))
        for country, level in levels.items()
        for offset, count in enumerate(simulate_counts(level))
        if count
    ]
    facts_df = spark.createDataFrame(
        rows, ["market", "country", "activation_date", "activations"]
    )
    detected = volumes.volume_level_shifts(spark, tables_from_facts(facts_df)).collect()
    assert sorted(
        (row.country, (row.shift_date - start).days, row.kind) for row in detected
    ) == [
        ("Chile", 400, "rise"),
        ("Nepal", 200, "launch"),
        ("Nepal", 600, "withdrawal"),
    ]


def test_outlier_dates_do_not_affect_level_shifts(spark, data_dir):
    daily_df = daily_counts(Tables.open(spark, data_dir / "sf0.1"))
    shifts = bag(volumes.volume_level_shifts(spark, tables_from_facts(daily_df)))
    assert len(shifts) == 6
    for day in (
        date(1970, 1, 1),
        date(2025, 4, 3),
        date(2025, 12, 3),
        date(2052, 3, 1),
    ):
        outlier_df = spark.createDataFrame([("EU", "Peru", day, 1)], daily_df.schema)
        assert (
            bag(
                volumes.volume_level_shifts(
                    spark, tables_from_facts(daily_df.union(outlier_df))
                )
            )
            == shifts
        )


def make_fact_tables(spark, *segments):
    rows = [
        ("EU", "Peru", start + timedelta(days=offset), int(count))
        for start, counts in segments
        for offset, count in enumerate(counts)
    ]
    return tables_from_facts(
        spark.createDataFrame(
            rows, ["market", "country", "activation_date", "activations"]
        )
    )


def test_detects_level_shifts_in_every_history_segment(spark):
    start_dates = (date(2015, 1, 1), date(2022, 1, 1))
    counts = simulate_counts(1 + 2 * (DAYS >= 400))
    shifts_df = volumes.volume_level_shifts(
        spark, make_fact_tables(spark, *((start, counts) for start in start_dates))
    )
    assert bag(shifts_df.select("shift_date")) == bag(
        (start + timedelta(days=400),) for start in start_dates
    )


def test_forecast_uses_old_facts_and_ignores_history_gaps(spark):
    def get_mean_forecast(*extra_segments):
        tables = make_fact_tables(
            spark, (date(2022, 1, 1), [100] * 1100), *extra_segments
        )
        return (
            volumes.daily_volume_forecast(spark, tables)
            .agg(avg("predicted_count"))
            .first()[0]
        )

    assert get_mean_forecast() == pytest.approx(100, rel=1e-4)
    assert get_mean_forecast((date(2022, 1, 1), [100] * 200)) < 99
    pre_gap_segments = (date(2020, 1, 1), [100] * 30), (date(1970, 1, 1), [3])
    assert get_mean_forecast(*pre_gap_segments) == pytest.approx(100, rel=1e-4)


@pytest.mark.parametrize(
    "past",
    [
        pytest.param(np.zeros(730), id="nothing"),
        pytest.param(1e9 * (DAYS == 814), id="one huge last day"),
        pytest.param(1.0 * (DAYS == 0), id="one old activation"),
        pytest.param(simulate_counts(DAYS >= 800, 1e6), id="just launched"),
        pytest.param(
            simulate_counts(np.maximum(DAYS - 805, 0) ** 2, 1e6), id="ramping up"
        ),
        pytest.param(simulate_counts(DAYS < 400, 1e6), id="withdrawn"),
    ],
)
def test_forecast_is_bounded_for_extreme_series(past):
    predicted = seasonal.forecast(past, 28)
    assert np.all((predicted >= 0) & (predicted <= 2 * past.max()))


def test_weekday_clusters_converge_and_are_independent_of_partitioning(
    spark, facts, daily
):
    clusters_df = country_profile_clusters(spark, tables_from_facts(facts))
    clusters_pdf = clusters_df.toPandas()
    eligible_series = {
        key: series for key, series in daily.items() if series.total() >= 50
    }
    assert bag(
        clusters_df.select("market", "country", "activations", "sun_share")
    ) == bag(
        (
            *key,
            s.total(),
            sum(n for day, n in s.items() if day.weekday() == 6) / s.total(),
        )
        for key, s in eligible_series.items()
    )
    centroids = clusters_pdf.groupby("cluster_no")[SHARES].mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    distances = np.linalg.norm(
        clusters_pdf[SHARES].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1) + 1) == list(clusters_pdf.cluster_no)
    assert distances.min(axis=1) == pytest.approx(
        clusters_pdf.centre_distance.to_numpy()
    )

    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert bag(
            country_profile_clusters(spark, tables_from_facts(facts.repartition(5)))
        ) == bag(clusters_df)


def test_fewer_profiles_than_clusters(spark):
    rows = [
        ("EU", country, date(2025, 3, day), 60)
        for country, day in [("a", 3), ("b", 10), ("c", 4)]
    ]
    facts_df = spark.createDataFrame(
        rows, ["market", "country", "activation_date", "activations"]
    )
    a, b, c = sorted(
        country_profile_clusters(spark, tables_from_facts(facts_df)).collect()
    )
    assert a.cluster_no == b.cluster_no == 3 - c.cluster_no


def test_refine_clusters_reinitializes_empty_clusters(spark):
    shares = [
        (monday, 1 - monday, 0.0, 0.0, 0.0, 0.0, 0.0)
        for monday in (0.0, 0.1, 0.5, 0.9, 1.0)
    ]
    bad_centroids = [[0.5] * 7, [9.0] * 7, [9.0] * 7]
    rows = sorted(
        refine_clusters(
            spark.createDataFrame(shares, SHARES), bad_centroids, 3
        ).collect()
    )
    assert {row.cluster_no for row in rows} == {1, 2, 3}
    assert [row.centre_distance**2 for row in rows] == pytest.approx(
        [0.005, 0.005, 0, 0.005, 0.005]
    )


def test_audit_sample_is_unbiased_and_deterministic(spark, folder):
    strata = defaultdict(list)
    query = "SELECT market, match_kind, row_id, sim_no, country FROM resolved_feeds"
    for row in sorted(run_sql(folder, query)):
        strata[row[:2]].append(row[2:])
    sampled_rows = sorted(audit_sample(spark, folder).collect())
    for stratum, population in strata.items():
        stratum_sample = [row for row in sampled_rows if row[:2] == stratum]
        assert [row.draw_no for row in stratum_sample] == list(
            range(1, min(25, len(population)) + 1)
        )
        assert {row.stratum_rows for row in stratum_sample} == {len(population)}
        ranks = [population.index(row[3:6]) for row in stratum_sample]
        assert ranks == sorted(set(ranks))
        assert 0.25 < (np.mean(ranks) + 0.5) / len(population) < 0.75

    tables = Tables.open(spark, folder)
    repartitioned_tables = tables.replacing(
        {"usa_feed": tables.raw("usa_feed").repartition(7)}
    )
    assert sorted(audit_sample(spark, repartitioned_tables).collect()) == sampled_rows
    assert sorted(audit_sample(spark, tables, seed=1).collect()) != sampled_rows
