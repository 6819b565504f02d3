"""Check features against a pure-Python reference and evaluate model accuracy on the holdout set."""

import math
from collections import Counter
from random import Random
from statistics import correlation, fmean

import pytest

from offerlake import schemas
from offerlake.analytics.titles import canonical_job_titles
from offerlake.queries import market, models, streams
from tests.support.compare import (
    assert_same_rows,
    to_records,
    parametrize_queries,
    table,
    values,
)
from tests.support.plain_flow import get_current_offers, group_by, select_columns, tags
from tests.support.rows import create_df, make_offer, write_parquet

SALARY = "salary_equiv_monthly"
JOB_TYPE = "specialization_general"


def read_current_offers(data_dir):
    return get_current_offers(table(data_dir, "offer_history"))


def is_held_out(row):
    return row["offer_id"].endswith(("8", "9"))


def split(offers):
    return [row for row in offers if not is_held_out(row)], [
        row for row in offers if is_held_out(row)
    ]


def is_plausible_salary(salary):
    return salary is not None and 2_000 <= salary <= 200_000


def filter_plausible_salaries(offers):
    return [row for row in offers if is_plausible_salary(row[SALARY])]


def rmse(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def assert_beats_mean_baseline(predictions, train_labels, label_col, prediction_col):
    assert all(is_plausible_salary(row[prediction_col]) for row in predictions)
    if len(train_labels) >= 1000:
        train_mean = fmean(train_labels)
        assert rmse(
            row[prediction_col] - row[label_col] for row in predictions
        ) <= 0.75 * rmse(train_mean - row[label_col] for row in predictions)


def test_sample_is_large_enough_to_evaluate_accuracy(sample_dir):
    assert (
        len(split(filter_plausible_salaries(read_current_offers(sample_dir)))[0])
        >= 1200
    )


@parametrize_queries(models.offer_features)
def test_offer_features(result, data_dir):
    def extract_features(row):
        categorical_cols = (
            "contract_type",
            "work_schedule",
            "position_level",
            "work_mode",
            "location_city",
        )
        array_cols = ("technologies_required", "technologies_optional")
        return {f"{c}={row[c]}" for c in categorical_cols if row[c]} | {
            f"{c}={tag}" for c in array_cols for tag in tags(row, c)
        }

    offers = read_current_offers(data_dir)
    counts = Counter(
        feature for row in split(offers)[0] for feature in extract_features(row)
    )
    ranked = sorted((-n, feature) for feature, n in counts.items() if n >= 5)
    vocabulary = {feature: index for index, (_, feature) in enumerate(ranked)}
    expected = [
        {
            **select_columns(row, "offer_id", SALARY, JOB_TYPE),
            "is_held_out": is_held_out(row),
            "feature_ids": sorted(
                vocabulary[feature]
                for feature in extract_features(row) & vocabulary.keys()
            ),
            "n_unseen": len(extract_features(row) - vocabulary.keys()),
        }
        for row in offers
    ]
    assert_same_rows(result, expected)


@parametrize_queries(models.salary_model)
def test_salary_model(result, data_dir):
    train, holdout = split(filter_plausible_salaries(read_current_offers(data_dir)))
    assert values(result, "offer_id", "actual_salary") == sorted(
        (row["offer_id"], row[SALARY]) for row in holdout
    )
    assert_beats_mean_baseline(
        to_records(result),
        [row[SALARY] for row in train],
        "actual_salary",
        "predicted_salary",
    )


@parametrize_queries(models.salary_range_model)
def test_salary_range_model(result, data_dir):
    def to_monthly_range(row):
        multiplier, divisor = {"hour": (160, 1), "year": (1, 12)}.get(
            row["salary_period"], (1, 1)
        )
        low, high = (
            (row[name] or 0) * multiplier / divisor
            for name in ("salary_min", "salary_max")
        )
        return {"offer_id": row["offer_id"], "monthly_min": low, "monthly_max": high}

    ranges = map(to_monthly_range, read_current_offers(data_dir))
    train, holdout = split(
        [
            row
            for row in ranges
            if 2_000 <= row["monthly_min"] <= row["monthly_max"] <= 200_000
        ]
    )
    predictions = to_records(result)
    assert_same_rows(
        [
            select_columns(row, "offer_id", "monthly_min", "monthly_max")
            for row in predictions
        ],
        holdout,
    )
    assert all(row["predicted_min"] <= row["predicted_max"] for row in predictions)
    for bound in ("min", "max"):
        assert_beats_mean_baseline(
            predictions,
            [row[f"monthly_{bound}"] for row in train],
            f"monthly_{bound}",
            f"predicted_{bound}",
        )


@parametrize_queries(models.job_type_model)
def test_job_type_model(result, data_dir):
    train, holdout = split(
        [row for row in read_current_offers(data_dir) if row[JOB_TYPE] is not None]
    )
    label_counts = Counter(row[JOB_TYPE] for row in train)
    predictions = values(result, "offer_id", "actual_type", "predicted_type")
    assert [row[:2] for row in predictions] == sorted(
        (row["offer_id"], row[JOB_TYPE]) for row in holdout
    )
    assert all(predicted in label_counts for _, _, predicted in predictions)
    if len(train) >= 1000:
        baseline_accuracy = fmean(
            actual == max(label_counts, key=label_counts.get)
            for _, actual, _ in predictions
        )
        assert (
            fmean(actual == predicted for _, actual, predicted in predictions)
            >= baseline_accuracy + 0.3
        )


@parametrize_queries(models.fill_missing_labels)
def test_imputes_only_missing_labels(result, data_dir):
    offers = {row["offer_id"]: row for row in read_current_offers(data_dir)}
    labels = {row[JOB_TYPE] for row in offers.values()} - {None}
    actual = to_records(result)
    assert sorted(row["offer_id"] for row in actual) == sorted(offers)
    for row in actual:
        source_row = offers[row["offer_id"]]
        assert row["salary_estimated"] is not is_plausible_salary(source_row[SALARY])
        assert row["type_estimated"] is (source_row[JOB_TYPE] is None)
        assert is_plausible_salary(row["monthly_salary"]) and row["job_type"] in labels
        assert row["salary_estimated"] or row["monthly_salary"] == source_row[SALARY]
        assert row["type_estimated"] or row["job_type"] == source_row[JOB_TYPE]


@parametrize_queries(models.salary_model_backtest)
def test_backtest_trains_on_earlier_quarters_only(result, data_dir):
    def truncate_to_quarter(day):
        return day.replace(month=day.month - (day.month - 1) % 3, day=1)

    salaries = [
        (truncate_to_quarter(row["scrap_date"]), row[SALARY])
        for row in filter_plausible_salaries(read_current_offers(data_dir))
    ]
    actual = to_records(result)
    assert sorted(row["quarter_start"] for row in actual) == sorted(dict(salaries))[1:]
    for row in actual:
        train_salaries = [
            salary for start, salary in salaries if start < row["quarter_start"]
        ]
        test_salaries = [
            salary for start, salary in salaries if start == row["quarter_start"]
        ]
        assert (row["n_train"], row["n_test"]) == (
            len(train_salaries),
            len(test_salaries),
        )
        assert row["baseline_rmse"] == pytest.approx(
            rmse(salary - fmean(train_salaries) for salary in test_salaries)
        )
        assert row["model_rmse"] <= (
            0.75 * row["baseline_rmse"] if len(train_salaries) >= 1000 else 200_000
        )


@parametrize_queries(models.offer_segments)
def test_segments_depend_only_on_tags_and_reduce_variance(result, data_dir):
    assert_segments_reduce_variance(result, data_dir)


def assert_segments_reduce_variance(result, data_dir):
    def sum_squared_errors(rows):
        return sum(
            n - n * n / len(rows)
            for n in Counter(tag for row in rows for tag in row["tags"]).values()
        )

    tag_sets = {
        row["offer_id"]: frozenset(tags(row))
        for row in read_current_offers(data_dir)
        if tags(row)
    }
    assignments = [
        row | {"tags": tag_sets[row["offer_id"]]} for row in to_records(result)
    ]
    segments = group_by(assignments, "segment_no")
    assert sorted(row["offer_id"] for row in assignments) == sorted(tag_sets)
    assert set(segments) <= set(range(15))
    assert all(
        row["segment_size"] == len(segments[row["segment_no"]]) for row in assignments
    )
    assert len(group_by(assignments, "tags")) == len(
        group_by(assignments, "tags", "segment_no")
    )
    assert sum(map(sum_squared_errors, segments.values())) <= 0.9 * sum_squared_errors(
        assignments
    )


def test_streaming_predictions_beat_mean_baseline(spark, sample_dir):
    train_mean = fmean(
        row[SALARY]
        for row in split(filter_plausible_salaries(read_current_offers(sample_dir)))[0]
    )
    predictions = to_records(streams.stream_salary_scores(spark, sample_dir))
    assert len(predictions) == len(table(sample_dir, "enriched_offers"))
    mae = fmean(
        abs(row["predicted_salary"] - row[SALARY])
        for row in filter_plausible_salaries(predictions)
    )
    assert mae <= 0.75 * fmean(
        abs(train_mean - row[SALARY]) for row in filter_plausible_salaries(predictions)
    )


def write_history_dir(data_dir, rows):
    write_parquet(data_dir / "offer_history.parquet", rows, schemas.CURATED)
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "label", "prediction"),
    [
        (models.salary_model, SALARY, "predicted_salary"),
        (models.job_type_model, JOB_TYPE, "predicted_type"),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, odd_dir, tmp_path, query, label, prediction
):
    def corrupt_holdout_label(row):
        corrupted_labels = {
            SALARY: 199_000.0 if is_plausible_salary(row[SALARY]) else None,
            JOB_TYPE: row[JOB_TYPE] and "leaked",
        }
        return (
            row | select_columns(corrupted_labels, label) if is_held_out(row) else row
        )

    corrupted_dir = write_history_dir(
        tmp_path, map(corrupt_holdout_label, read_current_offers(odd_dir))
    )
    assert_same_rows(
        *(
            query(spark, data_dir).select("offer_id", prediction)
            for data_dir in (odd_dir, corrupted_dir)
        )
    )


@pytest.mark.parametrize("n_training", [0, 1])
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, n_training):
    labels = {SALARY: 9000.0, JOB_TYPE: "qa", "technologies_required": ["Go"]}
    data_dir = write_history_dir(
        tmp_path,
        [
            make_offer(8),
            make_offer(9, **labels),
            *[make_offer(1, **labels)] * n_training,
        ],
    )
    estimates = (pytest.approx(9000.0), "qa") if n_training else (None, None)
    actual = values(
        models.fill_missing_labels(spark, data_dir),
        "offer_id",
        "monthly_salary",
        "job_type",
    )
    assert actual[-2:] == [("8", *estimates), ("9", 9000.0, "qa")]
    assert values(models.offer_segments(spark, data_dir), "segment_size") == [
        n_training + 1
    ] * (n_training + 1)


def test_salary_drivers_recover_known_effects(spark, tmp_path):
    def make_synthetic_offer(offer_id, rng):
        level = rng.choice(["junior", "senior"])
        skills = rng.sample(["Rust", "Git", "SQL", "Go"], offer_id % 4)
        salary = (
            8000.0 * (2 if level == "senior" else 1) * (1.25 if "Rust" in skills else 1)
        )
        return make_offer(
            offer_id,
            position_level=level,
            technologies_required=skills,
            **{SALARY: salary},
        )

    data_dir = write_history_dir(
        tmp_path,
        [make_synthetic_offer(offer_id, Random(offer_id)) for offer_id in range(4000)],
    )
    effects = dict(
        values(models.salary_drivers(spark, data_dir), "value", "percent_effect")
    )
    assert effects["Rust"] == pytest.approx(25, abs=1)
    assert effects["Git"] == pytest.approx(0, abs=1)
    assert (100 + effects["senior"]) / (100 + effects["junior"]) == pytest.approx(
        2, abs=0.05
    )


def sample_noise_tags(rng, n_tags: int, sample_size: int) -> list[str]:
    return [f"tag{n}" for n in rng.sample(range(n_tags), sample_size)]


def test_salary_model_learns_rare_cities_despite_frequent_noise_tags(spark, tmp_path):
    def make_synthetic_offer(offer_id, rng):
        city = rng.randrange(300)
        features = {
            "location_city": f"city{city}",
            "technologies_required": sample_noise_tags(rng, 1100, 8),
        }
        return make_offer(offer_id, **features, **{SALARY: 5000.0 + 100 * city})

    offers = [
        make_synthetic_offer(offer_id, Random(offer_id)) for offer_id in range(8000)
    ]
    data_dir = write_history_dir(tmp_path, offers)
    train_salaries = [row[SALARY] for row in split(offers)[0]]
    assert_beats_mean_baseline(
        to_records(models.salary_model(spark, data_dir)),
        train_salaries,
        "actual_salary",
        "predicted_salary",
    )
    city_effects = dict(
        values(
            models.salary_drivers(spark, data_dir).where("factor = 'location_city'"),
            "value",
            "salary_effect",
        )
    )
    assert (
        correlation(range(300), [city_effects[f"city{city}"] for city in range(300)])
        > 0.95
    )


def test_job_type_model_learns_rare_words_despite_frequent_noise_tags(spark, tmp_path):
    def make_synthetic_offer(offer_id, rng):
        job_type = rng.randrange(4)
        title = " ".join(f"word{job_type}x{n}" for n in rng.sample(range(500), 6))
        return make_offer(
            offer_id,
            job_title=title,
            technologies_required=sample_noise_tags(rng, 2200, 15),
            **{JOB_TYPE: f"{job_type}"},
        )

    predictions = to_records(
        models.job_type_model(
            spark,
            write_history_dir(
                tmp_path, (make_synthetic_offer(n, Random(n)) for n in range(8000))
            ),
        )
    )
    assert (
        fmean(row["actual_type"] == row["predicted_type"] for row in predictions) > 0.9
    )


def test_segments_identify_common_stacks_among_many_rare_tags(spark, tmp_path):
    common_stack_offers = [
        make_offer(
            n, technologies_required=[f"stack{n % 10}-{part}" for part in range(4)]
        )
        for n in range(6000)
    ]
    rare_tag_offers = [
        make_offer(
            6000 + n,
            technologies_required=[f"rare{(2 * n + k) % 1200}" for k in range(4)],
        )
        for n in range(600)
    ]
    data_dir = write_history_dir(tmp_path, common_stack_offers + rare_tag_offers)
    assert_segments_reduce_variance(models.offer_segments(spark, data_dir), data_dir)


def test_normalizes_title_variants_without_merging_distinct_roles(spark):
    expected = {
        "Backend Developer": ("backend developer", "backend developer"),
        "Starszy Programista back-end (k/m)": (
            "backend developer",
            "backend developer",
        ),
        "Junior/Mid Backend Developer Spring Boot": (
            "backend developer",
            "backend developer",
        ),
        "Team Leader – Backend Developer – Java 🚀": (
            "backend developer",
            "backend developer",
        ),
        "API Developer": ("api developer", "backend developer"),
        "Game Developer": ("game developer", "game developer"),
        "Twórca gier": ("game developer", "game developer"),
        "???": (None, None),
    }
    stacks = {
        "game developer": ["Unity"],
        "backend developer": ["Java", "Spring Boot"],
        None: None,
    }
    rows = [
        make_offer(offer_id, job_title=title, technologies_required=stacks[family])
        for offer_id, (title, (_, family)) in enumerate(expected.items())
    ]
    actual = canonical_job_titles(
        create_df(spark, [*rows, make_offer(99)], schemas.CURATED)
    ).collect()
    assert {row.job_title: (row.role, row.role_family) for row in actual} == expected


def test_maps_all_titles_to_low_cardinality_roles(spark, sample_dir):
    title_counts = Counter(
        row["job_title"]
        for row in read_current_offers(sample_dir)
        if row["job_title"] is not None
    )
    actual = to_records(market.canonical_job_titles(spark, sample_dir))
    assert sorted((row["job_title"], row["n_offers"]) for row in actual) == sorted(
        title_counts.items()
    )
    assert (
        len(group_by(actual, "role_family"))
        < len(group_by(actual, "role"))
        < len(title_counts) / 20
    )


def test_learns_roles_from_labels_for_terms_missing_from_glossary(spark):
    role_by_title = {
        "Technical Writer": "technical writer",
        "Redaktor dokumentacji": "technical writer",
        "Tester": "qa engineer",
    }
    labels_df = create_df(
        spark,
        ({"job_title": title, "role": role} for title, role in role_by_title.items()),
        schemas.TITLE_LABELS,
    )
    expected = {
        "Starsza redaktorka dokumentacji (k/m)": "technical writer",
        "Senior Technical Writr": "technical writer",
        "Junior Kucharz okrętowy": "kucharz okrętowy",
        "???": None,
    }
    offers_df = create_df(
        spark,
        (
            make_offer(offer_id, job_title=title)
            for offer_id, title in enumerate(expected)
        ),
        schemas.CURATED,
    )
    assert (
        dict(values(canonical_job_titles(offers_df, labels_df), "job_title", "role"))
        == expected
    )


def test_predicted_roles_match_holdout_labels(spark, sample_dir):
    labelled = [
        row
        for row in table(sample_dir, "title_labels")
        if row["job_title"] and row["role"]
    ]
    holdout = {row["job_title"]: row["role"] for row in labelled[::5]}
    labels_df = create_df(
        spark,
        (row for row in labelled if row["job_title"] not in holdout),
        schemas.TITLE_LABELS,
    )
    offers = read_current_offers(sample_dir) + [
        make_offer(offer_id, job_title=title) for offer_id, title in enumerate(holdout)
    ]
    predicted_roles = dict(
        values(
            canonical_job_titles(create_df(spark, offers, schemas.CURATED), labels_df),
            "job_title",
            "role",
        )
    )
    assert (
        fmean(predicted_roles[title] == role for title, role in holdout.items()) > 0.9
    )
