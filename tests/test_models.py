"""Evaluate the models on held-out cases and independently verify the metrics they report."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from starload.expected_sql import expected_sql
from starload.models import forecast, holdout, topics
from starload.models.queries import FIRST_FORECAST_DAY, HELD_OUT_SINCE
from starload.models.store import ModelStore
from starload.sources.scratch import scratch_path
from starload.sources.snapshot import Snapshot
from tests.building import make_facts, make_silver, make_star, values
from tests.comparing import run_sql

SECOND_DAY = date(1970, 1, 2)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "model"))


@pytest.fixture(scope="module")
def cases(sample):
    """Return each case's initial title and type, train/holdout flags, and final outcome."""
    sql = f"""
        SELECT case_enquiry_id, coalesce(f.type, '-') AS type, coalesce(f.case_title, '-') AS title,
            coalesce(f.open_date < '{HELD_OUT_SINCE}', false) AS is_early,
            coalesce(f.open_date >= '{HELD_OUT_SINCE}', false) AS is_late,
            CASE l.on_time WHEN 'OVERDUE' THEN 1 WHEN 'ONTIME' THEN 0 END::DOUBLE AS label,
            (l.closed_date - l.open_date) * 24
                + (coalesce(l.closed_time, 0) - coalesce(l.open_time, 0)) / 3600000 AS span,
            CASE WHEN span >= 0 THEN span END AS hours
        FROM ({expected_sql("numbered_versions")}) f
        JOIN ({expected_sql("last_versions")}) l USING (case_enquiry_id)
        WHERE version_no = 1"""
    return run_sql(sample, sql).to_pandas().set_index("case_enquiry_id")


def get_held_out_predictions(predictions_df, held_out):
    predictions = predictions_df.toPandas().set_index("case_enquiry_id")
    assert sorted(predictions.index) == sorted(held_out.index)
    return predictions.loc[held_out.index]


def area_under_roc(labels, scores):
    positive_scores = scores[labels == 1].to_numpy()
    negative_scores = scores[labels == 0].to_numpy()
    return np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5


def test_overdue_risk_auc_beats_per_type_rate_baseline(spark, sample, store, cases):
    training = cases[cases.is_early]
    held_out = cases[cases.is_late]
    silver = Snapshot(spark, sample).silver()
    predictions = get_held_out_predictions(
        holdout.overdue_risks(silver, store, HELD_OUT_SINCE), held_out
    )
    assert np.array_equal(
        predictions.overdue.astype(float), held_out.label, equal_nan=True
    )
    assert predictions.risk.between(0, 1).all()

    baseline = held_out.type.map(training.groupby("type").label.mean()).fillna(
        training.label.mean()
    )
    auc_scores = {"model": area_under_roc(held_out.label, predictions.risk)}
    auc_scores["baseline"] = area_under_roc(held_out.label, baseline)
    assert auc_scores["model"] > auc_scores["baseline"]
    assert store.quality() == pytest.approx(auc_scores, abs=1e-4)


def test_resolution_hours_model_beats_per_type_median_baseline(
    spark, sample, store, cases
):
    training = cases[cases.is_early]
    held_out = cases[cases.is_late]
    silver = Snapshot(spark, sample).silver()
    predictions = get_held_out_predictions(
        holdout.resolution_hours(silver, store, HELD_OUT_SINCE), held_out
    )
    assert np.allclose(predictions.actual_hours, held_out.hours, equal_nan=True)
    assert predictions.predicted_hours.between(0, 1e6).all()

    medians = training.groupby("type").hours.median()
    baseline = held_out.type.map(medians).fillna(training.hours.median())
    errors = {
        name: (np.log1p(hours) - np.log1p(held_out.hours)).abs().mean()
        for name, hours in (
            ("model", predictions.predicted_hours),
            ("baseline", baseline),
        )
    }
    assert errors["model"] < errors["baseline"]
    assert store.quality() == pytest.approx(errors)


def test_request_type_accuracy_beats_per_title_mode_baseline(
    spark, sample, store, cases
):
    is_training = cases.is_early & (cases.type != "-")
    training = cases[is_training]
    held_out = cases[~is_training]
    silver = Snapshot(spark, sample).silver()
    predictions = get_held_out_predictions(
        holdout.request_types(silver, store, HELD_OUT_SINCE), held_out
    )
    assert set(predictions.predicted_type) <= set(training.type)

    mode_by_title = training.groupby("title").type.agg(lambda types: types.mode()[0])
    baseline = held_out.title.map(mode_by_title).fillna(training.type.mode()[0])
    accuracies = {
        name: (predicted == held_out.type)[held_out.type != "-"].mean()
        for name, predicted in (
            ("model", predictions.predicted_type),
            ("baseline", baseline),
        )
    }
    assert accuracies["model"] > accuracies["baseline"]
    assert store.quality() == pytest.approx(accuracies)


def test_overdue_risk_has_no_leakage_from_outcome_or_later_versions(spark, store):
    overdue = {
        "open_date": 0,
        "type": "SLOW",
        "on_time": "OVERDUE",
        "case_status": "OPEN",
    }
    on_time = {"open_date": 0, "type": "FAST", "on_time": "ONTIME", "closed_date": 0}
    unseen = {"open_date": 1, "type": "UNSEEN"}
    later_version = overdue | {
        "case_enquiry_id": "b",
        "open_date": 1,
        "db_created_datetime": 1,
    }
    held_out = [
        overdue | unseen | {"case_enquiry_id": "a"},
        on_time | unseen | {"case_enquiry_id": "b"},
        later_version,
    ]
    silver = make_silver(spark, *[overdue, on_time] * 10, *held_out)
    first_risk, second_risk = values(
        holdout.overdue_risks(silver, store, SECOND_DAY), "risk"
    )
    assert first_risk == second_risk == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("job", "untrained", "trained_on_one"),
    [
        (holdout.overdue_risks, 0.5, 1.0),
        (holdout.resolution_hours, 0.0, pytest.approx(24.0)),
        (holdout.request_types, None, "RAT"),
    ],
)
def test_models_predict_with_zero_or_one_training_row(
    spark, tmp_path, job, untrained, trained_on_one
):
    example = {"open_date": 0, "closed_date": 1, "on_time": "OVERDUE", "type": "RAT"}
    for training, expected in (([], untrained), ([example], trained_on_one)):
        store = ModelStore(spark, str(tmp_path / str(len(training))))
        (row,) = job(
            make_silver(spark, {"open_date": 1}, *training), store, SECOND_DAY
        ).collect()
        assert row[-1] == expected


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, sample, store
):
    facts_sql = expected_sql("described_facts")
    sql = f"SELECT department, open_date, count(*) AS n FROM ({facts_sql}) GROUP BY ALL"
    counts = {
        (row["department"], row["open_date"]): row["n"]
        for row in run_sql(sample, sql).to_pylist()
    }
    predictions = forecast.build_and_store_forecast(
        Snapshot(spark, sample).star(), store, FIRST_FORECAST_DAY
    ).collect()

    departments = {name for name, day in counts if day and day < FIRST_FORECAST_DAY}
    grid = [
        (name, FIRST_FORECAST_DAY + timedelta(n))
        for name in departments
        for n in range(28)
    ]
    assert sorted(row[:3] for row in predictions) == sorted(
        (*key, counts.get(key, 0)) for key in grid
    )

    def compute_weekday_mean(row):
        lookback_days = (FIRST_FORECAST_DAY - timedelta(n) for n in range(1, 57))
        same_weekdays = (
            day for day in lookback_days if day.weekday() == row.day.weekday()
        )
        return sum(counts.get((row.department, day), 0) for day in same_weekdays) / 8

    errors = {"model": np.mean([abs(row.forecast - row.actual) for row in predictions])}
    errors["baseline"] = np.mean(
        [abs(compute_weekday_mean(row) - row.actual) for row in predictions]
    )
    assert errors["model"] <= 1.15 * errors["baseline"]
    assert store.quality() == pytest.approx(errors)


def test_forecast_ignores_outliers_and_forecast_period_actuals(spark):
    monday = date(2024, 1, 1)
    past_mondays = [monday - timedelta(weeks=n) for n in range(1, 53)]
    open_dates = past_mondays * 4 + [monday - timedelta(3)] * 500 + [monday] * 300
    forecast_df = forecast.forecast(
        make_star(spark, [{"open_date": day} for day in open_dates]), monday, days=7
    )
    by_weekday = [row[1:] for row in values(forecast_df, "day", "forecast", "baseline")]
    assert by_weekday[0] == (pytest.approx(4, abs=0.6), 4)
    assert by_weekday[4] == (pytest.approx(0, abs=0.2), 62.5)


def test_similar_notes_share_a_topic(spark, store):
    templates = {
        "asphalt": "Patched the asphalt {}",
        "burrows": "BAITED rat burrows, {}.",
    }
    notes = [
        template.format(suffix)
        for template in templates.values()
        for suffix in ("", "1", "today", "twice")
    ]
    closed_rows = (
        {"status": "CLOSED", "closure_reason": note} for note in [*notes, "12:30", None]
    )
    facts = make_facts(spark, *closed_rows, {"status": "OPEN"})

    tagged_rows = values(
        topics.tag_closed_requests(facts, store, 2),
        "request_id",
        "topic",
        "topic_terms",
    )
    assert [row[1:] for row in tagged_rows[8:]] == [(None, None)] * 2
    for keyword, rows in zip(templates, (tagged_rows[:4], tagged_rows[4:8])):
        ((_, terms),) = {row[1:] for row in rows}
        assert keyword in terms.split()[:3]
    assert store.load_pipeline() is not None


def test_topic_count_is_capped_at_distinct_note_count(spark, store):
    closed_rows = (
        {"status": "CLOSED", "closure_reason": note}
        for note in ["Swept", "Towed", "swept."]
    )
    assert set(
        values(
            topics.tag_closed_requests(make_facts(spark, *closed_rows), store), "topic"
        )
    ) == {1, 2}


def make_synthetic_word(number: int) -> str:
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_frequent_note_retains_topic_terms_with_large_vocabulary(spark, store):
    rare_notes = [
        " ".join(make_synthetic_word(20 * i + n) for n in range(20))
        for i in range(1_020)
    ]
    notes = [
        *rare_notes,
        *(f"{note} again twice" for note in rare_notes),
        *["Sinkhole filled"] * 3_000,
    ]
    facts = make_facts(
        spark, *({"status": "CLOSED", "closure_reason": note} for note in notes)
    )
    tagged_df = topics.tag_closed_requests(facts, store).where(
        "closure_reason = 'Sinkhole filled'"
    )
    assert set(tagged_df.first().topic_terms.split()[:2]) == {"sinkhole", "filled"}


@pytest.fixture(scope="module")
def planted(run_ahead):
    """Compute (true, predicted) topic pairs per seed for nine imbalanced synthetic topics.

    Each topic has a few verbs and objects; shared crew names and filler phrases add noise.
    """

    def tag_synthetic_notes(spark, seed):
        rng = random.Random(seed)
        crews = ["Night shift", "Yard team", "Inspector", "Contractor"]
        phrases = [
            "",
            "photo on file",
            "caller told",
            "second visit",
            "will check next week",
        ]
        labels = rng.choices(range(9), weights=[12, 8, 4, 3, 2, 2, 1, 1, 1], k=3_000)
        notes = [
            " ".join(
                [
                    rng.choice(crews),
                    make_synthetic_word(10 * label + rng.randrange(3)),
                    "the",
                ]
                + [
                    make_synthetic_word(10 * label + rng.randrange(3, 7)),
                    rng.choice(phrases),
                ]
            )
            for label in labels
        ]
        facts = make_facts(
            spark, *({"status": "CLOSED", "closure_reason": note} for note in notes)
        )
        store = ModelStore(spark, scratch_path(spark, "model"))
        tagged_rows = values(
            topics.tag_closed_requests(facts, store, seed=seed), "request_id", "topic"
        )
        return {(label, topic) for label, (_, topic) in zip(labels, tagged_rows)}

    return run_ahead(
        test_each_planted_theme_is_one_topic_of_its_own, tag_synthetic_notes
    )


@pytest.mark.parametrize("seed", range(3))
def test_each_planted_theme_is_one_topic_of_its_own(planted, seed):
    pairs = planted[(seed,)].result()
    assert len(pairs) == len({topic for _, topic in pairs}) == 9
