"""Test duplicate detection and incident clustering against brute force on dense synthetic data."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from starload.spatial.incidents import cluster_incidents, find_probable_duplicates
from tests.building import location, make_star, values
from tests.test_operators import distance_in_metres

TIME_LIMIT = timedelta(hours=1)


@pytest.fixture(scope="module")
def quarter(spark):
    """Return a star schema, plus each request's open time and neighbours in space and time."""
    rng = random.Random(8)
    start = datetime(2024, 1, 1, 22)
    box_sizes = [0.0002] * 100 + [0.001] * 250 + [0.006] * 150
    points = [
        tuple(round(origin + rng.uniform(0, size), 7) for origin in (44, -52))
        for size in box_sizes
    ]
    keys = [*range(len(points)), *rng.choices(range(len(points)), k=100), *[0] * 100]
    minutes = [*range(100), *range(170, 200, 5), 255, 315, 376]
    open_times = [start + timedelta(minutes=rng.choice(minutes)) for _ in keys]
    facts = [
        {"location_key": key, "request_dtl_key": 1}
        | {"open_date": open_time.date(), "open_time_key": int(f"{open_time:%H%M%S}")}
        for key, open_time in zip(keys, open_times)
    ]
    star = make_star(
        spark,
        facts,
        dim_location=[location(key, *point) for key, point in enumerate(points)],
        dim_request_dtl=[{"request_dtl_key": 1, "type": "POTHOLE"}],
    )
    neighbours = [
        [
            other_index
            for other_index, other_key in enumerate(keys)
            if abs(open_times[other_index] - open_time) <= TIME_LIMIT
            and distance_in_metres(points[key], points[other_key]) <= 50
        ]
        for key, open_time in zip(keys, open_times)
    ]
    return star, open_times, neighbours


def test_probable_duplicates_count_each_earlier_nearby_report_once(quarter):
    star, open_times, neighbours = quarter
    earlier_times = [
        [open_times[j] for j in neighbours[i] if open_times[j] < open_times[i]]
        for i in range(len(neighbours))
    ]
    duplicates_df = find_probable_duplicates(star, seconds=TIME_LIMIT.seconds)
    assert values(duplicates_df, "request_id", "earlier_reports", "first_reported") == [
        (i + 1, len(times), min(times))
        for i, times in enumerate(earlier_times)
        if times
    ]


def test_incidents_match_connected_components(quarter):
    star, _, neighbours = quarter
    labels, previous_labels = list(range(1, len(neighbours) + 1)), None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[i] for i in indices) for indices in neighbours
        ]
    expected = sorted(item for item in Counter(labels).items() if item[1] > 1)
    assert len(expected) > 5
    assert (
        values(
            cluster_incidents(star, seconds=TIME_LIMIT.seconds),
            "min_request_id",
            "reports",
        )
        == expected
    )
