"""Check approximate or partially specified results against exact answers and documented bounds."""

import math
from collections import defaultdict
from datetime import date, datetime, time

import numpy as np
import pytest

from starload.expected_sql import expected_sql
from starload.reports import queries as reports
from starload.reports.service_levels import OfficeHours, compute_working_times
from starload.reports.sketches import estimate_frequent_problems
from starload.spatial import queries as spatial
from starload.spatial.streets import standardize_spellings
from starload.spatial.zones import assign_crew_zones
from tests.awkward import write_snapshot
from tests.building import make_facts, location, make_silver, make_star, values
from tests.comparing import run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample, tmp_path):
    if request.param == "sample":
        return sample
    request.getfixturevalue("as_if_large")
    return write_snapshot(tmp_path)


def query_exact_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def test_distinct_locations_are_within_five_percent(spark, folder):
    exact_rows = query_exact_rows(
        folder,
        f"""SELECT department, year(open_date) AS y, month(open_date) AS m,
            count(*), count(DISTINCT location_key)
        FROM ({expected_sql("described_facts")})
        WHERE open_date IS NOT NULL AND location_key <> -1
        GROUP BY department, ROLLUP (y, m)""",
    )
    estimates = {
        row[:4]: row.locations
        for row in reports.approx_distinct_locations(spark, folder).collect()
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact_rows
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = query_exact_rows(
        folder,
        f"""SELECT neighborhood, year(open_date), list(hours ORDER BY hours)
        FROM ({expected_sql("closed_facts")}) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in reports.approx_resolution_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(exact_rows)
    for neighborhood, year, hours in exact_rows:
        row, count = estimates[neighborhood, year], len(hours)
        assert row.closed_requests == count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def check_frequent_problems(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row[:2]: row.estimated_rows for row in rows}
    assert {row.total_rows for row in rows} == {total}
    assert {
        problem for problem, count in exact_counts.items() if count >= total * 0.001
    } <= set(estimates)
    for problem, estimate in estimates.items():
        assert (
            exact_counts[problem]
            >= total * 0.0005
            >= abs(estimate - exact_counts[problem])
        )


def test_frequent_problems(spark, folder):
    exact_rows = query_exact_rows(
        folder,
        "SELECT location_street_name, type, count(*) FROM silver_requests GROUP BY ALL",
    )
    exact_counts = {row[:2]: row[2] for row in exact_rows if None not in row}
    check_frequent_problems(
        reports.approx_frequent_problems(spark, folder).collect(), exact_counts
    )


def test_frequent_problems_when_cardinality_exceeds_sketch_capacity(spark):
    street_expr = "CASE WHEN id % 10 = 0 THEN -floor(sqrt(id / 10)) ELSE id END"
    silver = spark.range(0, 400_000, numPartitions=3).selectExpr(
        f"CAST({street_expr} AS STRING) AS location_street_name", "'\"RAT\"' AS type"
    )
    exact_counts = defaultdict(int)
    for n in range(400_000):
        exact_counts[str(-math.isqrt(n // 10) if n % 10 == 0 else n), '"RAT"'] += 1
    check_frequent_problems(estimate_frequent_problems(silver).collect(), exact_counts)


def test_frequent_problems_are_empty_without_eligible_rows(spark):
    assert (
        estimate_frequent_problems(make_silver(spark, {"type": "RAT"})).collect() == []
    )


def assert_valid_zones(assignments, n_zones):
    pdf = assignments.toPandas().astype(float)
    weights = pdf.requests.to_numpy()
    scale = [1, math.cos(math.radians(np.average(pdf.latitude, weights=weights)))]
    points = pdf[["latitude", "longitude"]].to_numpy() * scale
    assigned_centroids = pdf[["centre_latitude", "centre_longitude"]].to_numpy() * scale

    assert sorted(set(pdf.zone)) == list(range(1, n_zones + 1))
    for zone in set(pdf.zone):
        in_zone = (pdf.zone == zone).to_numpy()
        (centroid,) = np.unique(assigned_centroids[in_zone], axis=0)
        assert (
            math.dist(centroid, np.average(points[in_zone], 0, weights[in_zone]))
            <= 0.0002
        )
    sq_dist_to_assigned = ((points - assigned_centroids) ** 2).sum(axis=1)
    sq_dist_to_centroids = (
        (points[:, None] - np.unique(assigned_centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert np.allclose(
        sq_dist_to_assigned, sq_dist_to_centroids.min(axis=1), rtol=1e-9, atol=1e-18
    )
    sq_dist_to_mean = ((points - np.average(points, 0, weights)) ** 2).sum(axis=1)
    assert weights @ sq_dist_to_assigned <= weights @ sq_dist_to_mean / 5 + 1e-18


def test_twelve_zones_cover_all_request_locations(spark, folder):
    assignments = spatial.service_zones(spark, folder)
    assert_valid_zones(assignments, 12)
    assert values(assignments, "latitude", "longitude", "requests") == query_exact_rows(
        folder,
        f"""SELECT latitude, longitude, count(*) FROM ({expected_sql("described_facts")})
        WHERE is_usable GROUP BY ALL ORDER BY ALL""",
    )


@pytest.mark.parametrize("points", [1, 5, 13])
def test_no_empty_zones_with_few_points(spark, points):
    locations = [location(key, 44 + key**2 * 1e-7, -52) for key in range(points)]
    facts = [{"location_key": key} for key in [*range(points), *[0] * 50]]
    assert_valid_zones(
        assign_crew_zones(make_star(spark, facts, dim_location=locations)),
        min(points, 12),
    )


def test_spelling_matches_require_evidence_beyond_string_similarity(spark):
    base_point = (44.255, -52.205)
    distant_point = (44.355, -52.305)
    addresses = [
        *(
            (f"{house} {street}", base_point)
            for house in (1, 2)
            for street in ("ELMWOOD ST", "OAK ST")
        ),
        ("3 ELMWOOD STREET", base_point),
        ("3 OAK STREET, UNIT 2", base_point),
        ("1 ELMWOD ST", base_point),
        ("2 LMWOOD ST", base_point),
        *(("ION OAK ST", (44.25, -52.2 - offset / 1000)) for offset in range(3)),
        ("1 OAT ST", distant_point),
        ("1 NEW OAK ST", base_point),
        ("1 ASH ST.", (None, None)),
        ("2 ASH STREET", distant_point),
        ("3 ASH STREET & OAK SQUARE", distant_point),
        ("UNKNOWN", base_point),
    ]
    locations = [
        location(key, *point, street_name1=text)
        for key, (text, point) in enumerate(addresses)
    ]
    matched = standardize_spellings(make_star(spark, dim_location=locations))
    assert values(matched, "spelling", "standard_spelling", "relation") == [
        ("ASH ST", "ASH STREET", "abbreviation"),
        ("ASH STREET", "ASH STREET", "standard"),
        ("ELMWOD ST", "ELMWOOD ST", "slip"),
        ("ELMWOOD ST", "ELMWOOD ST", "standard"),
        ("ELMWOOD STREET", "ELMWOOD ST", "abbreviation"),
        ("ION OAK ST", "OAK ST", "slip"),
        ("LMWOOD ST", "ELMWOOD ST", "slip"),
        ("NEW OAK ST", "NEW OAK ST", "standard"),
        ("OAK SQUARE", "OAK SQUARE", "standard"),
        ("OAK ST", "OAK ST", "standard"),
        ("OAK STREET", "OAK ST", "abbreviation"),
        ("OAT ST", "OAT ST", "standard"),
    ]


def test_learns_common_abbreviations_from_sample(spark, sample):
    canonical = dict(
        values(
            spatial.match_street_spellings(spark, sample),
            "spelling",
            "standard_spelling",
        )
    )
    for short, full in {
        "ST": "STREET",
        "LN": "LANE",
        "SQ": "SQUARE",
        "BLVD": "BOULEVARD",
    }.items():
        pairs = [
            (name, name.removesuffix(full) + short)
            for name in canonical
            if name.endswith(full)
        ]
        assert {
            canonical[name] == canonical[short_name]
            for name, short_name in pairs
            if short_name in canonical
        } == {True}
    assert all(
        name.split()[-2] == proposed.split()[-2] for name, proposed in canonical.items()
    )


def test_office_hours_are_configurable(spark):
    friday_to_monday = {
        "open_date": date(2024, 3, 8),
        "close_date": datetime(2024, 3, 11, 12),
    }
    weekend_hours = OfficeHours(time(1, 30), time(4), weekdays=(6, 7))
    durations = compute_working_times(
        make_facts(spark, friday_to_monday), weekend_hours
    )
    assert values(durations, "elapsed_seconds", "working_seconds") == [
        (84 * 3600, 5 * 3600)
    ]
    with pytest.raises(ValueError):
        OfficeHours(time(22), time(6))
