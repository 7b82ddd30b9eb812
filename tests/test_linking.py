"""Test record linkage queries against brute-force Python reference implementations."""

import itertools
from collections import Counter, defaultdict

from landfall.plans.places import queries as places
from landfall.plans.travel import queries as travel
from tests.builders import (
    reference_connected_components,
    edit_distance,
    haversine_km,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, fetch_rows


def expected_travellers(data_dir):
    records = fetch_rows(
        data_dir,
        "converted_records",
        """SELECT usable_cicid, coalesce(usable_admision_num, 0), coalesce(insnum, '')
           FROM converted_records WHERE delivery = 1 AND usable_cicid IS NOT NULL""",
    )
    ids_by_match_key = defaultdict(set)
    for cicid, admission_number, file_number in records:
        if admission_number > 0:
            ids_by_match_key[admission_number].add(cicid)
        if file_number.strip(" "):
            ids_by_match_key[file_number].add(cicid)
    edges = [
        pair
        for ids in ids_by_match_key.values()
        for pair in itertools.combinations(ids, 2)
    ]
    return reference_connected_components({cicid for cicid, _, _ in records}, edges)


def test_link_traveller_records(spark, data_dir):
    assert collect_sorted_rows(
        travel.link_traveller_records(spark, data_dir)
    ) == expected_travellers(data_dir)


def test_traveller_cohorts(spark, data_dir):
    traveller_by_cicid = {
        cicid: traveller_id for cicid, traveller_id, _ in expected_travellers(data_dir)
    }
    trips = fetch_rows(
        data_dir,
        "current_immigration_records",
        """SELECT cicid, arrival_date[1:4]::INTEGER, arrival_date[6:7]::INTEGER
           FROM current_immigration_records WHERE arrival_date <> '1000-01-01'""",
    )
    months_by_traveller = defaultdict(set)
    for cicid, year, month in trips:
        months_by_traveller[traveller_by_cicid[cicid]].add((year, month))
    counts = Counter()
    for active_months in months_by_traveller.values():
        year, month = min(active_months)
        counts.update(
            (f"{year}-{month:02d}", 12 * (y - year) + m - month)
            for y, m in active_months
        )
    expected = [
        (cohort, offset, n, n / counts[cohort, 0])
        for (cohort, offset), n in counts.items()
    ]
    assert_same_rows(travel.traveller_cohorts(spark, data_dir).collect(), expected)


def test_group_duplicate_airports(spark, data_dir):
    airports = fetch_rows(
        data_dir,
        "airport_positions",
        """SELECT ident, lat, lon FROM raw_airport LEFT JOIN airport_positions USING (coordinates)
           WHERE ident <> ''""",
    )
    positions = [(ident, (lat, lon)) for ident, lat, lon in airports if lat is not None]
    edges = [
        (left_id, right_id)
        for (left_id, left_coords), (right_id, right_coords) in itertools.combinations(
            positions, 2
        )
        if haversine_km(left_coords, right_coords) <= 0.5
    ]
    expected = reference_connected_components(
        {ident for ident, _, _ in airports}, edges
    )
    assert (
        collect_sorted_rows(places.group_duplicate_airports(spark, data_dir))
        == expected
    )


def test_match_ports_to_cities(spark, data_dir):
    cities = fetch_rows(
        data_dir,
        "city_figures",
        "SELECT state_code, city, total_population FROM city_figures",
    )
    ports = fetch_rows(
        data_dir,
        "labels_in_force, clean_immigration",
        """SELECT code, coalesce(label, ''),
                  (SELECT count(*) FROM clean_immigration WHERE port_code = code)
           FROM labels_in_force WHERE table_name = 'port_code'""",
    )
    expected = []
    for code, label, arrival_count in ports:
        port_city, comma, state = (
            part.strip(" ") for part in label.upper().rpartition(",")
        )
        candidates = [
            (distance, city, population)
            for state_code, city, population in cities
            if comma
            and state_code == state
            and (distance := edit_distance(port_city, city.upper())) <= 1
        ]
        distance, city, population = min(candidates, default=(None, None, None))
        expected.append(
            (code, state if comma else None, city, distance, population, arrival_count)
        )
    assert {row[3] for row in expected} == {None, 0, 1}
    assert_same_rows(places.match_ports_to_cities(spark, data_dir).collect(), expected)
