"""Test that reports return the same results on warehouse tables as on the raw tables."""

import pytest

from landfall import duckdb_sql, schemas
from landfall.operators.columns import cast_dates_to_string
from landfall.plans.climate import seasons
from landfall.plans.dataset import Dataset
from landfall.plans.loading import loads, run
from landfall.plans.loading.queries import build_sources
from landfall.plans.places import airfields, cities
from landfall.plans.quality import integrity
from landfall.plans.travel import stays, traffic
from landfall.sources.warehouse import create_scratch_warehouse
from tests.comparison import assert_matches_sql

REPORT_INPUTS = {
    traffic.arrivals_by_state_and_visa: ["arrivals", "labels"],
    traffic.top_origins_per_state: ["arrivals", "labels"],
    stays.visitors_present: ["arrivals"],
    integrity.repairable_codes: ["arrivals", "labels"],
    cities.state_arrival_profile: ["arrivals", "demographics", "airports", "labels"],
    airfields.resolve_city_sites: ["demographics", "airports", "temperatures"],
    seasons.arrivals_and_climate: ["arrivals", "demographics", "temperatures"],
}


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark)
    run.load_warehouse(
        warehouse, build_sources(Dataset(spark, awkward_dir)), "overwrite"
    )
    return {
        "arrivals": warehouse.read(schemas.IMMIGRATION),
        "demographics": warehouse.read(schemas.DEMOGRAPHIC),
        "airports": warehouse.read(schemas.AIRPORT_CODE),
        "temperatures": warehouse.read(schemas.GLOBAL_TEMPERATURE),
        "labels": loads.read_stored_labels(warehouse),
    }


@pytest.mark.parametrize(
    "report", list(REPORT_INPUTS), ids=lambda report: report.__name__
)
def test_report_on_warehouse_tables_matches_reference_sql(stored, awkward_dir, report):
    result = cast_dates_to_string(
        report(*(stored[name] for name in REPORT_INPUTS[report]))
    )
    assert_matches_sql(result, awkward_dir, duckdb_sql.statement(report.__name__))
