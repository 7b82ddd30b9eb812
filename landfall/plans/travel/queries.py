"""Travel report entry points that read from a directory of raw tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.columns import cast_dates_to_string
from landfall.operators.sampling import stratified_sample
from landfall.plans.dataset import Dataset
from landfall.plans.records.versions import current_records
from landfall.plans.travel import sketches, stays, traffic, travellers
from landfall.schemas import RAW_IMMIGRATION
from landfall.sources.warehouse import create_scratch_warehouse

REPORT_DATE = datetime.date(2017, 3, 31)
SAMPLE_STRATA = ("arrival_year", "arrival_month", "visa_type")


def arrivals_by_state_and_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival counts and mean stay length per destination state and visa category."""
    dataset = Dataset(spark, data_dir)
    return traffic.arrivals_by_state_and_visa(dataset.arrivals(), dataset.labels())


def arrivals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and distinct admissions over a cube of year, state, visa and travel mode."""
    return traffic.arrivals_cube(Dataset(spark, data_dir).arrivals())


def top_origins_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries of residence by arrival count for each state."""
    dataset = Dataset(spark, data_dir)
    return traffic.top_origins_per_state(dataset.arrivals(), dataset.labels())


def port_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals per port and destination state, with their share of each total."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_port_state_flows(dataset.arrivals(), dataset.labels())


def monthly_growth_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly arrivals per country of residence with the previous month and year."""
    return traffic.compute_monthly_growth_by_residence(
        Dataset(spark, data_dir).arrivals()
    )


def daily_port_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrivals per port with a seven-day moving average and a surge flag."""
    return cast_dates_to_string(
        traffic.daily_port_traffic(Dataset(spark, data_dir).arrivals())
    )


def airline_shares_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count, top airline and airline market concentration per port."""
    return traffic.compute_airline_shares_by_port(Dataset(spark, data_dir).arrivals())


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by visa category, age band and gender, keeping null ages separate from 0."""
    return traffic.compute_age_gender_profile(
        Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    )


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact stay length percentiles per admission class and travel mode."""
    return stays.compute_stay_length_percentiles(Dataset(spark, data_dir).arrivals())


def departure_curves(
    spark: SparkSession, data_dir: str, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return the share of visitors not yet departed, by admission class and days since arrival."""
    return stays.compute_departure_curves(
        Dataset(spark, data_dir).arrivals(), report_date
    )


def overstay_rates(
    spark: SparkSession, data_dir: str, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return the rate of late or missing departures per citizenship and visa category."""
    dataset = Dataset(spark, data_dir)
    return stays.compute_overstay_rates(
        dataset.arrivals(), dataset.labels(), report_date
    )


def visitors_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of visitors present in each state by day."""
    return cast_dates_to_string(
        stays.visitors_present(Dataset(spark, data_dir).arrivals())
    )


def repeat_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat trips under the same admission number, with the days between stays."""
    return stays.find_repeat_admissions(Dataset(spark, data_dir).arrivals())


def link_traveller_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a traveller id to each record, so reports can count people rather than trips."""
    return travellers.link_traveller_records(
        Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    )


def traveller_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts of travellers grouped by first arrival month."""
    links = link_traveller_records(spark, data_dir)
    return travellers.compute_traveller_cohorts(
        Dataset(spark, data_dir).arrivals(), links
    )


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct admissions per port and year, with totals, from stored sketches."""
    warehouse = create_scratch_warehouse(spark)
    admission_sketches = sketches.sketch_admissions(Dataset(spark, data_dir).arrivals())
    warehouse.write(sketches.ADMISSION_SKETCHES, admission_sketches)
    return sketches.estimate_distinct_admissions(
        warehouse.read(sketches.ADMISSION_SKETCHES)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent (country, port, state) routes with approximate counts."""
    return sketches.find_frequent_routes(Dataset(spark, data_dir).arrivals())


def sample_immigration(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return a deterministic, weighted sample of current records, stratified by month and visa."""
    records = current_records(Dataset(spark, data_dir).arrivals())
    return cast_dates_to_string(
        stratified_sample(records, SAMPLE_STRATA, "cicid", fraction, seed)
    )
