"""The data model: raw sources, warehouse tables and the foreign keys between them."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

Columns = Mapping[str, str]

KEY_BUCKET = "key_bucket"
KEY_BUCKET_BITS = 22
KEY_BUCKETS = 2**14


def key_bucket(key: str) -> str:
    """Build SQL for a key's bucket, assigning ranges of about four million keys round-robin."""
    return f"int(pmod(shiftright({key}, {KEY_BUCKET_BITS}), {KEY_BUCKETS}))"


def to_ddl(columns: Columns) -> str:
    """Format a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class RawTable:
    """The schema of a raw source, delivered as either Parquet or delimited text.

    The `required` columns must be present; other missing columns are read as null.
    `headers` maps column names to text file headers where the two differ.
    """

    name: str
    columns: Columns
    required: tuple[str, ...]
    separator: str = ","
    headers: Mapping[str, str] = field(default_factory=dict)
    has_line_breaks: bool = False

    @property
    def dataset(self) -> str:
        """The name of the landing directory for this source's text files."""
        return self.name.removeprefix("raw_")

    @property
    def required_headers(self) -> list[str]:
        return sorted(self.header(name) for name in self.required)

    def header(self, column: str) -> str:
        return self.headers.get(column, column)


@dataclass(frozen=True)
class Table:
    """A warehouse table. With `generated_id`, every stored row gets a unique surrogate key `id`.

    A `bucketed` table is subpartitioned by `key_bucket`, so key lookups can use partition pruning
    to read only the matching buckets.
    """

    name: str
    columns: Columns
    generated_id: bool = False
    key: str | None = None
    partitioned_by: tuple[str, ...] = ()
    bucketed: bool = False

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (
            (*self.partitioned_by, KEY_BUCKET) if self.bucketed else self.partitioned_by
        )

    @property
    def stored_columns(self) -> Columns:
        return {"id": "bigint", **self.columns} if self.generated_id else self.columns


@dataclass(frozen=True)
class LabelTable(Table):
    """A lookup table that maps codes in the `key` column to descriptions in the `label` column."""

    label: str = "label"

    @property
    def code_type(self) -> str:
        return self.columns[self.key]


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child column to a parent table; `decoded_as` names its label column."""

    child: Table
    column: str
    parent: Table
    parent_column: str
    decoded_as: str | None = None


_RAW_IMMIGRATION_COLUMNS = {
    "cicid": "double",
    "i94yr": "double",
    "i94mon": "double",
    "i94cit": "double",
    "i94res": "double",
    "i94port": "string",
    "arrdate": "double",
    "i94mode": "double",
    "i94addr": "string",
    "depdate": "double",
    "i94bir": "double",
    "i94visa": "double",
    "count": "double",
    "dtadfile": "string",
    "visapost": "string",
    "occup": "string",
    "entdepa": "string",
    "entdepd": "string",
    "entdepu": "string",
    "matflag": "string",
    "biryear": "double",
    "dtaddto": "string",
    "gender": "string",
    "insnum": "string",
    "airline": "string",
    "admnum": "double",
    "fltno": "string",
    "visatype": "string",
}

RAW_IMMIGRATION = RawTable(
    "raw_immigration",
    _RAW_IMMIGRATION_COLUMNS,
    required=tuple(_RAW_IMMIGRATION_COLUMNS),
)

RAW_IMMIGRATION_UPDATES = replace(RAW_IMMIGRATION, name="raw_immigration_updates")

RAW_DEMOGRAPHIC = RawTable(
    "raw_demographic",
    {
        "city": "string",
        "state": "string",
        "median_age": "double",
        "male_population": "int",
        "female_population": "int",
        "total_population": "int",
        "number_of_veterans": "int",
        "foreign_born": "int",
        "average_household_size": "double",
        "state_code": "string",
        "race": "string",
        "count": "int",
    },
    required=("city", "state", "state_code"),
    separator=";",
    headers={
        "city": "City",
        "state": "State",
        "median_age": "Median Age",
        "male_population": "Male Population",
        "female_population": "Female Population",
        "total_population": "Total Population",
        "number_of_veterans": "Number of Veterans",
        "foreign_born": "Foreign-born",
        "average_household_size": "Average Household Size",
        "state_code": "State Code",
        "race": "Race",
        "count": "Count",
    },
)

RAW_AIRPORT = RawTable(
    "raw_airport",
    {
        "ident": "string",
        "type": "string",
        "name": "string",
        "elevation_ft": "double",
        "continent": "string",
        "iso_country": "string",
        "iso_region": "string",
        "municipality": "string",
        "gps_code": "string",
        "iata_code": "string",
        "local_code": "string",
        "coordinates": "string",
    },
    required=("continent", "iso_country", "iso_region", "iata_code"),
    has_line_breaks=True,
)

RAW_TEMPERATURE = RawTable(
    "raw_temperature",
    {
        "dt": "string",
        "average_temperature": "double",
        "average_temperature_uncertainty": "double",
        "city": "string",
        "latitude": "string",
        "longitude": "string",
        "country": "string",
    },
    required=("dt", "city", "country"),
    headers={
        "average_temperature": "AverageTemperature",
        "average_temperature_uncertainty": "AverageTemperatureUncertainty",
        "city": "City",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "country": "Country",
    },
)

LABEL_SHEETS = RawTable(
    "label_sheets",
    {"sheet": "string", "row_no": "bigint", "code": "string", "caption": "string"},
    required=("sheet", "row_no", "code", "caption"),
)

LINE_ARCHIVE = RawTable(
    "csv_lines",
    {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    required=("file_path", "line_no", "line_text"),
)

# Table and column names match existing reports, including the misspelled `admision_num`.
IMMIGRATION = Table(
    "immigration",
    {
        "cicid": "bigint",
        "arrival_year": "int",
        "arrival_month": "int",
        "citizenship_code": "int",
        "residence_code": "int",
        "port_code": "string",
        "arrival_date": "date",
        "arrival_mode": "int",
        "addr_code": "string",
        "departure_date": "date",
        "age": "int",
        "visa_type": "int",
        "count": "double",
        "log_date": "date",
        "arrival_flag": "string",
        "departure_flag": "string",
        "match_flag": "string",
        "birth_year": "int",
        "date_allowed_stay": "date",
        "gender": "string",
        "airline": "string",
        "admision_num": "bigint",
        "flight_num": "string",
        "visatype": "string",
    },
    generated_id=True,
    key="cicid",
    bucketed=True,
)

DEMOGRAPHIC = Table(
    "demographic",
    {
        "city": "string",
        "state": "string",
        "median_age": "double",
        "male_population": "int",
        "female_population": "int",
        "total_population": "int",
        "number_veterans": "int",
        "foreign_born": "int",
        "average_household_size": "double",
        "state_code": "string",
        "race": "string",
        "count": "int",
    },
    generated_id=True,
)

AIRPORT_CODE = Table(
    "airport_code",
    {
        "identifier": "string",
        "ship_type": "string",
        "name": "string",
        "elevation_ft": "double",
        "country": "string",
        "state": "string",
        "municipality": "string",
        "gps_code": "string",
        "local_code": "string",
        "coordinates": "string",
    },
    generated_id=True,
    key="identifier",
)

GLOBAL_TEMPERATURE = Table(
    "global_temperature",
    {
        "date": "date",
        "avg": "double",
        "avg_uncertainty": "double",
        "city": "string",
        "country": "string",
        "latitude": "string",
        "longitude": "string",
    },
    generated_id=True,
)


def _make_label_table(
    name: str, code_col: str, code_type: str, label_col: str
) -> LabelTable:
    """Define a label table. Includes the sheet's `row_no`, as duplicate codes use the first row."""
    columns = {code_col: code_type, label_col: "string", "row_no": "bigint"}
    return LabelTable(
        name, columns, generated_id=code_col != "id", key=code_col, label=label_col
    )


ADDRESS_CODE = _make_label_table("address_code", "code_id", "string", "state")
PORT_CODE = _make_label_table("port_code", "code_id", "string", "port")
COUNTRY_CODE = _make_label_table("country_residence_code", "code_id", "int", "country")
FLIGHT_MODE = _make_label_table("flight_mode", "id", "int", "mode")
VISA_CATEGORY = _make_label_table("visatype", "id", "int", "v_type")
FLAG_MEANING = _make_label_table("flag_meaning", "id", "string", "description")

LABEL_TABLES = (
    ADDRESS_CODE,
    PORT_CODE,
    COUNTRY_CODE,
    FLIGHT_MODE,
    VISA_CATEGORY,
    FLAG_MEANING,
)

WAREHOUSE_TABLES = (
    IMMIGRATION,
    DEMOGRAPHIC,
    AIRPORT_CODE,
    GLOBAL_TEMPERATURE,
    *LABEL_TABLES,
)

LABEL_KEYS = (
    ForeignKey(IMMIGRATION, "addr_code", ADDRESS_CODE, "code_id", "state"),
    ForeignKey(IMMIGRATION, "port_code", PORT_CODE, "code_id", "port"),
    ForeignKey(IMMIGRATION, "citizenship_code", COUNTRY_CODE, "code_id", "citizenship"),
    ForeignKey(IMMIGRATION, "residence_code", COUNTRY_CODE, "code_id", "residence"),
    ForeignKey(IMMIGRATION, "arrival_mode", FLIGHT_MODE, "id", "mode"),
    ForeignKey(IMMIGRATION, "visa_type", VISA_CATEGORY, "id", "visa"),
    ForeignKey(IMMIGRATION, "arrival_flag", FLAG_MEANING, "id", "arrival_flag_meaning"),
    ForeignKey(
        IMMIGRATION, "departure_flag", FLAG_MEANING, "id", "departure_flag_meaning"
    ),
    ForeignKey(IMMIGRATION, "match_flag", FLAG_MEANING, "id", "match_flag_meaning"),
)

# The last three parent tables have non-unique join keys, so they are aggregated before any join.
FOREIGN_KEYS = (
    *LABEL_KEYS,
    ForeignKey(IMMIGRATION, "addr_code", DEMOGRAPHIC, "state_code"),
    ForeignKey(IMMIGRATION, "addr_code", AIRPORT_CODE, "state"),
    ForeignKey(DEMOGRAPHIC, "city", GLOBAL_TEMPERATURE, "city"),
)
