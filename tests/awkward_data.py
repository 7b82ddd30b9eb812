"""Generate synthetic, deliberately malformed raw tables from pools of edge-case values.

The pools are small, so ID collisions, version ties and duplicate place names occur far more often
than they do in a real delivery.
"""

import csv
import io
import math
import random
from pathlib import Path
from urllib.parse import quote

from landfall import schemas
from tests.builders import write_parquet_source, to_sas_date

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    2.0**31,
    -(2.0**31) - 0.5,
    -0.75,
    1e19,
]
STATES = ["NA", "BW", "XF", "QV"]
CITIES = [
    "lake ÅS",
    "Lake Ås",
    "o'neil-on-sea",
    " two  spaces ",
    "ÑANDÚ",
    "1ST town",
    "Twin",
]
COUNTRIES = [
    "united states",
    "Cap D'Or",
    "Côte/Nord, [Old] 100% +1",
    " Padded ",
    "007",
    "",
    None,
]
TEMPERATURE_SITES = [
    ("lake ås", "41.62N", "97.27W"),
    ("TWIN", "35.00N", "100.00W"),
    ("twin", "35.0N", "100W"),
    ("twin", "45.00N", "80.00W"),
    ("ÑANDÚ", "0.10S", "179.99E"),
    ("Pole", "90N", "12.5E"),
    ("o'neil-on-sea", "91.00N", "north"),
    ("1st town", "", None),
    (None, "10N", "10E"),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    initial_rows = _add_duplicates_and_null_row(
        rng, [_make_immigration_record(rng, 150) for _ in range(400)]
    )
    tables = [
        (schemas.RAW_IMMIGRATION, initial_rows),
        (schemas.RAW_IMMIGRATION_UPDATES, _make_immigration_updates(rng, initial_rows)),
        (
            schemas.RAW_DEMOGRAPHIC,
            _add_duplicates_and_null_row(
                rng, [_make_demographic_row(rng) for _ in range(120)]
            ),
        ),
        (
            schemas.RAW_AIRPORT,
            _add_duplicates_and_null_row(
                rng, [_make_airport_row(rng) for _ in range(150)]
            ),
        ),
        (
            schemas.RAW_TEMPERATURE,
            _add_duplicates_and_null_row(rng, _make_temperature_rows(rng)),
        ),
        (schemas.LABEL_SHEETS, _make_label_rows()),
        (schemas.LINE_ARCHIVE, _make_line_archive_rows(rng)),
    ]
    for table, rows in tables:
        rng.shuffle(rows)
        write_parquet_source(folder / f"{table.name}.parquet", table, rows)


def _pick_value(rng: random.Random, typical: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.2 else typical)


def _add_duplicates_and_null_row(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [*rows, *rng.choices(rows, k=len(rows) // 8), {}]


def _make_immigration_record(rng: random.Random, num_ids: int) -> dict:
    def pick_number(*typical):
        return _pick_value(rng, [float(value) for value in typical], EDGE_CASE_NUMBERS)

    def pick_text(*typical):
        return _pick_value(
            rng,
            list(typical),
            [None, "", " ", typical[0].lower(), f"{typical[0]} ", "é"],
        )

    arrival_day = to_sas_date(
        rng.choice(["2015-01-20", "2015-12-10", "2016-06-20"])
    ) + rng.randrange(45)
    bad_days = [*EDGE_CASE_NUMBERS, -103098.9, -103099.0, 106751.9, 106752.0]
    bad_dates = [
        None,
        "",
        "D/S",
        "00000000",
        "2016043",
        " 20160430",
        "20160430\n",
        "２０１６０４３０",
    ]
    row = {
        "cicid": _pick_value(
            rng,
            [2.0**31 - 50 + rng.randrange(num_ids) + 0.5],
            [*EDGE_CASE_NUMBERS, 7.0, -3.0],
        ),
        "i94yr": pick_number(2015, 2016),
        "i94mon": pick_number(1, 12, 6.9),
        "i94cit": pick_number(101, 102, 103, 0),
        "i94res": pick_number(*range(100, 108)),
        "i94port": pick_text("AAA", "047", "BBB", "CCC"),
        "arrdate": _pick_value(rng, [arrival_day, arrival_day + 0.5], bad_days),
        "i94mode": pick_number(1, 1, 2, 9),
        "i94addr": pick_text(*STATES, "99", "ZZ"),
        "depdate": _pick_value(
            rng, [arrival_day + rng.choice([-2, 0, 1, 9, 30, 400])], [*bad_days, None]
        ),
        "i94bir": pick_number(0, 9.99, 35, 120, 120.5, -3),
        "i94visa": pick_number(1, 2, 3),
        "count": pick_number(1, 2.5),
        "dtadfile": _pick_value(
            rng, ["20160105", "20160801"], [*bad_dates, "20160230", "09990101"]
        ),
        "visapost": pick_text("VP"),
        "occup": pick_text('a "b", c'),
        "entdepa": pick_text("G", "T"),
        "entdepd": pick_text("O"),
        "matflag": pick_text("M"),
        "biryear": pick_number(1980),
        "dtaddto": _pick_value(
            rng, ["01152016", "03312017", "06302017"], [*bad_dates, "01010000"]
        ),
        "gender": pick_text("F", "M", "X"),
        "insnum": _pick_value(
            rng, [None], ["", "  ", "40000000001", f"{rng.randrange(40):05d}"]
        ),
        "airline": pick_text("ZZ", "Aa", "ab"),
        "admnum": _pick_value(
            rng, [40000000000.0 + rng.randrange(500)], [*EDGE_CASE_NUMBERS, 0.0, -5.0]
        ),
        "fltno": pick_text("00012", "12", "000", "120"),
        "visatype": pick_text("B2", "WT"),
    }
    selected_columns = (
        rng.sample(list(row), rng.randrange(3, 8)) if rng.random() < 0.05 else row
    )
    return {name: row[name] for name in selected_columns}


def _make_immigration_updates(
    rng: random.Random, initial_rows: list[dict]
) -> list[dict]:
    """Generate new records, exact duplicates, and single-column updates to existing records."""
    rows = [_make_immigration_record(rng, 200) for _ in range(80)] + rng.sample(
        initial_rows, 40
    )
    for row in rng.sample(initial_rows, 80):
        rows.append(
            row | dict([rng.choice(list(_make_immigration_record(rng, 150).items()))])
        )
    return rows


def _make_demographic_row(rng: random.Random) -> dict:
    def pick_population():
        return _pick_value(rng, [rng.randrange(1, 5) * 1000], [None, 0, -5, 2**31 - 1])

    return {
        "city": _pick_value(rng, CITIES, [None, ""]),
        "state": _pick_value(rng, ["nEW sTATE"], [None, ""]),
        "median_age": _pick_value(rng, [rng.uniform(20, 50)], [None, math.nan]),
        "male_population": pick_population(),
        "female_population": pick_population(),
        "total_population": pick_population(),
        "number_of_veterans": pick_population(),
        "foreign_born": pick_population(),
        "average_household_size": _pick_value(
            rng, [rng.uniform(2, 4)], [None, math.nan]
        ),
        "state_code": _pick_value(rng, [*STATES, "bw"], [None, "", " NA", "99"]),
        "race": _pick_value(rng, ["Alder", "alder", "Birch; Elm"], [None, ""]),
        "count": pick_population(),
    }


def _make_airport_row(rng: random.Random) -> dict:
    lon, lat = rng.choice(
        [(-100, 35), (-80.3, 45.2), (-97.27, 41.2), (179.99, 0), (-179.99, 0)]
    )
    jittered_coords = (
        f"{lon + rng.uniform(-0.01, 0.01):.5f}, {lat + rng.uniform(-0.03, 0.03):.5f}"
    )
    edge_case_coords = [
        None,
        "",
        "1e1, 5",
        "181, 0",
        "-88,5; 41,2",
        " -33 , 89.9 ",
        "180,0",
        "-180,0",
    ]
    regions = [f"US-{state.lower()}" for state in STATES]
    names = [
        '"Old" Field, East',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "  #pad ",
        "NA",
        '"',
    ]
    return {
        "ident": _pick_value(
            rng, [f"{rng.randrange(200):04d}"], [None, "", "1E5", "#1"]
        ),
        "type": _pick_value(rng, ["helipad"], [None, ""]),
        "name": _pick_value(rng, names, [None, "", "空港"]),
        "elevation_ft": _pick_value(rng, [12.0, -3.25], [None, math.nan]),
        "continent": "NA",
        "iso_country": _pick_value(rng, ["US"], [None, "", "us", "US ", "NA"]),
        "iso_region": _pick_value(rng, regions, [None, "", "US-", "U-a-b", "x"]),
        "municipality": _pick_value(rng, CITIES, [None, ""]),
        "gps_code": _pick_value(rng, ["007"], [None, ""]),
        "coordinates": _pick_value(rng, [jittered_coords], edge_case_coords),
    }


def _make_temperature_rows(rng: random.Random) -> list[dict]:
    bad_dates = [
        None,
        "",
        "unknown",
        "2011-02-30",
        "2009-7-1",
        "0000-01-01",
        "0999-05-17",
    ]
    rows = []
    for country in ["United States", "Cap D'Or"]:
        for city, latitude, longitude in TEMPERATURE_SITES:
            gap_start = rng.randrange(24, 30)
            missing_months = {
                *range(gap_start, gap_start + rng.choice([1, 5, 12, 13])),
                *range(60, 200),
            }
            for month in sorted({*range(rng.choice([5, 220, 220]))} - missing_months):
                row = {
                    "dt": f"{1990 + month // 12}-{month % 12 + 1:02d}-01",
                    "average_temperature": 9
                    - 12 * math.cos(month / 1.91)
                    + rng.random(),
                    "average_temperature_uncertainty": _pick_value(
                        rng, [0.25], [None, math.nan]
                    ),
                    "city": city,
                    "latitude": latitude,
                    "longitude": longitude,
                    "country": country,
                }
                corruptions = [
                    {"dt": rng.choice(bad_dates)},
                    {"average_temperature": rng.choice([None, math.nan, 1e-7, 30.5])},
                    {"country": rng.choice(COUNTRIES), "average_temperature": math.inf},
                    {"country": rng.choice(COUNTRIES)},
                    {"city": ""},
                ]
                rows += (
                    [row, row | rng.choice(corruptions)]
                    if rng.random() < 0.2
                    else [row]
                )
    return rows


def _make_label_rows() -> list[tuple]:
    sheets = {
        "I94CIT & I94RES": [
            ("101", " Aland "),
            ("0101", "Later caption"),
            (" 102", None),
            ("0", "Stateless"),
            ("104", "Aland"),
            ("one", "A word"),
            ("1234567890", "Too long"),
            ("-5", "Negative"),
        ],
        "I94ADDR": [
            ("NA", "North"),
            ("BW ", ""),
            ("XF", "North"),
            ("99", "Other"),
            ("EE", "East"),
        ],
        "I94PORT": [
            ("AAA", "LAKE AS, NA  "),
            ("AAA", "Later caption"),
            ("047", "Pier 4, twin , bw"),
            ("BBB", "twins,xf"),
            ("DDD", "ñandú, QV"),
            ("EEE", "NO COMMA"),
            ("FFF", None),
            ("GGG", "TWNI, NA"),
            ("HHH", ","),
            ("  ", "Blank code"),
            (None, None),
        ],
        "I94MODE": [("1", "Air"), ("2", "Sea")],
        "I94VISA": [("1", "Business"), ("2", "Pleasure"), ("3.0", "Student")],
        "Flags Meaning": [("G", "Admitted"), ("O", "Departed"), ("m", "Matched")],
        "Notes": [("AAA", "Not a label")],
    }
    return [
        (sheet, row_no, code, label)
        for sheet, rows in sheets.items()
        for row_no, (code, label) in enumerate(rows, 1)
    ]


def _make_line_archive_rows(rng: random.Random) -> list[tuple]:
    files = {}
    for table, make_row in [
        (schemas.RAW_IMMIGRATION, lambda: _make_immigration_record(rng, 150)),
        (schemas.RAW_DEMOGRAPHIC, lambda: _make_demographic_row(rng)),
        (schemas.RAW_AIRPORT, lambda: _make_airport_row(rng)),
    ]:
        column_names = list(table.columns)
        layouts = {
            "plain.csv": column_names,
            "shuffled 100%.csv": rng.sample(
                [*column_names, "", "remark"], len(column_names) + 2
            ),
            "deeper/_lacks-a-column.csv": [
                name for name in column_names if name != table.required[0]
            ],
            "only-required.csv": list(table.required),
        }
        for file_name, columns in layouts.items():
            header = _format_csv_line(table.separator, map(table.header, columns))
            body = [
                _make_ragged_line(rng, table, columns, make_row()) for _ in range(40)
            ]
            files[f"{table.dataset}/{file_name}"] = [
                header,
                *body,
                "",
                "   ",
                header,
                header,
            ]
        plain_lines = files[f"{table.dataset}/plain.csv"]
        files[f"{table.dataset}/header-only.csv"] = plain_lines[:1]
        files[f"{table.dataset}/no-header.csv"] = [None, *plain_lines[:3]]

    readings = _make_temperature_rows(rng)
    columns = list(schemas.RAW_TEMPERATURE.columns)[:6]
    for part, country in enumerate(
        ["United States", "United States", *filter(None, COUNTRIES)]
    ):
        body = [
            _make_ragged_line(rng, schemas.RAW_TEMPERATURE, columns, row)
            for row in rng.sample(readings, 30)
        ]
        files[f"temperature/Country={quote(country, safe=' ,+')}/{part}.csv"] = [
            *body,
            "",
            " ",
        ]
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def _make_ragged_line(
    rng: random.Random, table: schemas.RawTable, columns: list[str], row: dict
) -> str:
    numeric_edge_cases = [
        "n/a",
        " 12 ",
        "+1.5e1",
        "1e999",
        "0x10",
        "5d",
        "1,5",
        "-7.9",
        "NaN",
    ]
    fields = [
        (
            row.get(name)
            if table.columns.get(name, "string") == "string" or rng.random() < 0.9
            else rng.choice(numeric_edge_cases)
        )
        for name in columns
    ]
    ragged_variants = [fields[:-2], [*fields, ""], [*fields, "x"]]
    return _format_csv_line(
        table.separator, _pick_value(rng, [fields], ragged_variants)
    )


def _format_csv_line(separator: str, fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerow(fields)
    return buffer.getvalue().replace("\r", "").replace("\n", "")
