"""Test data builders and helpers. All people, places and numbers are synthetic."""

import contextlib
import datetime
import io
import math
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.functions.dates import SAS_EPOCH
from landfall.plans.cleaning.immigration import clean_immigration
from landfall.sources.readers import Source
from landfall.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}
LABEL_COLUMNS = {
    "table_name": "string",
    "row_no": "bigint",
    "code": "string",
    "label": "string",
}


def to_sas_date(date: str) -> float:
    return float((datetime.date.fromisoformat(date) - SAS_EPOCH).days)


def record(cicid, **changes) -> dict:
    """Build a valid raw arrival record, overriding the columns given in `changes`."""
    defaults = {
        "cicid": cicid,
        "i94yr": 2016,
        "i94mon": 4,
        "i94cit": 101,
        "i94res": 102,
        "i94port": "AAA",
        "arrdate": to_sas_date("2016-04-10"),
        "i94mode": 1,
        "i94addr": "NA",
        "depdate": to_sas_date("2016-04-20"),
        "i94bir": 30,
        "i94visa": 2,
        "count": 1,
        "dtadfile": "20160411",
        "entdepa": "G",
        "entdepd": "O",
        "matflag": "M",
        "biryear": 1986,
        "dtaddto": "10092016",
        "gender": "F",
        "airline": "ZZ",
        "admnum": 0,
        "fltno": "00012",
        "visatype": "B2",
    }
    return defaults | changes


def make_arrow_table(columns: schemas.Columns, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(dicts, schema)


def frame(spark: SparkSession, columns: schemas.Columns, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def make_raw_immigration_df(spark: SparkSession, *records: dict) -> DataFrame:
    return frame(spark, schemas.RAW_IMMIGRATION.columns, records)


def arrivals(spark: SparkSession, *records: dict) -> DataFrame:
    return clean_immigration(make_raw_immigration_df(spark, *records))


def write_parquet_source(path: Path, table: schemas.RawTable, rows) -> Source:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.columns, rows), path)
    return Source(str(path))


def write_text_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse root as a new application with no persistent metastore would."""
    return Warehouse(
        warehouse.spark, warehouse.root, database=f"restarted_{uuid.uuid4().hex}"
    )


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each data file under `folder` to its modification time."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("part-*")
    }


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions as sorted tuples, nulls first."""
    selected_df = result.selectExpr(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def plan_of(result: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    """Return the great-circle distance in km between two (lat, lon) points given in degrees."""
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def reference_connected_components(nodes, edges) -> list[tuple]:
    """Return (node, minimum node in its component, component size) tuples by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
