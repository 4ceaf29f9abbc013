"""Helpers for writing small test tables and comparing results."""

import gzip
import math
import uuid
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.schemas import INSIGHT_COLUMNS, TABLES


class Dataset(NamedTuple):
    """A Spark session and data directory, the first two arguments of every job."""

    spark: SparkSession
    dir: str


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def write_tables(data_dir, **tables):
    """Write all input tables from lists of dicts. Omitted tables are empty, omitted columns null."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def frame(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def records(result):
    return [row.asDict() for row in result.collect()]


def index_by_id(result):
    """Index result rows by `unique_id`, asserting that there are no duplicates."""
    rows = result if isinstance(result, list) else records(result)
    rows_by_id = {row["unique_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def as_json(row):
    """Convert an insights row to the JSON record sent to downstream services."""
    record = {
        "carType" if name == "car_type" else name: row[name] for name in INSIGHT_COLUMNS
    }
    return record | {"date": row["date"] and row["date"].isoformat()}


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected):
    """Assert equal rows in any order, with the same column order and a 1e-9 float tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def write_gzip(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def read_output_lines(output_dir):
    """Read all lines from the plain or gzipped part files in a Spark output directory."""
    lines = []
    for path in sorted(Path(output_dir).glob("part-*")):
        content = (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        lines += content.decode().split("\n")[:-1]
    return lines


def physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def shuffles_stored_rows(result):
    """Return whether the physical plan has a bucketed scan anywhere below an exchange."""
    exchange_depth = math.inf
    for line in physical_plan(result).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if depth <= exchange_depth:
            exchange_depth = depth if "Exchange" in node.split(" ")[0] else math.inf
        elif "Bucketed" in node:
            return True
    return False


def collect_stage_metrics(spark, action, *metrics):
    """Run `action` and return its result, followed by each metric summed over its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return result, *(
        sum(getattr(stage, name)() for stage in stages) for name in metrics
    )


def isolated_session(spark, settings):
    """Create a session on the same SparkContext whose settings do not affect other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


class Stopped(Exception):
    """Raised to simulate a process crash in the middle of a job."""


class CommitFaultInjector:
    """Fail a store's writer once, just before or just after it commits a given batch."""

    def __init__(self, touch):
        self._touch = touch
        self._after_commit = {}

    def plan(self, store_path, batch, after_commit=False):
        self._after_commit[f"{store_path}/_commits/{batch}"] = after_commit

    def touch(self, spark, path):
        if self._after_commit.get(path, True):
            self._touch(spark, path)
        if self._after_commit.pop(path, None) is not None:
            raise Stopped(path)
