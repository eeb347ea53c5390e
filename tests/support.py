"""Helpers for writing small test tables and comparing results with reference SQL."""

import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from simtally.definitions import sql_definition, with_shared_views

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_FEED_SCHEMA = {"row_id": _LONG, "iccid": _TEXT, "received_at": _TIME}
_MASTER_SCHEMA = {"load_seq": _LONG, "sim_no": _TEXT, "country": _TEXT}
_HISTORY_SCHEMA = {"sim_no": _TEXT, "activation_date": pa.date32()}
_FILES_SCHEMA = {
    "file_id": _LONG,
    "file_name": _TEXT,
    "received_at": _TIME,
    "xlsx": pa.binary(),
}
SCHEMAS = {
    "eu_feed": {
        "row_id": _LONG,
        "iccid": _TEXT,
        "ga_date": _TEXT,
        "received_at": _TIME,
    },
    "usa_feed": _FEED_SCHEMA,
    "tha_feed": _FEED_SCHEMA,
    "eu_master": {"sim_no": _TEXT, "country": _TEXT, "group_name": _TEXT},
    "usa_master": _MASTER_SCHEMA,
    "tha_master": _MASTER_SCHEMA,
    "eu_history": _HISTORY_SCHEMA,
    "usa_history": _HISTORY_SCHEMA,
    "tha_history": {"sim_no": _TEXT, "activation_date": _TIME},
    "feed_workbooks": _FILES_SCHEMA,
    "outlet_workbooks": _FILES_SCHEMA | {"outlet_id": _LONG},
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Force large-table code paths on small inputs: disable broadcast joins and split skewed keys.
LARGE_SCALE_CONF = {
    "spark.simtally.join.broadcastIds": "0",
    "spark.simtally.join.sampleFraction": "1",
    "spark.simtally.join.rowsPerTask": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_parquet_file(path, table_name, rows):
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(tables_dir, **rows):
    """Write all input tables to ``tables_dir`` as Parquet. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            Path(tables_dir, f"{table_name}.parquet"),
            table_name,
            rows.get(table_name, []),
        )
    return tables_dir


@contextmanager
def session_conf(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_in_threads(func, names):
    """Call ``func`` for each name in a thread pool and return the completed futures by name.

    Small jobs mostly wait on query planning, so running them concurrently is much faster.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def bag(rows):
    """Return the rows as a multiset, with floats rounded to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_ordered(summary_df):
    """Collect the summary rows sorted by ``row_no``, omitting that column."""
    return [tuple(row)[1:] for row in sorted(summary_df.collect())]


def get_query_plan(rows):
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_conf(rows.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    baseline_id = get_latest_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )


def _connect_database(tables_dir):
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_sql(tables_dir, statement):
    """Run a SQL statement in DuckDB with the shared views available and return its rows."""
    return _connect_database(tables_dir).sql(with_shared_views(statement)).fetchall()


def assert_matches_definition(job, result_df, tables_dir):
    connection = _connect_database(tables_dir)
    expected = connection.sql(sql_definition(job))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = bag(expected.fetchall())
    actual_rows = bag(result_df)
    assert (
        actual_rows == expected_rows
    ), f"missing {list(expected_rows - actual_rows)[:5]}, unexpected {list(actual_rows - expected_rows)[:5]}"
