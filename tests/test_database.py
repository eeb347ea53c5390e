"""Tests for the JDBC source, using Spark's bundled in-memory Derby. No server is required."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from simtally import Tables
from simtally.operators.conform import MissingColumnError
from simtally.plans.ingest import database_extract
from simtally.plans.primary import country_yoy, prior_year_scan
from simtally.sources.database import Database
from simtally.sources.tables import HISTORIES, MASTERS
from tests.support import assert_matches_definition, bag, get_query_plan, write_tables

JDBC_URL = "jdbc:derby:memory:cards;create=true"
TABLE_NAMES = {name: f"ops_{name}" for name in MASTERS + HISTORIES}
SQL_TYPES = {"string": "VARCHAR(2000)", "timestamp_ntz": "TIMESTAMP"}


def literal(value):
    if value is None:
        return "NULL"
    return (
        str(value)
        if isinstance(value, int)
        else "'" + str(value).replace("'", "''") + "'"
    )


@pytest.fixture(scope="module")
def originals(spark, awkward_dir, tmp_path_factory):
    """Load the edge-case tables into Derby and return the file-backed originals."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    tables = Tables.open(spark, awkward_dir)
    connection = spark._jvm.java.sql.DriverManager.getConnection(JDBC_URL)
    execute = connection.createStatement().execute
    for name, db_table in TABLE_NAMES.items():
        df = tables.raw(name)
        columns = ", ".join(
            f"{field} {SQL_TYPES.get(dtype, dtype)}" for field, dtype in df.dtypes
        )
        execute(f"CREATE TABLE {db_table} (unrelated INT, {columns})")
        rows = [f"(7, {', '.join(map(literal, row))})" for row in df.collect()]
        for start in range(0, len(rows), 50):
            execute(
                f"INSERT INTO {db_table} VALUES {', '.join(rows[start:start + 50])}"
            )
    connection.close()
    return tables


@pytest.mark.parametrize("connections", [1, 3, 12])
def test_extract_copies_each_row_once_for_any_partition_count(
    spark, originals, awkward_dir, tmp_path, connections
):
    source = Database(
        JDBC_URL, table_names=TABLE_NAMES, connections=connections
    ).tables(spark)
    assert source.raw("eu_history").rdd.getNumPartitions() == connections
    summary_df = database_extract(spark, source, tmp_path)
    assert_matches_definition(database_extract, summary_df, awkward_dir)
    for name, extracted_df in (
        Tables.open(spark, tmp_path).raws(list(TABLE_NAMES)).items()
    ):
        assert extracted_df.dtypes == originals.raw(name).dtypes
        assert bag(extracted_df) == bag(originals.raw(name))


@pytest.mark.parametrize("name", ["usa_history", "tha_history"])
def test_placeholder_dates_do_not_cause_partition_skew(spark, originals, name):
    df = Database(JDBC_URL, table_names=TABLE_NAMES).read(spark, name)
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert max(sizes) < sum(sizes) / 2


def test_prior_year_date_filter_is_pushed_down(spark, originals, awkward_dir):
    db_tables = Database(JDBC_URL, table_names=TABLE_NAMES).tables(spark)
    source = db_tables.replacing({"eu_feed": originals.raw("eu_feed")})
    plan = get_query_plan(prior_year_scan(spark, source))
    assert "*GreaterThanOrEqual(ACTIVATION_DATE,2024-03-01)" in plan
    assert "*LessThan(ACTIVATION_DATE,2024-03-10)" in plan
    assert_matches_definition(country_yoy, country_yoy(spark, source), awkward_dir)


@pytest.mark.parametrize("market", ["EU", "THA"])
def test_requested_date_range_is_partitioned_across_connections(
    spark, originals, market
):
    database = Database(JDBC_URL, table_names=TABLE_NAMES)
    date_range = (date(2024, 2, 20), date(2024, 3, 12))
    predicates = database.predicates(spark, f"{market.lower()}_history", date_range)
    bounds = set(re.findall(r"'([\d-]{10})", " ".join(predicates)))
    assert (
        len(bounds) == 7
        and str(date_range[0]) < min(bounds)
        and max(bounds) <= str(date_range[1])
    )
    history_df = database.tables(spark).history(market, days=date_range)
    assert history_df.select(spark_partition_id()).distinct().count() >= 7
    assert bag(history_df) == bag(originals.history(market, days=date_range))


def test_ids_are_partitioned_into_balanced_ranges(spark, originals):
    sim_values = ", ".join(f"('89{i}''{chr(92) * (i % 7 == 0)}')" for i in range(320))
    subquery = f"(VALUES {sim_values}) AS t (sim_no)"
    database = Database(JDBC_URL, table_names={"eu_master": subquery}, connections=16)
    assert not any(
        "LIKE" in predicate for predicate in database.predicates(spark, "eu_master")
    )
    sizes_df = database.read(spark, "eu_master").groupBy(spark_partition_id()).count()
    num_partitions, total_rows, max_rows = sizes_df.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    assert num_partitions >= 15 and total_rows == 320 and max_rows <= 25


def test_supports_custom_partition_expression(spark, originals):
    database = Database(
        JDBC_URL,
        table_names=TABLE_NAMES,
        divide_by={"eu_master": "MOD(LENGTH(sim_no), 8)"},
    )
    assert all(
        "LENGTH" in predicate for predicate in database.predicates(spark, "eu_master")
    )
    assert bag(database.tables(spark).raw("eu_master")) == bag(
        originals.raw("eu_master")
    )


def test_extract_fails_on_missing_column_before_writing(spark, originals, tmp_path):
    misconfigured_db = Database(
        JDBC_URL, table_names=TABLE_NAMES | {"tha_history": "ops_tha_master"}
    )
    with pytest.raises(
        MissingColumnError, match="tha_history lacks the column activation_date"
    ):
        database_extract(spark, misconfigured_db.tables(spark), tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.xfail(
    raises=AssertionError,
    strict=True,
    reason="Spark's generic JDBC dialect shifts zone-less timestamps from before 1582",
)
def test_preserves_pre_gregorian_timestamps(spark, originals):
    subquery = "(VALUES ('1', TIMESTAMP('0025-03-02 10:00:00'))) AS t (sim_no, activation_date)"
    df = Database(JDBC_URL, table_names={"tha_history": subquery}).read(
        spark, "tha_history"
    )
    assert df.first()[1] == datetime(25, 3, 2, 10)


def test_extract_rejects_overwriting_its_source(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "my tables", eu_master=[("1", "Peru", "Retail")]
    )
    with pytest.raises(ValueError, match="its own source"):
        database_extract(spark, source_dir, f"{source_dir}/../my tables/")
    assert Tables.open(spark, source_dir).raw("eu_master").count() == 1


def test_repr_omits_credentials():
    # Dummy password used only in this test.
    assert "sesame" not in repr(
        Database("jdbc:x://host?password=sesame", {"password": "sesame"})
    )
