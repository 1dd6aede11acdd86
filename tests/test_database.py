"""Tests for JDBC reads, using the embedded Derby database bundled with Spark."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gradehouse.jobs.publishing import table_migration
from gradehouse.jobs.publishing_sql import TABLE_MIGRATION_SQL
from gradehouse.jobs.refresh import warehouse_refresh
from gradehouse.jobs.refresh_sql import WAREHOUSE_REFRESH_SQL
from gradehouse.plans.facts_sql import FACT_GRADES_SQL
from gradehouse.sources.database import Database
from gradehouse.sources.school import open_school
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.conditions import configured
from tests.schools import build_edge_case_tables, write_school


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = build_edge_case_tables()
    # JDBC's calendar cannot represent the dates skipped by the Julian-Gregorian cutover.
    tables["note"] = [grade for grade in tables["note"] if "1582-10-10" not in grade]
    return write_school(tmp_path_factory.mktemp("database"), **tables)


@pytest.fixture(scope="module")
def database(spark, folder):
    # Dummy credentials, used only in tests.
    database = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex}", "clerk", "not-a-secret"
    )
    credentials = {"user": database.user, "password": database.password}
    for table in ("note", "etudiant", "classe", "matiere", "professeur"):
        df = open_school(spark, folder)[table]
        df = df.toDF(*(name.upper() for name in df.columns))
        df.write.jdbc(f"{database.url};create=true", table, properties=credentials)
    spark.range(0).toDF("ID").write.jdbc(database.url, "vacant", properties=credentials)
    spark.sql("SELECT int(NULL) AS ID").write.jdbc(
        database.url, "blank", properties=credentials
    )
    return database


def test_read_table_preserves_types_and_values_in_non_utc_time_zone(
    spark, database, folder
):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert_matches_sql(
            database.read_table(spark, "etudiant"), folder, "FROM etudiant"
        )


def test_reads_tables_and_partitioned_queries_in_parallel(spark, database, folder):
    table_df = database.read_table(spark, "note")
    query_df = database.read_query(spark, "SELECT * FROM note; ", split_by="id_matiere")
    for grades_df in (table_df, query_df):
        assert grades_df.rdd.getNumPartitions() == database.connections
        assert_matches_sql(grades_df, folder, "FROM note")
    labels_df = database.read_table(spark, "(SELECT libelle FROM matiere) labels")
    assert_matches_sql(labels_df, folder, "SELECT libelle FROM matiere")


def test_pushes_queries_down_to_database(spark, database):
    assert_rows_equal(
        database.read_query(spark, "SELECT COUNT(*) AS n FROM classe;"), [(5,)]
    )
    assert_rows_equal(
        database.key_bounds(spark, "note", "id_matiere"), [(-1, 2**40, 25)]
    )
    assert_rows_equal(database.key_bounds(spark, "vacant", "id"), [(None, None, 0)])


@pytest.mark.parametrize(
    ("bounds", "ranges", "tasks"),
    [(None, None, 4), ((2, 6), 2, 2), ((500, 900), 7, 7), ((1, 1), 4, 1)],
)
def test_reads_each_row_once_for_any_bounds(
    spark, database, folder, bounds, ranges, tasks
):
    grades_df = database.read_ranges(spark, "note", "id_matiere", bounds, ranges)
    assert grades_df.rdd.getNumPartitions() == tasks
    assert_matches_sql(grades_df, folder, "FROM note")


def test_partitions_are_balanced_for_skewed_keys(spark, database):
    key_expr = (
        "CASE WHEN id < 3 THEN shiftleft(1L, 62) * (id - 1) WHEN id % 20 = 0 THEN NULL"
    )
    key_expr += " WHEN id % 10 = 1 THEN 7 ELSE bigint(pow(id % 211, 4)) END AS K"
    credentials = {"user": database.user, "password": database.password}
    spark.range(4000).selectExpr(key_expr).write.jdbc(
        database.url, "skewed", properties=credentials
    )
    counts_df = (
        database.read_table(spark, "skewed").groupBy(F.spark_partition_id()).count()
    )
    sizes = [row["count"] for row in counts_df.collect()]
    assert (len(sizes), sum(sizes)) == (4, 4000) and max(sizes) < 0.3 * 4000


@pytest.mark.parametrize(
    ("key", "declared"),
    [
        ('concat("l\'é ", id * id)', "VARCHAR(30)"),
        ("date_add('2000-01-01', int(id))", "DATE"),
    ],
)
def test_prefers_string_or_date_partition_key_over_skewed_integer(
    spark, database, key, declared
):
    table = f"by_{declared[:4]}"
    credentials = {"user": database.user, "password": database.password}
    nullable_key = f"if(id >= 0, {key}, NULL) AS `Its key`"
    keyed_df = spark.range(1800).selectExpr(
        "if(id % 2 = 0, 7, id % 50) AS HOT", nullable_key
    )
    writer = keyed_df.write.option("createTableColumnTypes", f"`Its key` {declared}")
    writer.jdbc(database.url, table, properties=credentials)
    null_key_df = spark.range(200).selectExpr("7L AS HOT")
    null_key_df.write.jdbc(database.url, table, "append", credentials)
    expected_df = keyed_df.unionByName(null_key_df, allowMissingColumns=True)
    extracted_df = open_school(spark, database).extract(f"SELECT * FROM {table}")
    for df in (database.read_table(spark, table), extracted_df):
        assert_rows_equal(
            df.groupBy(F.spark_partition_id()).count().select("count"), [(500,)] * 4
        )
        assert_rows_equal(df, [tuple(row) for row in expected_df.collect()])


def test_single_connection_reads_query_in_one_partition(spark, database, folder):
    grades_df = replace(database, connections=1).read_large_query(
        spark, "SELECT * FROM note"
    )
    assert grades_df.rdd.getNumPartitions() == 1
    assert_matches_sql(grades_df, folder, "FROM note")


def test_handles_empty_or_all_null_partition_column(spark, database):
    assert_rows_equal(database.read_ranges(spark, "vacant", "id"), [])
    assert_rows_equal(database.read_ranges(spark, "blank", "id"), [(None,)])
    null_date_df = database.read_large_query(
        spark, "SELECT CAST(NULL AS DATE) AS d FROM blank"
    )
    assert_rows_equal(null_date_df, [(None,)])


def test_refresh_from_jdbc_matches_refresh_from_files(
    spark, database, folder, warehouse
):
    assert_matches_sql(
        warehouse_refresh(spark, database, warehouse), folder, WAREHOUSE_REFRESH_SQL
    )
    assert_matches_sql(warehouse.read("fait_notes"), folder, FACT_GRADES_SQL)


@pytest.mark.parametrize("split_by", [None, "id_classe"])
def test_migration_pushes_query_down_to_database(spark, database, folder, split_by):
    migrated_df = table_migration(spark, database, split_by=split_by)
    assert_matches_sql(migrated_df, folder, TABLE_MIGRATION_SQL)


def test_password_is_not_exposed_in_query_plan_or_repr(spark, database, capsys):
    database.read_table(spark, "note").explain("extended")
    assert database.password not in capsys.readouterr().out + repr(database)
