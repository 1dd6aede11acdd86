"""Test warehouse replace, append and upsert operations, including failure recovery."""

import json
import os
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gradehouse.jobs.loading import reload_table
from gradehouse.operators.buckets import BucketSpec
from gradehouse.operators.staging import create_small_df
from gradehouse.sinks.warehouse import COMPRESSED_WRITE_OPTIONS, Warehouse
from tests.comparing import assert_rows_equal
from tests.conditions import (
    NO_BROADCAST_CONF,
    FailingWarehouse,
    configured,
    get_shuffle_keys,
)
from tests.schools import SPECIAL_CHARS_NAME


@pytest.fixture(params=["parquet", "json"])
def either(request, spark, tmp_path):
    return Warehouse(spark, tmp_path / "a warehouse", request.param)


def test_round_trip_preserves_values(spark, either):
    schema = (
        "s string, d date, t timestamp_ntz, v decimal(5,2), x double, a array<long>"
    )
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 1)
    rows = [
        (SPECIAL_CHARS_NAME, date.min, timestamp, Decimal("-0.10"), 0.1, [None, 2**62]),
        ("", *[None] * 5),
    ]
    assert either.replace("things", create_small_df(spark, rows, schema)) == 2
    assert_rows_equal(either.read("things"), rows)


def test_replace_overwrites_rows_and_schema(spark, either):
    either.replace("things", spark.range(5).withColumn("old", F.lit("x")))
    filtered_df = either.read("things").where("id = 3")
    either.replace("things", filtered_df.selectExpr("id", "int(NULL) new"))
    assert [
        json.loads(row.document) for row in either.documents("things").collect()
    ] == [{"id": 3, "new": None}]
    assert either.replace("things", spark.range(0)) == 0
    assert (either.tables(), either.read("things").collect()) == (["things"], [])


def test_upserts_deletes_and_appends_match_dict_model(spark, either):
    rng = random.Random(5)
    expected = dict.fromkeys(range(100), "first")

    def create_df(rows):
        return create_small_df(spark, rows.items(), "id long, text string").coalesce(2)

    either.upsert("things", create_df(expected), "id")
    for step in range(5):
        affected_keys = dict.fromkeys(rng.sample(range(90, 110), 10))
        rows = {
            key: rng.choice([None, f"step {step}"]) for key in list(affected_keys)[:6]
        }
        either.upsert("things", create_df(rows), "id", among=create_df(affected_keys))
        either.append("things", create_df({-1 - step: "added"}))
        expected = (
            {key: expected[key] for key in expected.keys() - affected_keys}
            | rows
            | {-1 - step: "added"}
        )
        assert_rows_equal(either.read("things"), list(expected.items()))
    assert either.count("things") == len(expected)
    assert either.obsolete_folders(
        "things"
    ), "the patches were never folded into the table"


def test_small_upsert_does_not_rewrite_table(spark, warehouse):
    warehouse.replace("things", spark.range(1000))
    original_files = set(warehouse.read("things").inputFiles())
    warehouse.upsert("things", spark.range(999, 1001), "id")
    assert original_files < set(warehouse.read("things").inputFiles())
    assert (warehouse.count("things"), warehouse.obsolete_folders("things")) == (
        1001,
        [],
    )


def test_append_is_idempotent_per_batch(spark, warehouse):
    for batch_id in (0, 0, 1, 1, 0, 2):
        warehouse.append("things", spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(warehouse.read("things"), [(0,), (1,), (2,)])


def test_replace_and_upsert_are_idempotent_per_batch(spark, warehouse):
    for batch_id in (0, 0, 1, 1):
        count = warehouse.count("things")
        warehouse.replace("things", spark.range(count + 1), batch_id)
    for batch_id in (2, 2, 1):
        count = warehouse.count("things")
        warehouse.upsert("things", spark.range(count, count + 1), "id", batch=batch_id)
    assert_rows_equal(warehouse.read("things"), [(0,), (1,), (2,)])


def test_many_appends_are_compacted_into_one_directory(spark, warehouse, monkeypatch):
    monkeypatch.setattr("gradehouse.sinks.warehouse.MAX_PARTS", 2)
    for batch_id in (0, 1, 2, 2):
        warehouse.append("things", spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(warehouse.read("things"), [(0,), (1,), (2,)])
    assert (
        len({Path(file).parent for file in warehouse.read("things").inputFiles()}) == 1
    )


def test_upserted_table_supports_read_without_key_and_upsert_on_different_key(
    spark, warehouse
):
    warehouse.replace("things", spark.range(100).selectExpr("id", "id AS code"))
    warehouse.upsert("things", spark.sql("SELECT 0L AS id, -1L AS code"), "id")
    assert_rows_equal(
        warehouse.read("things", "code long").where("code < 2"), [(-1,), (1,)]
    )
    warehouse.upsert("things", spark.sql("SELECT -2L AS id, 1L AS code"), "code")
    assert_rows_equal(warehouse.read("things").where("code < 2"), [(0, -1), (-2, 1)])


def test_uncommitted_write_is_not_visible(spark, warehouse):
    warehouse.replace("kept", spark.range(2))
    for table in ("kept", "unborn"):
        with pytest.raises(RuntimeError, match="on purpose"):
            FailingWarehouse(warehouse, table).replace(table, spark.range(50))
    assert warehouse.tables() == ["kept"]
    assert_rows_equal(warehouse.read("kept"), [(0,), (1,)])
    with pytest.raises(LookupError, match="unborn"):
        warehouse.read("unborn")

    warehouse.replace("kept", spark.range(1))
    assert_rows_equal(warehouse.read("kept"), [(0,)])
    assert [Path(folder).is_dir() for folder in warehouse.obsolete_folders("kept")] == [
        True,
        True,
    ]


@pytest.mark.parametrize("name", ["", "..", "a/b", "_streams", "a*"])
def test_unsafe_table_name_is_rejected(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace(name, spark.range(1))


def test_sql_reads_stored_tables_without_replacing_temp_views(spark, warehouse):
    warehouse.replace("things", spark.range(3))
    spark.range(9).createOrReplaceTempView("things")
    query = "WITH big AS (SELECT * FROM Things WHERE id > 0) SELECT count(*), '{a}' FROM big;"
    assert_rows_equal(warehouse.sql(query), [(2, "{a}")])
    assert spark.table("things").count() == 9


def test_reload_reports_nulls_without_blocking(spark, warehouse):
    rows = [(1, None, ""), (2, None, None), (3, 1, "")]
    df = create_small_df(spark, rows, "a int, `b.c` int, d string")
    report = reload_table(warehouse, "things", df)
    assert (report.extracted, report.stored) == (3, 3)
    assert report.nulls == [("b.c", 2, 3, 66.7), ("d", 1, 3, 33.3)]


def test_large_document_collection_is_split_into_compressed_files(spark, warehouse):
    document_store = warehouse.for_documents()
    count = COMPRESSED_WRITE_OPTIONS["maxRecordsPerFile"] + 1
    document_store.replace(
        "things", spark.range(0, count, 1, 1).selectExpr("id", "int(NULL) mark")
    )
    files = list(Path(warehouse.root).rglob("part-*"))
    [uncompressed_bytes] = (
        document_store.documents("things").agg(F.sum(F.length("document"))).first()
    )
    assert len(files) == 2
    assert sum(file.stat().st_size for file in files) < uncompressed_bytes / 5

    document_store.append("things", spark.sql("SELECT -1L AS id, 7 AS mark"))
    totals_df = document_store.read("things").agg(F.count_distinct("id"), F.sum("mark"))
    assert_rows_equal(totals_df, [(count + 1, 7)])
    assert (
        document_store.documents("things").where("document LIKE '%null}'").count()
        == count
    )


def test_join_does_not_shuffle_bucketed_table(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "l'entrepot 1"))
    df = spark.range(100).selectExpr("id", "id % 10 AS owner")
    owners_df = spark.range(20).selectExpr("id AS name")
    assert warehouse.replace("things", df, buckets=BucketSpec(4, "owner")) == 100

    def join_owners():
        return warehouse.read_in_buckets("things").join(
            owners_df, F.expr("owner = name"), "left"
        )

    with configured(spark, NO_BROADCAST_CONF):
        assert get_shuffle_keys(join_owners()) == [(["name"], False)]
        updates_df = spark.range(98, 102).selectExpr("id", "15L AS owner")
        warehouse.upsert("things", updates_df, "id", among=spark.range(95, 102))
        unchanged_rows = [(n, n % 10, n % 10) for n in range(95)]
        assert_rows_equal(
            join_owners(), [*unchanged_rows, *((n, 15, 15) for n in range(98, 102))]
        )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("buckets_")
    ]
