"""Tests for batched writes from executors to a directory and to a fake MongoDB client."""

import json
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from gradehouse.cli import main
from gradehouse.jobs.publishing import (
    document_batch_write,
    migrate_to_store,
    mirror_warehouse,
)
from gradehouse.jobs.refresh import OUTPUT_TABLES, warehouse_refresh
from gradehouse.operators.staging import stage
from gradehouse.options import MONGO_URI_ENV_VAR
from gradehouse.plans.dimensions import DIMENSION_BUILDERS
from gradehouse.sinks.document_store import (
    FolderStore,
    IncompleteWriteError,
    MongoStore,
    replace_collection,
)
from gradehouse.sinks.warehouse import Warehouse
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql
from tests.conditions import NO_BROADCAST_CONF, configured


@pytest.fixture
def mongo(spark, tmp_path):
    spark.sparkContext.addPyFile(
        str(Path(__file__).parent / "stand_ins" / "pymongo.py")
    )
    return MongoStore(str(tmp_path), "school")


def get_recorded_calls(store, method):
    calls = (json.loads(path.read_text()) for path in Path(store.uri).glob("*.json"))
    return [call for call in calls if call["method"] == method]


@pytest.mark.parametrize(
    ("rows", "sizes"), [(0, []), (999, [999]), (1000, [1000]), (2001, [1000, 1000, 1])]
)
def test_task_sends_full_batches_then_remainder(spark, warehouse, rows, sizes):
    warehouse.replace("things", spark.range(-5, 0))
    stats = replace_collection(
        FolderStore(warehouse), "things", spark.range(0, rows, 1, 1), "id"
    )
    files = sorted(Path(warehouse.root).rglob("batch-*"))
    assert [len(file.read_text().splitlines()) for file in files] == sizes
    assert stats == (rows, len(sizes), max(sizes, default=0))
    assert_rows_equal(warehouse.read("things"), list(zip(range(rows))))


def test_task_retry_does_not_write_duplicates(spark, warehouse):
    class FlakyStore(FolderStore):
        def sender(self, staging_dir, key):
            base_sender = super().sender(staging_dir, key)

            @contextmanager
            def flaky_sender():
                with base_sender() as send:

                    def send_then_fail(batch_index, documents):
                        send(batch_index, documents)
                        if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                            raise ConnectionError("lost on purpose")

                    yield send_then_fail

            return flaky_sender

    df = spark.range(100).repartition(2)
    stats = replace_collection(FlakyStore(warehouse), "things", df, "id", batch_size=10)
    assert stats.documents == 100
    assert_rows_equal(warehouse.read("things"), list(zip(range(100))))


@pytest.mark.parametrize("school", ["small_school", "odd_school", "empty_school"])
def test_writes_each_grade_once_with_explicit_nulls(spark, request, school):
    source_dir = request.getfixturevalue(school)
    counts = run_sql(source_dir, "SELECT count(*), count(*) - count(valeur) FROM note")
    [(row_count, null_count)] = collect_sorted_rows(counts)
    assert_rows_equal(
        document_batch_write(spark, source_dir),
        [(row_count, row_count, row_count, null_count, min(row_count, 1000))],
    )


def test_path_without_scheme_uses_default_filesystem(spark, worked_school, tmp_path):
    mount_table = f"m{uuid.uuid4().hex}"
    physical_dir = tmp_path / "real"
    virtual_dir = tmp_path / "apparent"
    physical_dir.mkdir()
    link_key = f"fs.viewfs.mounttable.{mount_table}.link.{virtual_dir}"
    with configured(
        spark,
        {"fs.defaultFS": f"viewfs://{mount_table}/", link_key: physical_dir.as_uri()},
    ):
        report_df = document_batch_write(
            spark, worked_school.as_uri(), virtual_dir / "a warehouse"
        )
        assert_rows_equal(report_df.select("written", "stored"), [(12, 12)])
    assert list(physical_dir.rglob("batch-*")) and not virtual_dir.exists()


def test_incomplete_write_is_not_published(spark, warehouse, tmp_path):
    class WrongPathStore(FolderStore):
        def sender(self, staging_dir, key):
            return super().sender(str(tmp_path / "elsewhere"), key)

    warehouse.replace("things", spark.range(1))
    with pytest.raises(IncompleteWriteError, match="0 of 5"):
        replace_collection(WrongPathStore(warehouse), "things", spark.range(5), "id")
    assert_rows_equal(warehouse.read("things"), [(0,)])


def test_migrates_query_to_mongodb_and_reports_nulls(
    spark, mongo, worked_school, caplog
):
    query = "SELECT type_evaluation, id_matiere FROM note"
    report_df = migrate_to_store(spark, worked_school, query, mongo, "kinds")
    assert_rows_equal(
        report_df,
        [("type_evaluation", 1, 8.3, 12, 12, 1), ("id_matiere", 0, 0.0, 12, 12, 0)],
    )
    warnings = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert warnings == ["kinds.type_evaluation is null in 1 of 12 rows (8.3%)"]


def test_cli_migrates_to_mongodb(spark, mongo, worked_school, monkeypatch):
    monkeypatch.setenv(MONGO_URI_ENV_VAR, mongo.uri)
    cli_args = ["--source", str(worked_school), "--to", "school"]
    assert main(["migrate", "labels", "SELECT libelle FROM matiere", *cli_args]) == 0
    assert mongo.census("labels").documents == 3


def test_mirror_copies_all_output_tables(spark, warehouse, worked_school, tmp_path):
    warehouse_refresh(spark, worked_school, warehouse)
    mirror = Warehouse(spark, tmp_path / "mirror")
    counts_df = mirror_warehouse(warehouse, FolderStore(mirror))
    assert_rows_equal(
        counts_df, [(table, warehouse.count(table)) for table in OUTPUT_TABLES]
    )
    for table in OUTPUT_TABLES:
        assert_rows_equal(
            mirror.read(table), collect_sorted_rows(warehouse.read(table))
        )


def test_mongodb_replace_upserts_batches_to_staging_collection_then_renames(
    spark, mongo
):
    df = spark.range(0, 3, 1, 1).selectExpr(
        "id", "DATE '2025-01-15' AS day", "int(NULL) AS mark"
    )
    replace_collection(mongo, "things", df, "id", batch_size=2)
    batches, [rename] = get_recorded_calls(mongo, "bulk_write"), get_recorded_calls(
        mongo, "rename"
    )
    assert sorted(len(batch["argument"]) for batch in batches) == [1, 2]
    assert all(batch["on"] == rename["on"] != ["school", "things"] for batch in batches)
    assert (rename["argument"], rename["dropTarget"]) == ("things", True)
    document = {"id": 2, "day": "2025-01-15", "mark": None}
    expected_request = {"match": {"_id": 2}, "document": document, "upsert": True}
    assert [expected_request] in [batch["argument"] for batch in batches]


def test_mongodb_replace_creates_empty_collection_for_empty_input(spark, mongo):
    replace_collection(mongo, "things", spark.range(0), "id")
    [create], [rename] = get_recorded_calls(
        mongo, "create_collection"
    ), get_recorded_calls(mongo, "rename")
    assert rename["on"] == ["school", create["argument"]]
    assert not get_recorded_calls(mongo, "bulk_write")


def test_mongodb_upsert_writes_directly_to_target_collection(spark, mongo):
    mongo.upsert("things", spark.range(1), "id")
    assert [call["on"] for call in get_recorded_calls(mongo, "bulk_write")] == [
        ["school", "things"]
    ]
    assert not get_recorded_calls(mongo, "rename")


def test_refresh_mirrors_only_dimensions_and_report_when_quality_gate_fails(
    spark, mongo, warehouse, worked_school, monkeypatch
):
    monkeypatch.setenv(MONGO_URI_ENV_VAR, mongo.uri)
    warehouse.replace("fait_notes", spark.range(1))
    cli_args = ["--source", str(worked_school), "--target", warehouse.root]
    assert main(["refresh", *cli_args, "--threshold", "0", "--mirror", "school"]) == 0
    assert {call["argument"] for call in get_recorded_calls(mongo, "rename")} == set(
        DIMENSION_BUILDERS
    )
    [report_write] = (
        call
        for call in get_recorded_calls(mongo, "bulk_write")
        if call["on"][1] == "qc_report"
    )
    assert report_write["argument"][0]["match"] == {"_id": "dernier_rapport"}


@pytest.mark.parametrize("stored", [True, False])
def test_streams_large_table_from_staged_files_without_sorting(
    spark, warehouse, stored
):
    df = spark.range(5, 0, -1, 1)
    df = stage(df) if stored else df
    stage_patch = patch("gradehouse.sinks.document_store.stage", wraps=stage)
    with configured(spark, NO_BROADCAST_CONF), stage_patch as stage_spy:
        replace_collection(FolderStore(warehouse), "things", df, "id", batch_size=3)
    files = sorted(Path(warehouse.root).rglob("batch-*"))
    batches = [
        [json.loads(line)["id"] for line in file.read_text().splitlines()]
        for file in files
    ]
    assert batches == [[5, 4, 3], [2, 1]]
    assert stage_spy.called != stored
