"""Test the write semantics of keyed tables and the warehouse, including interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import array, isnull, lit, struct, upper

from casework.operators.joins import KeySet
from casework.schemas import SERVICE_REQUESTS, TableSpec
from casework.sources import tables as tables_module
from casework.sources.tables import Table
from casework.sources.warehouse import Warehouse, read_stored

TABLE_SPEC = TableSpec("notes", ("key",), {"key": "int", "note": "string"})


@pytest.fixture
def rows(spark):
    def make_df(notes: dict[int, str | None]):
        entries = [
            struct(lit(key), lit(note).cast("string")) for key, note in notes.items()
        ]
        return spark.tvf.inline(array(*entries)).toDF(*TABLE_SPEC.columns)

    return make_df


@pytest.fixture
def table(spark, output_dir):
    return Table(spark, output_dir, TABLE_SPEC)


def content(table, key_set=None) -> dict:
    records = table.read(key_set).collect()
    assert len(dict(records)) == len(records)
    return dict(records)


def list_folder_labels(table_dir: str) -> list[str]:
    return [path.name.partition("-")[2] for path in sorted(Path(table_dir).iterdir())]


def test_insert_absent_skips_existing_keys_and_upsert_overwrites_them(table, rows):
    assert not table.exists() and content(table) == {}
    assert table.insert_absent(rows({1: "a", 2: None})) == 2
    assert table.insert_absent(rows({2: "b", 3: "b"})) == 1
    assert content(table) == {1: "a", 2: None, 3: "b"}
    assert table.upsert(rows({1: None, 4: "c"})) == 2
    assert content(table) == {1: None, 2: None, 3: "b", 4: "c"}


def test_small_changes_are_merged_on_read_until_compaction(
    spark, table, rows, output_dir, monkeypatch
):
    monkeypatch.setattr(tables_module, "MAX_CHANGE_FOLDERS", 3)
    table.replace(
        spark.range(2000).selectExpr("int(id) AS key", "md5(string(id)) AS note")
    )
    expected = content(table)
    table.upsert(rows({1: "x", 2: "x", 3: None, 4: None}), remove=isnull("note"))
    table.insert_absent(rows({3: "back", 5: "ignored"}))
    table.upsert(rows({1: "y", 2: None}), remove=isnull("note"))
    expected = {k: v for k, v in expected.items() if k not in (2, 4)} | {
        1: "y",
        3: "back",
    }
    assert content(table) == expected
    assert content(table, KeySet(rows({1: "", 2: ""}), "key")) == {1: "y"}

    table.upsert(rows({-1: "z"}))
    assert list_folder_labels(output_dir) == [
        "full",
        "changed",
        "added",
        "changed",
        "full",
    ]
    assert content(table) == expected | {-1: "z"}


def test_large_changes_trigger_early_compaction(table, rows, output_dir):
    for note in "abc":
        table.upsert(rows({1: note}))
    assert list_folder_labels(output_dir) == ["full", "changed", "full"]


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    table.replace(rows({1: "a"}))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("note", upper("note")))
    assert dict(snapshot_df.collect()) == {1: "a"} and content(table) == {1: "A"}


def test_uncommitted_write_is_ignored(table, rows, output_dir):
    table.replace(rows({1: "a"}))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows({1: "lost"}).write.options(**no_success_marker).parquet(
        f"{output_dir}/00000002-full"
    )
    assert content(table) == {1: "a"}
    table.insert_absent(rows({2: "b"}))
    assert content(table) == {1: "a", 2: "b"}


def test_clean_start_hides_seed_data_and_state_without_deleting_files(
    spark, tables, output_dir
):
    data_dir = tables(service_requests=[("1",)])
    seeded_table = Warehouse(spark, output_dir, data_dir).table(SERVICE_REQUESTS)
    assert seeded_table.replace(seeded_table.read()) == 1
    files_before = set(Path(output_dir).rglob("*"))

    Warehouse(spark, output_dir, data_dir, clean=True)
    assert not Warehouse(spark, output_dir, data_dir).table(SERVICE_REQUESTS).exists()
    assert files_before < set(Path(output_dir).rglob("*"))


def test_reading_state_from_wrong_directory_fails(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="service_requests"):
        read_stored(spark, output_dir, SERVICE_REQUESTS)
