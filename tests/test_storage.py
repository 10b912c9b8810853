import os
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import files, make_df, saturday, write_files
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.operators import raw_files
from wardline.schema import DECLARED_SCHEMA
from wardline.sources import (
    catalog,
    datasets,
    folders,
    json_parts,
    listing,
    paths,
    scratch,
)


def make_weekly_df(spark, *pairs):
    return make_df(
        spark,
        "value int, week date",
        ({"week": saturday(week), "value": value} for week, value in pairs),
    )


def test_round_trip_preserves_file_names_and_content(spark, tmp_path):
    documents = {
        "plain.json": "[]",
        "a b+%20#é.json": "ü\r\n😀",
        "looks.packed.gz": "text",
        "zero.json": "",
    }
    folder = str(tmp_path / "raw zone 100%")
    folders.add_files(files(spark, documents), folder)
    assert {
        name: (tmp_path / folder / name).read_bytes().decode()
        for name in os.listdir(folder)
    } == documents
    parts, tasks = json_parts.split(listing.list_visible_files(spark, folder), folder)
    assert_same_rows(
        json_parts.read(parts, folder, tasks).drop("modified_at"), documents.items()
    )


def test_add_files_does_not_overwrite_existing_file(spark, tmp_path):
    write_files(tmp_path, {"a.json": "old"})
    folders.add_files(files(spark, {"a.json": "new", "b.json": "new"}), str(tmp_path))
    assert_same_rows(
        folders.read_folder(spark, str(tmp_path)).drop("modified_at"),
        [("a.json", "old"), ("b.json", "new")],
    )


def test_add_files_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    df = spark.range(40, numPartitions=4).selectExpr(
        "concat(id, '.json') AS file_name", "string(id) AS content"
    )
    manifest = folders.add_files_with_manifest(
        df.mapInArrow(fail_on_first_attempt, df.schema), str(tmp_path)
    )
    assert_same_rows(manifest, df.select("file_name"))
    assert_same_rows(folders.read_folder(spark, str(tmp_path)).drop("modified_at"), df)


def test_add_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain file name"):
        folders.add_files(
            files(spark, {"../escaped.json": "[]"}), str(tmp_path / "raw")
        )
    assert not (tmp_path / "escaped.json").exists()


def test_inventory_lists_raw_folder(spark, tmp_path):
    write_files(
        tmp_path, {"f_20260410_000025.json": "é", "zero.json": "", ".hidden": "x"}
    )
    modified_at = utc(2026, 4, 10, 0, 1, 25, 500_000)
    for name in os.listdir(tmp_path):
        os.utime(tmp_path / name, (modified_at.timestamp(),) * 2)
    assert_same_rows(
        raw_files.build_inventory(folders.list_folder(spark, str(tmp_path))),
        [
            (
                "f_20260410_000025.json",
                2,
                modified_at,
                True,
                utc(2026, 4, 10, 0, 0, 25),
                60,
            ),
            ("zero.json", 0, modified_at, True, None, None),
        ],
    )


def test_inventory_lists_partitioned_dataset(spark, tmp_path):
    datasets.replace(make_weekly_df(spark, (0, 1), (1, 2)), str(tmp_path), ["week"])
    expected = [
        (str(path.relative_to(tmp_path)), path.stat().st_size)
        for path in tmp_path.glob("*/part-*")
    ]
    assert len(expected) == 2
    assert_same_rows(
        raw_files.build_inventory(folders.list_folder(spark, str(tmp_path))).select(
            "file_name", "size_bytes"
        ),
        expected,
    )


def test_replace_dataset_overwrites_all_partitions(spark, tmp_path):
    datasets.replace(
        make_weekly_df(spark, (0, 1), (1, 2), (2, 3)), str(tmp_path), ["week"]
    )
    assert collect_rows(
        datasets.replace(make_weekly_df(spark, (1, 9)), str(tmp_path), ["week"])
    ) == [(9, saturday(1))]


def test_weekly_dataset_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    dataset = datasets.WeeklyDataset(spark, str(tmp_path), make_weekly_df(spark).schema)
    dataset.replace_weeks(make_weekly_df(spark, (0, 1), (1, 2)))
    original_replace_partitions = datasets.replace_partitions

    def corrupt_partition_and_fail(df, folder, column):
        original_replace_partitions(make_weekly_df(spark, (1, -1)), folder, column)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(datasets, "replace_partitions", corrupt_partition_and_fail)
        dataset.replace_weeks(
            dataset.read().filter("value = 2").union(make_weekly_df(spark, (1, 3)))
        )
    dataset.recover()
    assert_same_rows(dataset.read(), make_weekly_df(spark, (0, 1), (1, 2), (1, 3)))


def test_publish_overwrites_data_and_schema(spark, table):
    catalog.publish(spark.range(3), table)
    assert collect_rows(catalog.publish(spark.range(7, 8), table)) == [(7,)]
    assert collect_rows(
        catalog.publish(spark.table(table).selectExpr("id + 1 AS next"), table)
    ) == [(8,)]
    assert collect_rows(
        catalog.publish(spark.table(table).selectExpr("next + 1 AS next"), table)
    ) == [(9,)]


def test_publish_replaces_table_with_different_partitioning(spark, table):
    make_weekly_df(spark, (0, 1)).write.saveAsTable(table, partitionBy="week")
    assert collect_rows(catalog.publish(make_weekly_df(spark, (1, 2)), table)) == [
        (2, saturday(1))
    ]


def test_failed_publish_leaves_table_unchanged(spark, table):
    catalog.publish(spark.range(3), table)
    with pytest.raises(Exception, match="broke"):
        catalog.publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "broke").isNull()),
            table,
        )
    assert spark.table(table).count() == 3
    assert catalog.publish(spark.range(5), table).count() == 5


def test_recreate_table_handles_existing_table_and_missing_namespace(spark, table):
    catalog.publish(spark.range(3), table)
    catalog.publish(spark.range(4), table)
    for name in (table, table, "never_seen.admissions"):
        created_df = catalog.recreate_table(spark, name, DECLARED_SCHEMA)
        assert (created_df.schema, created_df.count()) == (DECLARED_SCHEMA, 0)


def test_query_parameters_prevent_sql_injection(spark, table):
    # Synthetic state name that mimics a SQL injection attempt.
    payload = "x' OR '1'='1"
    catalog.publish(
        make_df(spark, "state string", [{"state": "A"}, {"state": payload}, {}]), table
    )
    assert collect_rows(
        catalog.query(
            spark, f"SELECT * FROM {table} WHERE state = :state", state=payload
        )
    ) == [(payload,)]


def test_temporary_folder_is_under_shared_folder_and_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), scratch.temporary_folder(spark, "work") as folder:
        assert folder.startswith(paths.qualify(spark, scratch.shared_folder(spark)))
        assert scratch.materialize(spark.range(4), "rows", folder).count() == 4
        raise KeyError
    assert not paths.exists(spark, folder)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)
