"""Test that larger inputs produce more partitions rather than larger ones, since each task sorts its input.

All records are synthetic and padded with random text so that a few rows fill a file.
"""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, raw, make_record
from wardline.operators import cleaning, ranking, records
from wardline.plans import loading, star
from wardline.schema import SNAPSHOT_RECORD_SCHEMA
from wardline.session import configure_session, small_tasks
from wardline.sources import catalog, scratch, tables
from wardline.streaming import current, distinct

FILES, ROWS_PER_FILE = 3, 900


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write raw records as 9 MB files, large enough that no two fit in one input partition."""
    folder = tmp_path_factory.mktemp("large") / "raw_admissions.parquet"
    rng = random.Random(1)
    folder.mkdir()
    for file_index in range(FILES):
        ids = range(file_index * ROWS_PER_FILE, (file_index + 1) * ROWS_PER_FILE)
        rows = (
            make_record(
                str(n), 0, record_id=n, health_sa_name=rng.randbytes(5000).hex()
            )
            for n in ids
        )
        pq.write_table(
            make_arrow_table(SNAPSHOT_RECORD_SCHEMA, rows),
            folder / f"{file_index}.parquet",
            compression="none",
        )
    return folder.parent


@pytest.fixture
def one_core(spark):
    """Return a session that partitions its input as if running on a single core."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def ranked(monkeypatch):
    """Record the row count of the largest input partition for each `top_per_group` call."""
    max_row_counts = []
    top_per_group = ranking.top_per_group

    def top_per_group_spy(df, *args):
        max_row_counts.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return top_per_group(df, *args)

    monkeypatch.setattr(ranking, "top_per_group", top_per_group_spy)
    return max_row_counts


@pytest.fixture
def coarse(one_core):
    """Return a session configured to put all records in one partition, both before and after a shuffle."""
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    one_core.conf.set("spark.sql.shuffle.partitions", "1")
    one_core.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    return one_core


@pytest.fixture
def written(monkeypatch):
    """Record the maximum number of rows written by a single task for each intermediate table."""
    max_row_counts = []
    materialize = scratch.materialize

    def materialize_spy(*args):
        df = materialize(*args)
        max_row_counts.append(
            df.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0]
        )
        return df

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    return max_row_counts


def test_configure_session_preserves_explicit_max_partition_bytes(one_core):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        configure_session(one_core).conf.get("spark.sql.files.maxPartitionBytes")
        == "1g"
    )


def test_current_records_are_ranked_in_small_partitions(one_core, data_dir, ranked):
    assert (
        records.current_records(tables.raw_admissions(one_core, data_dir)).count()
        == FILES * ROWS_PER_FILE
    )
    assert ranked == [ROWS_PER_FILE]


def test_upsert_of_new_week_ranks_large_target_in_small_partitions(
    one_core, data_dir, ranked, table
):
    catalog.publish(
        cleaning.conform_to_schema(tables.raw_admissions(one_core, data_dir)), table
    )
    loading.upsert(raw(one_core, [make_record("new", 1)]), table)
    assert ranked == [ROWS_PER_FILE, 1]
    assert [
        row.fips_code
        for row in catalog.read_latest_partition(one_core, table).collect()
    ] == ["new"]


def test_star_schema_ranks_facts_in_small_partitions(one_core, data_dir, ranked, table):
    facts_df = star.publish_star_schema(
        tables.raw_admissions(one_core, data_dir), f"{table}_facts", f"{table}_counties"
    )
    assert ranked == [ROWS_PER_FILE] and facts_df.count() == FILES * ROWS_PER_FILE


def test_upsert_ranks_source_snapshots_in_small_partitions(
    one_core, data_dir, ranked, table
):
    catalog.publish(
        cleaning.conform_to_schema(raw(one_core, [make_record("old", 0)])), table
    )
    merged_df = loading.upsert(tables.raw_admissions(one_core, data_dir), table)
    assert ranked == [1, ROWS_PER_FILE]
    assert dict(merged_df.groupBy("outcome").count().collect()) == {
        "kept": 1,
        "inserted": FILES * ROWS_PER_FILE,
    }


@pytest.mark.parametrize("merged_before", [False, True])
def test_upsert_keeps_partitions_small_under_coarse_config(
    coarse, data_dir, ranked, written, table, merged_before
):
    catalog.publish(
        cleaning.conform_to_schema(raw(coarse, [make_record("old", 0)])), table
    )
    if merged_before:
        loading.upsert(raw(coarse, [make_record("old", 0)]), table)
    loading.upsert(tables.raw_admissions(coarse, data_dir), table)
    assert ranked[-2:] == [1, ROWS_PER_FILE] and written[-1] < 2 * ROWS_PER_FILE
    assert (
        catalog.read_latest_partition(coarse, table).count()
        == FILES * ROWS_PER_FILE + 1
    )


def test_small_tasks_restores_session_config_on_error(coarse, data_dir):
    df = tables.raw_admissions(coarse, data_dir)
    original_conf = coarse.conf.getAll
    with pytest.raises(ConnectionError), small_tasks(df):
        assert coarse.conf.getAll != original_conf
        raise ConnectionError
    assert coarse.conf.getAll == original_conf


def test_small_tasks_keeps_finer_config_and_adds_no_partitions_for_unknown_input_size(
    one_core,
):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    one_core.conf.set("spark.sql.shuffle.partitions", "7")
    with small_tasks(
        one_core.createDataFrame(one_core.sparkContext.parallelize([(1,)]), "id long")
    ):
        assert one_core.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert (
            one_core.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
            == "7"
        )


def test_star_schema_keeps_partitions_small_under_coarse_config(
    coarse, data_dir, ranked, written, table
):
    facts_df = star.publish_star_schema(
        tables.raw_admissions(coarse, data_dir), f"{table}_facts", f"{table}_counties"
    )
    assert ranked == [ROWS_PER_FILE] and written[0] < 2 * ROWS_PER_FILE
    assert facts_df.count() == FILES * ROWS_PER_FILE
