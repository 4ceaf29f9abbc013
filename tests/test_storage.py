"""Tests for storage locations, overwrite safety and cleanup."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, isnull, lit, raise_error, repeat, struct

from forecourt import scratch
from forecourt.schemas import LONG, Field
from forecourt.scratch import materialize, write_and_measure, scratch_scope, shared_root
from forecourt.sources.store import Store, Table
from forecourt.sources.tables import write_table
from tests.helpers import Stopped, physical_plan, isolated_session, shuffles_stored_rows

LOG_TABLE = Table("log", [Field("id", LONG)])
LATEST_TABLE = Table.upserted("latest", [Field("id", LONG)], "id")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_scratch_scope_removes_only_its_own_files_from_shared_dir(
    spark, tmp_path_factory
):
    shared_dir = tmp_path_factory.getbasetemp() / spark.conf.get("spark.checkpoint.dir")
    (shared_dir / "foreign").write_text("not ours")
    with scratch_scope(spark):
        materialize(spark.range(3), "passing")
        assert list(shared_dir.rglob("passing-*"))
    assert not list(shared_dir.rglob("passing-*"))
    assert (shared_dir / "foreign").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_write_and_measure_counts_rows_and_uncompressed_bytes(spark):
    measured = write_and_measure(
        spark.range(100).select(repeat(lit("é"), 500).alias("text"))
    )
    assert measured.rows == 100 and 100_000 <= measured.bytes <= 110_000


def test_write_and_measure_falls_back_to_files_when_metrics_are_missing(
    spark, monkeypatch
):
    df = spark.range(10).select(array(struct(lit("a" * 100))).alias("nested"))
    observed = write_and_measure(df)
    monkeypatch.setattr(scratch, "_observed", lambda observation: None)
    assert (
        (write_and_measure(df).rows, write_and_measure(df).bytes)
        == (10, observed.bytes)
        > (10, 1000)
    )


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    def fail_verification(staged_df):
        assert ids(spark.read.parquet(path)) == [0, 1] != ids(staged_df)
        raise Stopped

    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="broken"):
        write_table(spark.range(5).filter(isnull(raise_error("broken"))), path)
    with pytest.raises(Stopped):
        write_table(spark.range(5), path, verify=fail_verification)
    assert ids(spark.read.parquet(path)) == [0, 1]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]

    assert ids(write_table(spark.read.parquet(path).filter("id = 1"), path)) == [1]
    (backup_dir,) = (tmp_path / ".table.replaced").iterdir()
    assert ids(spark.read.parquet(str(backup_dir))) == [0, 1]


def test_write_table_overwrites_unless_appending(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5), path)
    assert ids(write_table(spark.range(2), path)) == [0, 1]
    assert ids(write_table(spark.range(1), path, append=True)) == [0, 0, 1]


def test_write_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a result")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_aborted_batch_is_invisible_and_does_not_affect_next_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path), [LOG_TABLE, LATEST_TABLE])
    with pytest.raises(Stopped), store.batch() as batch:
        batch.write(LOG_TABLE, spark.range(5))
        batch.write(LATEST_TABLE, spark.range(5))
        raise Stopped
    assert ids(store.read(LOG_TABLE)) == ids(store.read(LATEST_TABLE)) == []

    with store.batch() as batch:
        batch.write(LOG_TABLE, spark.range(2))
    assert ids(store.read(LOG_TABLE)) == [0, 1]
    assert ids(store.read(LATEST_TABLE)) == []


def test_batch_ids_must_be_consecutive(spark, tmp_path):
    with pytest.raises(ValueError), Store(spark, str(tmp_path), [LOG_TABLE]).batch(2):
        pass


def test_concurrent_readers_see_same_last_batch(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    for batch_id in range(1, 301):
        (tmp_path / "_commits" / str(batch_id)).touch()
    store = Store(spark, str(tmp_path), [LOG_TABLE])
    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(Store.last_batch, [store] * 8)) == {300}


def test_compaction_reduces_files_read_and_preserves_rows(spark, tmp_path):
    for batch_id in range(8):
        with Store(spark, str(tmp_path), [LATEST_TABLE]).batch(batch_id) as batch:
            batch.write(
                LATEST_TABLE, spark.range(batch_id, batch_id + 2, numPartitions=1)
            )

    store = Store(spark, str(tmp_path), [LATEST_TABLE])
    latest_df = store.read(LATEST_TABLE)
    assert sorted(map(tuple, latest_df.collect())) == [
        (key, min(key, 7)) for key in range(9)
    ]
    batch_dirs = {path.split("/")[-2] for path in latest_df.inputFiles()}
    assert batch_dirs == {"batch=0", "batch=4", "batch=6", "batch=7"}
    superseded_dirs = [
        "_folded/latest/batch=2",
        *(f"latest/batch={batch_id}" for batch_id in range(1, 7)),
    ]
    assert store.superseded_folders() == [
        f"{tmp_path}/{directory}" for directory in superseded_dirs
    ]


@pytest.mark.parametrize(
    "table",
    [LATEST_TABLE, Table("distinct", LOG_TABLE.fields, DataFrame.distinct, "id")],
)
def test_reads_and_lookups_do_not_shuffle_stored_rows(cramped, tmp_path, table):
    for batch_id, num_partitions in enumerate("3527"):
        session = isolated_session(
            cramped, {"spark.sql.shuffle.partitions": num_partitions}
        )
        with Store(session, str(tmp_path), [table]).batch(batch_id) as batch:
            batch.write(table, session.range(50 * batch_id, 50 * batch_id + 100))

    store = Store(cramped, str(tmp_path), [table])
    table_df = store.read(table)
    matched_df = store.lookup(table, write_and_measure(cramped.range(40, 60)))
    assert physical_plan(table_df).count("Exchange") == 0
    assert shuffles_stored_rows(matched_df.repartition(9)) and not shuffles_stored_rows(
        matched_df
    )
    assert (ids(table_df), ids(matched_df)) == (list(range(250)), list(range(40, 60)))


def test_small_lookup_uses_bucket_pruning(spark, tmp_path):
    store = Store(spark, str(tmp_path), [LATEST_TABLE])
    for batch_id in range(2):
        with store.batch(batch_id) as batch:
            batch.write(LATEST_TABLE, spark.range(100))
    matched_df = store.lookup(LATEST_TABLE, write_and_measure(spark.range(7, 8)))
    assert "SelectedBucketsCount: 1 out of 4" in physical_plan(matched_df)
    assert matched_df.collect() == [(7, 1)]
