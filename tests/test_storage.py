"""Tests for committed tables, topics and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodwire.sources.committed import (
    AppendTable,
    PartitionedSnapshotTable,
    SnapshotTable,
)
from moodwire.sources.storage import (
    Folder,
    StepMaterializer,
    materialize,
    scratch_folder,
    scratch_scope,
)
from moodwire.sources.tables import replace_table
from moodwire.sources.topics import FolderTopic, open_topic
from tests.compare import assert_rows


def create_failing_df(spark):
    """Return a DataFrame whose write fails in the last partition, after other tasks have written their output."""
    value = F.when(F.col("id") == 399, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    return spark.range(0, 400, numPartitions=8).select(value.alias("n"))


def test_append_is_idempotent_and_skips_empty_batches(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "n bigint")
    assert_rows(table.read(), [])
    table.append(frame("n bigint", [(1,), (1,)]), 0)
    assert_rows(table.append(frame("n bigint", [(9,)]), 0), [(1,), (1,)])
    assert table.append(frame("n bigint", [(9,)]).filter("n < 0"), 1) is None
    table.append(frame("n bigint", [(2,)]), 2)
    assert table.numbers() == [0, 2]
    assert_rows(table.read(), [(1,), (1,), (2,)])


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "appended"), "n bigint")
    snapshot_table = SnapshotTable(spark, str(tmp_path / "snapshots"), "n bigint")
    for table, write in (
        (append_table, append_table.append),
        (snapshot_table, snapshot_table.replace),
    ):
        write(frame("n bigint", [(1,)]), 0)
        with pytest.raises(Exception, match="disk full"):
            write(create_failing_df(spark), 1)
        assert_rows(table.read(), [(1,)])
        assert table.numbers() == [0]


def test_cleanup_removes_only_versions_from_current_run(spark, frame, tmp_path):
    SnapshotTable(spark, str(tmp_path), "n bigint").replace(frame("n bigint", [(0,)]))
    table = SnapshotTable(spark, str(tmp_path), "n bigint", keep=2)
    for n in range(1, 5):
        table.replace(frame("n bigint", [(n,)]))
    assert table.numbers() == [0, 3, 4]
    assert_rows(table.read(), [(4,)])


def test_version_that_fails_validation_is_not_committed(spark, frame, tmp_path):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table = SnapshotTable(spark, str(tmp_path), "n bigint")
    with pytest.raises(ValueError, match="1 rows"):
        table.replace(frame("n bigint", [(1,)]), check=fail_validation)
    assert table.numbers() == []


def test_upsert_rewrites_only_affected_partitions(spark, frame, tmp_path):
    table = PartitionedSnapshotTable(
        spark, str(tmp_path), "day bigint, n bigint", keep=1
    )

    def upsert_rows(version: int, rows: list[tuple]) -> None:
        changes_df = frame("day bigint, n bigint", rows).withColumn(
            "slice", F.col("day")
        )
        table.upsert(
            changes_df,
            version,
            lambda existing_df, new_df: (
                existing_df.withColumn("slice", F.col("day"))
                .unionByName(new_df)
                .groupBy("slice", "day")
            ).agg(F.sum("n").alias("n")),
        )

    upsert_rows(0, [(-1, 1), (2, 1), (3, 1)])
    unaffected_files = table.read([-1]).inputFiles()
    upsert_rows(1, [(2, 10), (4, 10)])
    upsert_rows(1, [(2, 10), (4, 10)])
    upsert_rows(2, [])
    upsert_rows(3, [(2, 100), (4, 100)])
    assert table.read([-1]).inputFiles() == unaffected_files
    assert table.numbers() == [0, 3]
    assert_rows(table.read(), [(-1, 1), (2, 111), (3, 1), (4, 110)])


def test_replace_table_overwrites_only_previous_output(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for existing_path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), str(existing_path))
    assert notes_path.read_text() == "keep"
    (tmp_path / "out/_temporary").mkdir(parents=True)
    for count in (2, 1):
        assert replace_table(spark.range(count), str(tmp_path / "out")).count() == count


def test_previous_output_is_preserved_on_failure_and_archived_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="disk full"):
        replace_table(create_failing_df(spark), path)
    assert spark.read.parquet(path).count() == 2
    assert replace_table(spark.range(3), path).count() == 3
    assert [
        spark.read.parquet(str(archive_dir)).count()
        for archive_dir in (tmp_path / "_replaced").iterdir()
    ] == [2]


def test_sql_view_returns_current_snapshot(spark, frame, tmp_path):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path / "a b"), "n bigint", keep=1, view="snapshots"
    )
    partitioned_table = PartitionedSnapshotTable(
        spark, str(tmp_path / "sliced"), "n bigint", keep=1, view="sliced"
    )
    assert spark.sql("SELECT n FROM snapshots UNION ALL SELECT n FROM sliced").isEmpty()
    for version, rows in enumerate([[(1,), (2,)], [(4,)], [(6,)]]):
        snapshot_table.replace(frame("n bigint", rows))
        partitioned_table.upsert(
            frame("n bigint", rows).withColumn("slice", F.col("n") % 2),
            version,
            lambda _, new_df: new_df,
        )
    assert_rows(spark.sql("SELECT * FROM snapshots"), [(6,)])
    assert_rows(spark.sql("SELECT * FROM sliced"), [(1,), (6,)])


def test_superseded_directories_are_listed_but_not_deleted(
    spark, frame, run, tmp_path, capsys
):
    for version, values in enumerate([[1, 2], [3], [2, 3]]):
        df = frame("n bigint", [(n,) for n in values]).withColumn("slice", F.col("n"))
        SnapshotTable(spark, f"{tmp_path}/news/panels", "n bigint").replace(df)
        PartitionedSnapshotTable(spark, f"{tmp_path}/trend", "n bigint").upsert(
            df, version, lambda _, new_df: new_df
        )
        AppendTable(spark, f"{tmp_path}/topic", "n bigint").append(df, version)
        replace_table(df, f"{tmp_path}/report")
    paths_before = set(tmp_path.rglob("*"))
    run(f"superseded --input {tmp_path}")
    lines = capsys.readouterr().out.splitlines()
    listed_dirs = {
        line.partition(f"{tmp_path}/")[2].replace("0" * 11, "", 1) for line in lines
    }
    archive_dirs = {
        f"_replaced/{path.name}" for path in (tmp_path / "_replaced").iterdir()
    }
    stale_dirs = {
        "news/panels/version-0",
        "news/panels/version-1",
        "trend/version-0/slice=2",
        "trend/version-1",
    }
    assert listed_dirs == stale_dirs | archive_dirs and len(archive_dirs) == 2
    assert set(tmp_path.rglob("*")) == paths_before


def test_scratch_storage_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "a").uri.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def stored(df) -> bool:
    return all(Folder(df.sparkSession, path).exists() for path in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(outer_df)
        assert stored(scoped_df)
    assert stored(outer_df) and not stored(scoped_df)
    assert stored(materialize(outer_df))


def test_step_materializer_retains_only_latest_step(spark):
    materializer = StepMaterializer()
    first_df = materializer.store(spark.range(2))
    second_df = materializer.store(first_df.select((F.col("id") + 10).alias("id")))
    assert not stored(first_df)
    assert_rows(second_df, [(10,), (11,)])


def test_scratch_storage_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "a")


def test_open_topic_resolves_directory_paths_and_kafka_uris(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092/news-raw")
    servers = {"kafka.bootstrap.servers": "a.example:9092,b.example:9092"}
    assert topic.read_options == {
        **servers,
        "subscribe": "news-raw",
        "startingOffsets": "earliest",
    }
    assert topic.write_options == {**servers, "topic": "news-raw"}
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://a.example:9092")


def test_kafka_client_options_are_passed_to_reader_and_writer(spark):
    options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "1000"}
    topic = open_topic(spark, "kafka://a.example:9092/news-raw", options)
    assert options.items() <= topic.read_options.items()
    assert topic.write_options.keys() == {
        "kafka.bootstrap.servers",
        "kafka.security.protocol",
        "topic",
    }
