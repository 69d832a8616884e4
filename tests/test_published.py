"""Tests that published outputs are updated atomically and existing files are never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, raise_error, when

from oncostage.errors import InputError, TargetError
from oncostage.session import get_shared_folder
from oncostage.sources.published import Table
from oncostage.sources.tables import read_table


def make_range_df(spark, keys, value):
    return spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
        "value", lit(value)
    )


def read_as_dict(table):
    return dict(table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table é"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(TargetError, match="no table"):
        table.read()


def test_replace_overwrites_rows_and_schema_without_affecting_existing_readers(
    spark, table
):
    table.replace(make_range_df(spark, range(3), "old").withColumn("legacy", lit(1)))
    snapshot_df = table.read()
    table.replace(make_range_df(spark, range(1), "new"))
    assert read_as_dict(table) == {0: "new"}
    assert snapshot_df.count() == 3


def test_failed_write_keeps_previous_version_and_retry_succeeds(spark, table):
    table.replace(make_range_df(spark, range(1), "old"))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            make_range_df(
                spark,
                range(9),
                when(col("id") < 5, "new").otherwise(raise_error("disk full")),
            )
        )
    assert read_as_dict(table) == {0: "old"}
    table.replace(make_range_df(spark, range(1), "new"))
    assert read_as_dict(table) == {0: "new"}


def test_write_interrupted_before_commit_is_not_published(spark, table):
    table.replace(make_range_df(spark, range(1), "old"))
    with pytest.raises(KeyboardInterrupt), table.new_version() as version_dir:
        make_range_df(spark, range(1), "new").write.parquet(str(version_dir))
        raise KeyboardInterrupt
    assert read_as_dict(table) == {0: "old"}


def test_uncommitted_first_version_raises_instead_of_reading_as_empty(spark, table):
    df = make_range_df(spark, range(1), "new")
    df.write.parquet(str(table.root / "v000001"))
    with pytest.raises(InputError, match="no run has finished"):
        read_table(spark, str(table.root), df.schema)


def test_commit_is_rejected_after_concurrent_write(spark, table):
    with pytest.raises(
        TargetError, match="another run"
    ), table.new_version() as version_dir:
        make_range_df(spark, range(1), "slow").write.parquet(str(version_dir))
        table.replace(make_range_df(spark, range(1), "fast"))
    assert read_as_dict(table) == {0: "fast"}


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    table.merge(make_range_df(spark, range(2), "first"), "id")
    untouched_files = set(table.read().inputFiles())
    table.merge(make_range_df(spark, range(2, 4), "second"), "id")
    table.merge(make_range_df(spark, range(3, 5), "third"), "id")
    assert table.read().count() == 5
    assert read_as_dict(table) == {
        0: "first",
        1: "first",
        2: "second",
        3: "third",
        4: "third",
    }
    assert untouched_files < set(table.read().inputFiles())
    assert table.unused_versions() == [str(table.root / "v000002")]

    before_compaction = read_as_dict(table)
    table.compact()
    assert (read_as_dict(table), table.locations()) == (
        before_compaction,
        [str(table.current())],
    )
    assert len(table.unused_versions()) == 3


def test_appended_changes_are_applied_on_read_until_materialized_by_merge(spark, table):
    table.replace(
        make_range_df(spark, range(3), "old").withColumn("note", lit("by hand"))
    )
    for keys, value in (
        (range(1, 4), "first"),
        (range(0), "none"),
        (range(2, 3), "second"),
        (range(2, 3), "second"),
    ):
        table.append_changes(make_range_df(spark, keys, value), "id")
    expected = [
        (0, "old", "by hand"),
        (1, "first", "by hand"),
        (2, "second", "by hand"),
        (3, "first", None),
    ]
    assert sorted(table.read().collect()) == expected
    assert (
        sorted(read_table(spark, str(table), table.read().schema).collect()) == expected
    )
    assert table.read(only=lambda df: df.where("id = 2")).collect() == [expected[2]]
    assert table.unused_versions() == []

    table.merge(make_range_df(spark, range(1), "merged"), "id")
    assert sorted(table.read().collect()) == [(0, "merged", None), *expected[1:]]
    assert (table.pending_changes(), len(table.unused_versions())) == ([], 5)


def test_initially_empty_table_scans_changes_once(spark, table, capsys):
    for rows in (
        [(1, "old"), (2, "old"), (None, "old")],
        [],
        [(2, None), (2, None), (None, "new")],
    ):
        table.append_changes(
            spark.createDataFrame(rows, "id long, value string").coalesce(1), "id"
        )
    assert (read_as_dict(table), table.read().count()) == (
        {1: "old", 2: None, None: "new"},
        3,
    )
    table.read().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_append_changes_returns_only_appended_rows_even_after_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr("oncostage.sources.published.MAX_PENDING_CHANGES", 1)
    for key in range(3):
        assert table.append_changes(
            make_range_df(spark, range(key, key + 1), "new"), "id"
        ).collect() == [(key, "new")]
    assert read_as_dict(table) == dict.fromkeys(range(3), "new")


def test_merge_handles_keys_exceeding_broadcast_threshold(spark, table, monkeypatch):
    monkeypatch.setattr("oncostage.sources.published.MAX_BROADCAST_BYTES", 0)
    table.merge(make_range_df(spark, range(2), "old"), "id")
    table.merge(make_range_df(spark, range(1, 3), "new"), "id", keep_files=False)
    assert sorted(spark.read.parquet(str(table.current())).collect()) == [
        (0, "old"),
        (1, "new"),
        (2, "new"),
    ]


def test_partitioned_seed_keeps_its_partition_column(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    make_range_df(spark, range(3), concat(lit("old"), "id")).write.partitionBy(
        "value"
    ).parquet(seed_path)
    table = Table(spark, str(tmp_path / "copy"), seed_path)
    table.merge(make_range_df(spark, range(2, 3), "new"), "id")
    assert read_as_dict(table) == {0: "old0", 1: "old1", 2: "new"}
    with pytest.raises(TargetError, match="partitioned"):
        Table(spark, seed_path).merge(make_range_df(spark, range(1), "new"), "id")


def test_file_is_rejected_as_target(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(TargetError, match="is a file"):
        Table(spark, str(tmp_path / "file")).replace(
            make_range_df(spark, range(1), "new")
        )


def test_empty_merge_writes_nothing(spark, table):
    assert not table.merge(make_range_df(spark, range(0), "none"), "id")
    assert not table.root.exists()


@pytest.mark.parametrize("in_place", [True, False])
def test_merge_into_unversioned_parquet_preserves_original_files(
    spark, tmp_path, in_place
):
    parquet_path = str(tmp_path / "plain")
    make_range_df(spark, range(2), "old").write.parquet(parquet_path)
    original_files = {path: path.read_bytes() for path in Path(parquet_path).iterdir()}
    table = (
        Table(spark, parquet_path)
        if in_place
        else Table(spark, str(tmp_path / "copy"), seed=parquet_path)
    )
    table.merge(make_range_df(spark, range(1, 3), "new"), "id")
    assert read_as_dict(table) == {0: "old", 1: "new", 2: "new"}
    assert original_files == {path: path.read_bytes() for path in original_files}


def _make_fake_session(master, conf, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    assert [
        get_shared_folder(
            _make_fake_session(
                "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
            )
        )
    ] == checkpoint_dirs
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(get_shared_folder(_make_fake_session("local[2]", {}, []))).is_dir()
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_fake_session("yarn", {}, []))
