"""Tests for batch tables and the shared folder for intermediate data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from logweir.session import settings
from logweir.sources import folders
from logweir.sources.batch_tables import (
    AppendTable,
    HandoffTable,
    MergeTable,
    SnapshotTable,
    merge_by_sum,
)
from logweir.sources.tables import read_table, save_parquet
from logweir.sources.workspace import (
    checkpoint,
    new_folder,
    scratch_folder,
    shared_folder,
)
from tests.support import table, values

COLUMNS = {"key": "bigint", "n": "bigint"}


@pytest.fixture
def one(spark):
    return lambda key: spark.sql(f"SELECT {key}L AS key, 1L AS n")


def test_append_table_overwrites_replayed_batch_and_ignores_uncommitted_batch(
    spark, one, output
):
    append_table = AppendTable(spark, output, COLUMNS)
    assert append_table.read().count() == 0
    for key, batch_id in [(10, 0), (11, 1), (12, 1), (13, 2)]:
        append_table.write(one(key), batch_id)
    Path(output, "batch=2", "_SUCCESS").unlink()
    assert values(append_table.read(), "key") == [10, 12]
    assert values(append_table.read(before=1), "key") == [10]


def test_snapshot_table_reads_latest_batch(spark, one, output):
    snapshot_table = SnapshotTable(spark, output, COLUMNS)
    for batch_id in range(3):
        snapshot_table.write(one(batch_id), batch_id)
    assert values(snapshot_table.read(), "key") == [2]
    assert values(snapshot_table.read(before=2), "key") == [1]


def list_batch_folders(path: str) -> set[str]:
    return {folder.name.removeprefix("batch=") for folder in Path(path).glob("batch=*")}


def write_in_another_process(
    target_table: AppendTable, df, batch_id: int, monkeypatch
) -> None:
    with monkeypatch.context() as patch:
        patch.setattr(folders, "note_own", lambda path: None)
        target_table.write(df, batch_id)


def test_compaction_preserves_totals_and_deletes_only_owned_folders(
    spark, one, output, monkeypatch
):
    merge_table = MergeTable(spark, output, COLUMNS, merge_by_sum(["key"]))
    write_in_another_process(merge_table, one(0), 0, monkeypatch)
    for batch_id in [*range(1, 17), *range(16, 34)]:
        merge_table.write(one(batch_id % 2), batch_id)
    assert values(merge_table.read(), "key", "n") == [(0, 17), (1, 17)]
    assert values(merge_table.read(before=31), "key", "n") == [(0, 16), (1, 15)]
    assert list_batch_folders(output) == {
        "0",
        "0-15",
        "16-31",
        *map(str, range(16, 34)),
    }
    assert merge_table.replaced_folders() == [f"{output}/batch=0"]


def test_compacted_append_table_is_correct_for_table_and_parquet_readers(
    spark, one, output, monkeypatch
):
    append_table = AppendTable(spark, output, COLUMNS)
    write_in_another_process(append_table, one(0), 0, monkeypatch)
    for batch_id in (15, 16, 20, 31, 33, 33):
        append_table.write(one(batch_id), batch_id)
    assert list_batch_folders(output) == {"0", "15", "16-31", "33"}
    for df in (append_table.read(), spark.read.parquet(output)):
        assert values(df, "key") == [0, 15, 16, 20, 31, 33]


def test_handoff_table_never_rewrites_batches(spark, one, output):
    handoff_table = HandoffTable(spark, output, COLUMNS)
    for key, batch_id in [(10, 0), (11, 0), (12, 1), (13, 16)]:
        handoff_table.write(one(key), batch_id)
    assert values(spark.read.parquet(output), "key", "batch") == [
        (10, 0),
        (12, 1),
        (13, 16),
    ]


def test_read_table_fails_on_missing_schema_column(spark, output):
    save_parquet(
        table(spark, "access_log", []).drop("received_at"),
        f"{output}/access_log.parquet",
    )
    with pytest.raises(ValueError, match="lacks the columns received_at"):
        read_table(spark, output, "access_log")


def test_scratch_folder_is_deleted_on_context_exit(spark, one):
    with scratch_folder(spark, "copy") as folder:
        save_parquet(one(1), f"{folder}/rows")
    assert not Path(folder).exists()


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_folder(spark, "any").startswith(checkpoint_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_settings_respect_user_config_and_revert_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_values = spark.conf.get(user_set_key), spark.conf.get(unset_key)
    with settings(spark, {user_set_key: "99", unset_key: "99"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
            original_values[0],
            "99",
        )
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == original_values
