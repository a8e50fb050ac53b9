"""Tests for stored tables, journals and the checkpoint directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from pitscore.runtime import resolve_output_dir, get_checkpoint_dir, create_small_df
from pitscore.sources.journal import Journal
from pitscore.sources.tables import (
    MAX_CHANGE_SETS,
    InputBatch,
    KeyedTable,
    PartitionedTable,
    StoredTable,
)


def make_key_value_df(spark, values, schema="key int, value string"):
    return create_small_df(
        spark, [{"key": k, "value": v} for k, v in values.items()], schema
    )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    failing_df = spark.range(100).select(
        expr("if(id = 99, raise_error('stop'), id) AS id")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).read().count() == 5


def test_replace_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = StoredTable(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(3)).read()
    assert table.replace(snapshot_df.filter("id > 0")).read().count() == 2
    assert snapshot_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_is_idempotent_per_batch(spark, tmp_path):
    for batch in [
        InputBatch("s", 0),
        InputBatch("s", 1),
        InputBatch("s", 0),
        InputBatch("other"),
    ]:
        StoredTable(spark, str(tmp_path)).append(spark.range(2), batch)
    assert StoredTable(spark, str(tmp_path)).read().count() == 6


def test_repeated_appends_are_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(20):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            InputBatch("s", batch_id),
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(20))
    assert len(table.read().inputFiles()) <= MAX_CHANGE_SETS


def test_reset_table_stays_readable_until_next_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(
        spark.range(3), InputBatch("in", {"/a": "1"})
    )
    table.start_over_unless_within({"in": {"/a": "1", "/b": "1"}})
    assert table.exists()
    table.start_over_unless_within({"in": {"/a": "2"}})
    assert not table.exists() and StoredTable(spark, str(tmp_path)).read().count() == 3
    table.append(spark.range(1), InputBatch("in", {"/a": "2"}))
    assert StoredTable(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize("first_rows", [0, 5000])
def test_upsert_keeps_latest_value_without_rewriting_large_base(
    spark, tmp_path, first_rows
):
    table = KeyedTable(spark, str(tmp_path), "key")
    expected = {key: str(key) for key in range(first_rows)}
    base_files = set(
        table.replace(make_key_value_df(spark, expected)).read().inputFiles()
    )
    for i in range(MAX_CHANGE_SETS + 1):
        changes = {i: "new", i // 2: None, 99: f"turn {9 - i}"} if i != 4 else {}
        table.upsert(make_key_value_df(spark, changes), InputBatch("turns", i))
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert (base_files <= set(table.read().inputFiles())) == (first_rows > 0)


def test_overwrites_only_specified_partitions(spark, tmp_path):
    jan, feb, mar = (date(2024, month, 1) for month in (1, 2, 3))
    schema = "key date, value string"
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.replace_partitions(
        make_key_value_df(spark, {jan: "a", feb: "b"}, schema), [jan, feb]
    )
    assert [table.is_complete(day) for day in (jan, feb, mar)] == [True, True, False]
    table.replace_partitions(make_key_value_df(spark, {mar: "c"}, schema), [feb, mar])
    assert dict(table.read().collect()) == {jan: "a", mar: "c"}
    assert table.is_complete(feb)


def test_journal_skips_truncated_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add({"n": 1})
    # Simulate the truncated record that an interrupted write could leave behind.
    (tmp_path / "0000000002.json").write_text('{"n": ')
    assert journal.latest() == {"n": 1}
    journal.add({"n": 2})
    assert journal.records() == [{"n": 1}, {"n": 2}]


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_unless_session_is_local():
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    checkpoint_dirs = []
    assert [get_checkpoint_dir(make_fake_session("local[2]"))] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn"))
