from pathlib import Path
from types import SimpleNamespace

import pytest

from gatetally.storage.key_ranges import build_key_range_filter
from gatetally.storage.listing import list_files
from gatetally.storage.scratch import materialize, scratch_scope, shared_folder
from gatetally.storage.store import Store, Table
from tests.support.compare import assert_rows_equal
from tests.support.session import stopped_at_commit

LOG_TABLE = Table("log", "name string, value int")
STATE_TABLE = Table("state", "name string, value int", key=("name",))


def test_appends_upserts_and_deletes_survive_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path), compact_after=2)
    batches = [
        ([("a", 1), ("b", 1), (None, 1)], []),
        ([("a", 2), ("a", 3)], ["a", "b"]),
        ([("c", 4), (None, 5)], []),
    ]
    for batch_id, (rows, deleted_keys) in enumerate(batches):
        with store.commit(f"step {batch_id}/3.") as commit:
            changes_df = spark.createDataFrame(rows, STATE_TABLE.schema)
            commit.add(LOG_TABLE, changes_df)
            commit.add(
                STATE_TABLE,
                changes_df,
                delete=spark.createDataFrame(
                    [(name,) for name in deleted_keys], "name string"
                ),
            )

    reopened = Store(spark, str(tmp_path))
    assert reopened.applied == ["step 0/3.", "step 1/3.", "step 2/3."]
    assert len(reopened.live_folders(STATE_TABLE)) == 2 and reopened.live_folders(
        STATE_TABLE
    ) == store.live_folders(STATE_TABLE)
    assert_rows_equal(
        reopened.read(STATE_TABLE), [("a", 2), ("a", 3), ("c", 4), (None, 5)]
    )
    assert_rows_equal(
        reopened.read(LOG_TABLE), [row for rows, _ in batches for row in rows]
    )


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], LOG_TABLE.schema)
    with stopped_at_commit(1), Store(spark, str(tmp_path)).commit(
        "first try"
    ) as commit:
        commit.add(LOG_TABLE, df)
    store = Store(spark, str(tmp_path))
    with store.commit("second try") as commit:
        commit.add(STATE_TABLE, df)
    assert store.read(LOG_TABLE).isEmpty() and store.read(STATE_TABLE).count() == 1


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3), "inside"))
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_local_warehouse_fallback_requires_local_mode(spark):
    def make_fake_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "file:/data/warehouse"}
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert (
        shared_folder(make_fake_session("local[2]"))
        == "file:/data/warehouse/checkpoints"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_fake_session(master))


def test_old_bundles_are_not_rewritten_on_every_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path), compact_after=2)
    for batch_id in range(7):
        with store.commit(str(batch_id)) as commit:
            df = spark.sql(f"SELECT 'key {batch_id}' AS name, {batch_id} AS value")
            commit.add(
                STATE_TABLE,
                df,
                delete=spark.sql(f"SELECT 'key {batch_id - 4}' AS name"),
            )
    reopened = Store(spark, str(tmp_path))
    assert [Path(path).suffix for path in reopened.live_folders(STATE_TABLE)] == [
        ".bundle2",
        ".bundle1",
        ".changes",
    ]
    assert_rows_equal(
        reopened.read(STATE_TABLE).select("value"), [(3,), (4,), (5,), (6,)]
    )


def test_key_range_filter_keeps_batch_keys_and_prunes_history(spark):
    history_df = spark.range(100_000).selectExpr(
        "if(id = 0, NULL, printf('R%06d', id)) AS key"
    )
    batch_df = history_df.filter("key >= 'R099000' OR key = 'R000777' OR key IS NULL")
    assert_rows_equal(
        history_df.filter(
            build_key_range_filter(
                SimpleNamespace(applied=["earlier"]), batch_df, "key"
            )
        ),
        batch_df,
    )


def test_list_files_matches_spark_file_discovery(spark, tmp_path):
    for name in (
        "a/b/deep.txt",
        "a/top.txt",
        "a/_hidden/x.txt",
        "a/.x.txt",
        "c/other.txt",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("text")
    for path in (str(tmp_path), f"{tmp_path}/*/t*.txt", f"{tmp_path}/c/other.txt"):
        expected_df = spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
        assert_rows_equal(
            list_files(spark, path).select("path", "length"),
            expected_df.select("path", "length"),
        )
