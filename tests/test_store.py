"""Tests for result stores and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from medsift.sources.store import ConnectorStore, FolderStore, save_all
from medsift.workspace import materialize, release, shared_folder
from tests.support import assert_rows


def make_failing_dataframe(spark):
    return spark.range(1).select(raise_error("no space").cast("bigint").alias("id"))


def parts(store, name):
    return {str(path) for path in Path(store.root, name).glob("part-*")}


def test_save_overwrites_data_and_schema(spark, store):
    store.save("scores", spark.range(3))
    new_df = spark.sql("SELECT string(NULL) AS name, 1.5D AS score")
    store.save("scores", new_df)
    assert store.load("scores").dtypes == new_df.dtypes
    assert_rows(store.load("scores"), [(None, 1.5)])


def test_failed_save_is_isolated_and_preserves_previous_version(spark, store):
    store.save("old", spark.range(2))
    results = {
        "old": make_failing_dataframe(spark),
        "never": make_failing_dataframe(spark),
        "new": spark.range(1),
    }
    outcomes = save_all(store, results, "test")
    assert [outcome.saved for outcome in outcomes] == [False, False, True]
    assert "no space" in outcomes[0].error
    assert store.names() == ["new", "old"]
    assert_rows(store.load("old"), [(0,), (1,)])
    with pytest.raises(KeyError):
        store.load("never")


def test_save_can_overwrite_its_source_and_cleans_up_old_versions(spark, store):
    store.save("counter", spark.range(1))
    for _ in range(4):
        store.save("counter", store.load("counter").selectExpr("id + 1 AS id"))
    assert_rows(store.load("counter"), [(4,)])
    assert len(parts(store, "counter")) == 2


def test_cleanup_preserves_parts_from_previous_runs(spark, store):
    store.save("numbers", spark.range(1))
    previous_parts = parts(store, "numbers")
    reopened_store = FolderStore(spark, store.root)
    reopened_store.append("numbers", spark.range(1))
    for _ in range(3):
        reopened_store.save("numbers", spark.range(5))
    assert previous_parts < parts(store, "numbers")
    assert store.load("numbers").count() == 5
    unreferenced_parts = parts(store, "numbers") - set(store.locations("numbers"))
    assert previous_parts < unreferenced_parts == set(store.superseded("numbers"))


def test_save_split_overwrites_collections_even_when_split_is_empty(spark, store):
    store.save("none", spark.range(1))
    df = spark.range(3).selectExpr(
        "id", "-id AS minus", "if(id = 1, 'odd', 'even') AS kind"
    )
    store.save_split(df, "kind", {"odd": ["minus"], "even": ["id"], "none": ["id"]})
    assert_rows(store.load("odd"), [(-1,)])
    assert_rows(store.load("even"), [(0,), (2,)])
    assert store.load("none").isEmpty()
    assert sorted(path.name for path in Path(store.root).iterdir()) == [
        "even",
        "none",
        "odd",
    ]


def test_append_retains_all_parts(spark, store):
    for i in range(4):
        store.append("log", spark.range(i, i + 1), {"last": i})
    assert_rows(store.load("log"), [(0,), (1,), (2,), (3,)])
    assert_rows(store.load("log", last_parts=1), [(3,)])
    assert store.note("log") == {"last": 3}


@pytest.mark.parametrize("name", ["", "../outside", "a/b", "_hidden", "a*"])
def test_save_rejects_unsafe_collection_names(spark, store, name):
    with pytest.raises(ValueError):
        store.save(name, spark.range(1))


def test_connector_store_uses_one_target_per_collection(spark, tmp_path):
    store = ConnectorStore(
        spark, "json", {"path": f"{tmp_path}/{{name}}"}, str(tmp_path)
    )
    save_all(store, {"one": spark.range(5), "two": spark.range(2)}, "test")
    store.save("one", spark.range(1))
    assert (store.load("one").count(), store.load("two").count()) == (1, 2)
    assert store.names(["one", "two", "three"]) == ["one", "two"]
    with pytest.raises(ValueError):
        ConnectorStore(spark, "json", {"path": str(tmp_path)}, str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_release_deletes_only_materialized_tables(spark):
    materialized_df = materialize(spark.range(3))
    paths = [Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()]
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(paths[0].parent)))
    release(materialized_df)
    assert not any(path.exists() for path in paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
