import time
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from landfall.runtime import scratch
from landfall.runtime.files import Folder
from landfall.runtime.session import run_in_parallel, session_defaults
from landfall.runtime.writing import materialize_parquet, write_parquet


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch.scratch_path(spark, "rows")
    second_path = scratch.scratch_path(spark, "rows")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    class FakeClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(FakeClusterSession(), "rows")


def test_create_transient_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_transient("taken")


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_materialize_parquet_only_overwrites_previous_output(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        materialize_parquet(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert [
        materialize_parquet(spark.range(size), str(tmp_path / "rows")).count()
        for size in (3, 1)
    ] == [3, 1]


def test_session_defaults_respect_user_config_and_apply_until_last_context_exits(spark):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.sql.codegen.maxFields": "7"}
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(session_defaults(spark, defaults))
        second_stack.enter_context(session_defaults(spark, defaults))
        first_stack.close()
        assert [spark.conf.get(key, None) for key in defaults] == ["8", "7"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]


def test_overwrite_fails_when_output_directory_contains_unrelated_file(spark, tmp_path):
    materialize_parquet(spark.range(1), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        materialize_parquet(spark.range(1), str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "_notes.txt",
        "a=b.txt",
        "part-list.csv",
        "id=0/notes.txt",
        "id=0/day=1/notes.txt",
        "_backup/rows",
    ],
)
def test_overwrite_detects_unrelated_files_when_nested_or_named_like_spark_output(
    spark, tmp_path, name
):
    df = spark.range(1).selectExpr("id", "1 AS day", "2 AS value")
    for _ in range(2):
        write_parquet(df, str(tmp_path), partition_by=["id", "day"])
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match=name.removesuffix("/rows")):
        write_parquet(df, str(tmp_path), partition_by=["id", "day"])
    assert (tmp_path / name).read_text() == "keep"


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).names() == []
    names = ["100%", "a b", "line\nend", "x, y"]
    for name in names:
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == names


def test_workspace_cleans_up_only_its_own_files(spark):
    with scratch.workspace(spark) as materialize_temp:
        intermediate_df = materialize_temp(spark.range(5))
        result_df = scratch.materialize(intermediate_df)
    folder, _, name = intermediate_df.inputFiles()[0].rpartition("/")
    assert not Folder(spark, folder).has(name)
    assert result_df.count() == 5


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2)))
    assert completed
    assert run_in_parallel(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
