from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from ladinglab.sources.scratch import (
    materialize,
    materialized,
    releasing_steps,
    get_shared_folder,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_and_append(spark, warehouse):
    assert not warehouse.exists("t")
    warehouse.append("t", spark.range(1))
    warehouse.replace("t", spark.range(1, 3))
    assert ids(warehouse.append("t", spark.range(3, 4))) == [3]
    assert ids(warehouse.read("t")) == [1, 2, 3]
    assert ids(spark.read.parquet(*warehouse.superseded("t"))) == [0]


def test_replacing_table_from_itself_preserves_previous_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace("t", spark.range(2))
    warehouse.replace("t", snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(warehouse.read("t"))) == ([0, 1], [10, 11])


def test_failed_or_rejected_write_is_not_visible(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace("t", spark.range(9).selectExpr("id div (id - 8) AS id"))
    with pytest.raises(ValueError):
        warehouse.replace("t", spark.range(5), check=mock.Mock(side_effect=ValueError))
    assert ids(warehouse.read("t")) == [0]
    assert ids(warehouse.replace("t", spark.range(2))) == [0, 1]


def test_writes_are_idempotent_per_run(spark, warehouse):
    warehouse.for_run("one").append("t", spark.range(1))
    warehouse.for_run("two").append("t", spark.range(1, 2))
    warehouse.for_run("two").append("t", spark.range(1, 2))
    assert ids(warehouse.read("t")) == [0, 1]


def test_patch_overwrites_or_clears_only_specified_partitions(spark, warehouse):
    def make_df(*row_ids: int):
        return (
            spark.range(99)
            .selectExpr("id", "id DIV 10 AS part")
            .filter(f"id IN {row_ids}")
        )

    warehouse.replace("t", make_df(1, 11, 21))
    warehouse.append("t", make_df(2, 12))
    warehouse.patch("t", make_df(13, 33), parts=[1, 2, 3])
    assert ids(warehouse.read("t")) == [1, 2, 13, 33]
    assert ids(warehouse.read("t", parts=[1, 2, 7])) == [13]
    assert (
        ids(warehouse.read("t", parts=[2])) == ids(warehouse.read("t", parts=[])) == []
    )
    assert ids(spark.read.parquet(*warehouse.superseded("t"))) == [11, 12, 21]


def test_replace_preserves_unrelated_files(spark, warehouse):
    note = Path(warehouse.root, "t", "note.txt")
    note.parent.mkdir(parents=True)
    note.write_text("keep")
    warehouse.replace("t", spark.range(1))
    assert note.read_text() == "keep" and ids(warehouse.read("t")) == [0]


def test_missing_table_or_invalid_name_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")
    with pytest.raises(ValueError):
        warehouse.replace("../t", spark.range(1))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_job_cleans_up_its_intermediate_results_on_failure(spark):
    def list_step_dirs() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("step-*"))

    @materialized
    def double_ids(df):
        return materialize(df).selectExpr("2 * id AS id")

    input_df = materialize(spark.range(2))
    initial_dirs = list_step_dirs()
    with pytest.raises(InterruptedError), releasing_steps():
        assert (
            ids(double_ids(input_df)) == [0, 2]
            and len(list_step_dirs() - initial_dirs) == 1
        )
        raise InterruptedError
    assert list_step_dirs() == initial_dirs and ids(input_df) == [0, 1]
