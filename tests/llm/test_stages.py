"""Test that a pipeline resumes from the failed stage and reruns from the start when its input changes."""

import pytest
from pyspark.errors import PySparkException

from roadtoll.llm.stages import run_stages
from roadtoll.llm.storage import store
from tests.helpers import rows


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    executed_stages = []
    for table in ("numbers", "notes"):
        spark.range(3, numPartitions=1).write.parquet(f"{data_dir}/{table}.parquet")

    def make_stage(name, expression):
        return name, lambda _, numbers_df, __: executed_stages.append(name) or store(
            numbers_df
        ).selectExpr(f"{expression} AS id")

    def run_pipeline(shift_expression):
        executed_stages.clear()
        stages = [make_stage("double", "2 * id"), make_stage("shift", shift_expression)]
        output_paths = run_stages(
            spark, stages, data_dir, ["numbers", "notes"], output_dir
        )
        return (
            sorted(
                number for (number,) in rows(spark.read.parquet(output_paths["shift"]))
            ),
            executed_stages,
        )

    with pytest.raises(PySparkException, match="broken off"):
        run_pipeline("if(id < 4, id, raise_error('broken off'))")
    assert run_pipeline("id + 1") == ([1, 3, 5], ["shift"])
    assert run_pipeline("id + 1") == ([1, 3, 5], [])
    spark.range(1).write.mode("append").parquet(f"{data_dir}/notes.parquet")
    assert run_pipeline("id + 1") == ([1, 3, 5], ["double", "shift"])
