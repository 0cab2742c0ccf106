from tablewright.operators.profiling import profile
from tablewright.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from tests.support import finished_tasks, collect_tuples


def test_profile_uses_more_shuffle_partitions_than_configured_for_large_table(
    spark, tmp_path
):
    text_df = spark.range(0, 150_000, 1, 4).selectExpr("sha2(string(id), 512) AS text")
    text_df.write.parquet(str(tmp_path / "texts"))
    with settings(spark, {SHUFFLE_PARTITIONS: "1"}), finished_tasks(spark) as tasks:
        (column_stats,) = collect_tuples(
            profile(spark.read.parquet(str(tmp_path / "texts")))
        )
        assert get_shuffle_partitions(spark) == 1
    assert column_stats[:4] == ("text", 150_000, 0, 150_000)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 50_000
    )
