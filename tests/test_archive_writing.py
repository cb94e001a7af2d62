"""Test writing many batch partitions to a mounted disk."""

from moodwire import settings, workspace
from moodwire.sources import archive, mounted
from tests.builders import make_df


def test_write_history_task_count_is_multiple_of_core_count(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    lines_df = spark.range(0, 20 * cores, numPartitions=cores + 1).selectExpr(
        "timestamp_millis(id) AS batch_time",
        "'part-0' AS file_name",
        "string(id) AS line",
    )
    archive.write_history(
        workspace.materialize(lines_df), str(root := tmp_path / "archive")
    )
    files = list(root.glob("*/*"))
    assert len({file.name for file in files}) == 2 * cores
    expected = [
        (f"batch={batch_id}", f"{batch_id}\n") for batch_id in range(20 * cores)
    ]
    assert sorted((file.parent.name, file.read_text()) for file in files) == sorted(
        expected
    )


def test_files_span_arrow_batches_and_rewrites_are_idempotent(spark, tmp_path):
    lines = [(-1, "a"), (0, "é"), (0, ""), (0, "b"), (0, "b"), (7, "c")]
    lines_df = make_df(spark, "batch bigint, line string", lines).coalesce(1)
    for batch_size in (100, 2):
        with settings.overridden(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size
        ):
            mounted.write_partitioned(lines_df, str(tmp_path))
        written = {
            folder.name: [file.read_text("utf-8") for file in folder.iterdir()]
            for folder in tmp_path.iterdir()
        }
        assert written == {
            "batch=-1": ["a\n"],
            "batch=0": ["é\n\nb\nb\n"],
            "batch=7": ["c\n"],
        }
