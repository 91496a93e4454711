"""Results must not change when tasks fail partway through and are retried, as happens on executor loss."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from gatetake.llm import queries
from gatetake.session import build_session

JOBS = (
    queries.token_files,
    queries.embedding_dedup,
    queries.shingle_join,
    queries.toxicity,
    corpus_pipeline.run,
)


def digest(df) -> tuple:
    rounded_df = df.withColumns(
        {name: F.round(name, 6) for name, dtype in df.dtypes if dtype == "double"}
    )
    return tuple(rounded_df.selectExpr("count(*)", "sum(hash(*))").first())


def digests_after_failures(folder: str, deaths: Path) -> list[tuple]:
    """Run the jobs with task retries enabled and return their digests.

    Each Arrow task fails once, after yielding its first batch, and writes a marker file to `deaths`.
    """
    spark = build_session(
        "local[4,2]",
        {"spark.sql.shuffle.partitions": "3", "spark.ui.showConsoleProgress": "false"},
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            task_context = TaskContext.get()
            for batch in func(batches):
                yield batch
                if task_context.attemptNumber() == 0:
                    (deaths / str(task_context.taskAttemptId())).touch()
                    raise RuntimeError("a failure made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = map_in_arrow_with_failure
    with spark:
        return [digest(job(spark, folder)) for job in JOBS]


def test_task_retries_do_not_change_results(spark, scales, tmp_path):
    folder = f"{scales}/sf0.001"
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(digests_after_failures, folder, tmp_path)
        assert [digest(job(spark, folder)) for job in JOBS] == retry_future.result()
    assert len(list(tmp_path.iterdir())) > 20
