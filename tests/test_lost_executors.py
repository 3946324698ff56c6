"""Check that results stay exact when executor loss is simulated by repeatedly dropping shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Event

from deskspark.catalog import jobs
from deskspark.session import run_concurrently
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables

# Jobs that rely on sampled range boundaries, partition IDs, counts observed during a write, or many iterations.
SENSITIVE_JOBS = (
    "quality_check_run",
    "stratified_folds",
    "history_feature_backfill",
    "bm25_history_search",
    "related_ticket_clusters",
)


def test_stage_recomputation_does_not_change_results(spark, tmp_path, many_partitions):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=7))
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output_periodically() -> None:
        while not stop_event.wait(0.5):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def run_job(name: str):
        return jobs()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        fault_injection_future = pool.submit(drop_shuffle_output_periodically)
        try:
            results = run_concurrently(
                spark, *(partial(run_job, name) for name in SENSITIVE_JOBS)
            )
        finally:
            stop_event.set()
        fault_injection_future.result()
    for name, result in zip(SENSITIVE_JOBS, results):
        assert_same_rows(result, run_sql(name, data_dir))
