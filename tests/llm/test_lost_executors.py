"""Test that repeated shuffle output loss does not change results that rely on sorted ranges, row numbers or counts."""

from concurrent.futures import ThreadPoolExecutor, wait

from deskspark.llm.queries import (
    repeated_substring_removal,
    shard_manifest,
    simhash_groups,
    top_scoring_vectors,
)


def test_stage_recomputation_preserves_results(spark, data_root):
    jobs = (
        shard_manifest,
        top_scoring_vectors,
        simhash_groups,
        repeated_substring_removal,
    )
    spark_env = spark.sparkContext._jsc.sc().env()

    def run_job(job) -> list:
        return sorted(job(spark, str(data_root / "sf0.001")).collect())

    with ThreadPoolExecutor(len(jobs)) as pool:
        expected = list(pool.map(run_job, jobs))
        futures = [pool.submit(run_job, job) for job in jobs]
        while wait(futures, timeout=0.7).not_done:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [future.result() for future in futures] == expected
