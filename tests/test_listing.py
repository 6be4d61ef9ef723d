import pyarrow as pa
import pyarrow.parquet as pq

from forewarn.sources.mixed_files import MixedSchemaFiles


def test_file_listing_does_not_launch_one_task_per_directory(spark, tmp_path):
    sc = spark.sparkContext
    num_dirs = 40 + 4 * sc.defaultParallelism
    tracker = sc.statusTracker()
    for i in range(num_dirs):
        (tmp_path / f"service_id={i}").mkdir()
        pq.write_table(
            pa.table({"record_id": [i]}), tmp_path / f"service_id={i}" / "part.parquet"
        )

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = MixedSchemaFiles(spark, [str(tmp_path)], {"record_id": "bigint"}).rows()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(df.collect()) == [(i,) for i in range(num_dirs)]
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < num_dirs
