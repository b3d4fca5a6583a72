from logweave.session import run_folder, shared_folder


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_folder(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(base + "/logweave/job-") and b.startswith(base + "/logweave/job-")
    assert spark.sparkContext.getCheckpointDir()
