"""Session settings and the work folder."""

from shoplake.session import JOB_SETTINGS, checkpoint_root, prepare, work_dir


def test_prepare_applies_job_settings(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Bucharest")
    prepare(spark)
    for key, value in JOB_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_work_dirs_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "a"), work_dir(spark, "a")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
    assert spark.sparkContext.getCheckpointDir()
