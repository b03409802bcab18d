import os

from pyspark.sql import functions as F

from channelhouse.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "most_commented_videos" in listed and "ingest_channels" in listed


def test_runs_a_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["channel_views", os.path.join(data_dir, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["channel_name", "tvc"] and written.filter(F.col("tvc").isNotNull()).count() > 0


def test_rejects_unknown_job():
    assert main(["no_such_job", "a", "b"]) == 2
