"""The command line lists the jobs and writes a job's result."""

import os

from encore.cli import jobs, main


def test_main_writes_a_result(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "maxima")
    main(["user_max_plays", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["user_name", "max_plays"]
