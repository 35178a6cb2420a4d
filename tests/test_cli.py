"""The command line lists and runs reports."""

import os

from flightlens.__main__ import main, reports
from tests.helpers import data_dir


def test_run_writes_the_report(spark, tmp_path):
    out = str(tmp_path / "out")
    main(["plane_activity", data_dir("odd"), out])
    assert os.path.isdir(out)
    assert spark.read.parquet(out).count() > 0
