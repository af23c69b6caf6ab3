"""Saved models: what they score, when they are fitted again, and cross-validation."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from claimlens.plans import common


def test_unfinished_results_do_not_count(spark, tmp_path):
    made = []

    def build(path):
        made.append(path)
        spark.range(3).write.parquet(f"{path}/table")
        if len(made) == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        common.published(spark, f"{tmp_path}/r", build)
    assert common.published(spark, f"{tmp_path}/r", build) == common.published(spark, f"{tmp_path}/r", build) == made[1]
