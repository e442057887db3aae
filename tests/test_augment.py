"""Surrogate history: laws of each step and agreement of the fused path with the steps."""

import math
import os

import numpy as np
import pytest

from barflow import jobs


@pytest.fixture(scope="module")
def returns(spark, data_dir):
    return jobs._train_returns(spark, os.path.join(data_dir, "sf0.001")).cache()


def _by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_python_gets_few_surrogate_chunks_at_a_time(spark):
    from barflow.session import configure

    # A chunk of a long series takes megabytes, and Python needs several times what it is sent.
    assert int(configure(spark).conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= 8 << 20
