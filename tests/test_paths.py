"""Events of surrogate paths: the same as by the stored scan of long series, without storing any bar."""

import os

import pytest
from barflow.plans.datasets import  surrogate_label_parity
from barflow.session import checkpoint_dir
from barflow.sources import tables as T


def _stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names)


def test_longer_surrogates_store_no_more(spark, data_dir):
    bars, sizes = T.bar_history(spark, os.path.join(data_dir, "sf0.001")), []
    for years in (1, 5):
        before = _stored_bytes(checkpoint_dir(spark))
        surrogate_label_parity(bars, years=years).collect()
        sizes.append(_stored_bytes(checkpoint_dir(spark)) - before)
    assert 0 < sizes[1] < 1.1 * sizes[0]
