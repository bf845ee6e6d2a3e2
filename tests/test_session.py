"""Tests that concurrent actions inherit the caller's local properties and propagate exceptions."""

import threading

import pytest

from streamtables.session import meanwhile


def test_action_runs_concurrently_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)
    observed_owners = []

    def record_owner():
        barrier.wait()
        observed_owners.append(sc.getLocalProperty("owner"))

    sc.setLocalProperty("owner", "nightly load")
    with meanwhile(spark, record_owner):
        barrier.wait()
    sc.setLocalProperty("owner", None)
    assert observed_owners == ["nightly load"]


def test_exception_in_either_thread_propagates_after_both_finish(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass

    counts = []
    with pytest.raises(KeyError), meanwhile(
        spark, lambda: counts.append(spark.range(3).count())
    ):
        raise KeyError("failure made for the test")
    assert counts == [3]
