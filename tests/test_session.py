import threading

import pytest

from tickloom.session import run_concurrently


def test_actions_run_concurrently_with_isolated_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)
    sc = spark.sparkContext

    def set_and_read_label(label):
        sc.setLocalProperty("label", label)
        barrier.wait()
        return sc.getLocalProperty("label")

    assert run_concurrently(
        spark, [lambda: set_and_read_label("a"), lambda: set_and_read_label("b")]
    ) == ["a", "b"]


def test_exception_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
