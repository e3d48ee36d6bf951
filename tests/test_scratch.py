from __future__ import annotations

import pytest

from cellframe import folders, scratch_scope
from cellframe.scratch import materialize


def is_stored(spark, *results) -> list[bool]:
    return [folders.exists(spark, result.folder.path) for result in results]


def test_scratch_scope_cleans_up_only_its_own_results(spark):
    before = materialize(spark.range(1))
    with scratch_scope():
        outer = materialize(before.rows)
        with scratch_scope():
            inner = materialize(outer.rows)
            materialize(inner.rows).discard()
        assert is_stored(spark, before, outer, inner) == [True, True, False]
    after = materialize(before.rows)
    assert is_stored(spark, before, outer, after) == [True, False, True]


def test_scratch_scope_decorator_cleans_up_after_each_failed_call(spark):
    results = []

    @scratch_scope()
    def run_failing_job():
        results.append(materialize(spark.range(1)))
        raise RuntimeError

    for _ in range(2):
        with pytest.raises(RuntimeError):
            run_failing_job()
    assert is_stored(spark, *results) == [False, False]
