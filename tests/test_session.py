"""Steps that run at the same time."""

from __future__ import annotations

import pytest

from cartwheel.session import at_once


def test_steps_may_start_steps(spark):
    count = lambda n: spark.range(n).count()
    assert at_once(lambda: count(3), lambda: at_once(lambda: count(4), lambda: count(5))) == [3, [4, 5]]


def test_errors_are_raised(spark):
    with pytest.raises(ZeroDivisionError):
        at_once(lambda: 1, lambda: 1 // 0)
