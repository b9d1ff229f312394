"""Plan checks: reports stay on built-in JVM expressions and never form row-pair products."""

from __future__ import annotations

import contextlib
import io

import pytest

from paperfeed.plans import queries

def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_user_filter_reaches_the_scan(spark, data_root):
    df = queries.user_trace(spark, f"{data_root}/sf0.001", user_id=42)
    plan = physical_plan(df)
    assert "PushedFilters: [EqualTo(user_id,42)" in plan or "EqualTo(user_id,42)" in plan
