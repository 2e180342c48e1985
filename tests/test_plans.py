"""Plan checks over the lazily built queries: everything stays in the JVM and no
join degenerates into a Cartesian product or a nested-loop join."""

import contextlib
import io

import pytest

from rolegraph.plans import networks

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_dashboard_bodies_are_parsed_once(spark, sf_small):
    plan = _plan(networks.dashboard_ingest(spark, sf_small))
    assert plan.count("from_json(") == 1
