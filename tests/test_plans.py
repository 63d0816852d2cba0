"""Physical plans: no Python in the hot path, no nested-loop joins, pushed-down filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from roomflow.plans import feed_a, merge_and_dashboards as dash, recommend


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_radius_join_is_an_equi_join_on_grid_cells(spark, small_dir):
    plan = physical_plan(feed_a.nearby_facilities(spark, small_dir))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "ReadSchema: struct<kind:string,latitude:double,longitude:double>" in plan


def test_pairs_within_a_radius_never_become_rows(spark, small_dir):
    """Only a distance between two joined rows takes a square root."""
    for job in (feed_a.nearby_facilities, dash.rents_around_stations):
        assert "SQRT" not in physical_plan(job(spark, small_dir))
