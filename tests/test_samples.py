"""Estimates and exact counts that are reported together come from one listing of triangles."""

from __future__ import annotations

import pytest

from trisketch.operators import triangles as T
from trisketch.plans import graph_jobs as J


@pytest.mark.parametrize("job", [J.color_hash_comparison, J.triangle_estimate_errors, J.color_count_sweep,
                                 J.estimator_comparison_report], ids=lambda j: j.__name__)
def test_triangles_are_listed_once_for_all_samples(spark, small_dir, monkeypatch, job):
    listings = []

    class Listed(T.TriangleJob):
        def closing(self):
            listings.append(self)
            return super().closing()

    monkeypatch.setattr(T, "TriangleJob", Listed)
    assert job(spark, small_dir).count() > 0
    assert len(listings) == 1
