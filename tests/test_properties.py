"""Property tests: exact counts ignore order, direction, repeats and loops, and match brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_small_graphs import brute_triangles, edges_df
from trisketch.operators import graph as G
from trisketch.operators import triangles as T

IDS = st.one_of(st.integers(0, 9), st.sampled_from([-(2**63), 2**63 - 1, -1, 8191, 16382]))
EDGE = st.tuples(st.one_of(IDS, st.none()), st.one_of(IDS, st.none()))


def count(spark, pairs):
    e = edges_df(spark, pairs)
    return T.count_triangles(G.simple_edges(e), e.select("graph").distinct()).collect()[0]["triangles"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(EDGE, min_size=1, max_size=40), data=st.data())
def test_exact_count_matches_brute_force_and_ignores_presentation(spark, pairs, data):
    want = len(brute_triangles(pairs)[1])
    assert count(spark, pairs) == want
    shuffled = data.draw(st.permutations(pairs))
    flipped = [(v, u) for u, v in shuffled] + shuffled[: len(shuffled) // 2] + [(3, 3)]
    assert count(spark, flipped) == want
