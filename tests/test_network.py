"""The co-star graph jobs against brute force computed outside Spark."""

from collections import defaultdict, deque

import pytest

from filmlake import jobs
from filmlake.plans.reference import star_sql
from tests.compare import duck, norm

PAIRS_BRUTE_SQL = """
select row_number() over (order by n desc, a, b) as rank, a, b, n from (
  select x.artist as a, y.artist as b, count(*) as n
  from credits x join credits y on x.movie_id = y.movie_id and x.artist < y.artist
  group by x.artist, y.artist)
order by n desc, a, b limit 20
"""


def _memberships(root):
    rows = duck(root).execute(star_sql("select movie_id, artist from credits")).fetchall()
    films = defaultdict(set)
    for movie, artist in rows:
        films[movie].add(artist)
    return films


def test_top_pairs_match_full_enumeration(spark, sf001):
    got = [tuple(r) for r in jobs.co_star_pairs(spark, sf001).orderBy("rank").collect()]
    want = [tuple(norm(x) for x in r) for r in duck(sf001).execute(star_sql(PAIRS_BRUTE_SQL)).fetchall()]
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_components_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    films = _memberships(root)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cast in films.values():
        cast = sorted(cast)
        find(cast[0])
        for other in cast[1:]:
            ra, rb = find(cast[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for artist in list(parent):
        groups[find(artist)].append(artist)
    want = {}
    for members in groups.values():
        for m in members:
            want[m] = (min(members), len(members))
    got = {r.artist: (r.component, r.component_size) for r in jobs.co_star_components(spark, root).collect()}
    assert got == want


def test_hops_match_breadth_first_search(spark, sf001):
    films = _memberships(sf001)
    by_artist = defaultdict(set)
    n_credits = defaultdict(int)
    for movie, cast in films.items():
        for a in cast:
            by_artist[a].add(movie)
            n_credits[a] += 1
    source = min(n_credits, key=lambda a: (-n_credits[a], a))
    hops = {source: 0}
    queue = deque([source])
    while queue:
        a = queue.popleft()
        for movie in by_artist[a]:
            for b in films[movie]:
                if b not in hops:
                    hops[b] = hops[a] + 1
                    queue.append(b)
    got = {r.artist: r.hops for r in jobs.degrees_from_artist(spark, sf001).collect()}
    assert got == hops


def _dense_pagerank(films, damping=0.85, rounds=2000):
    import numpy as np

    artists = sorted({a for cast in films.values() for a in cast})
    index = {a: i for i, a in enumerate(artists)}
    n = len(artists)
    adj = np.zeros((n, n))
    for cast in films.values():
        members = [index[a] for a in cast]
        for i in members:
            for j in members:
                if i != j:
                    adj[i, j] = 1.0
    deg = adj.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        y = np.where(deg > 0, r / np.where(deg > 0, deg, 1), 0.0)
        dangling = r[deg == 0].sum()
        new = (1 - damping) / n + damping * (adj.T @ y + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(artists, r))


PAGERANK_FILMS = {
    # Small made-up casts: two large films sharing members (so pairs repeat
    # through several films), small films overlapping them, a separate
    # component and a loner.
    "big1": {f"a{i:02d}" for i in range(0, 12)},
    "big2": {f"a{i:02d}" for i in range(8, 20)},
    "big3": {f"a{i:02d}" for i in range(9, 15)} | {"z1", "z2"},
    "s1": {"a00", "a01", "b1"},
    "s2": {"a00", "a01"},
    "s3": {"b1", "b2"},
    "s4": {"b2", "a19", "a10"},
    "pair": {"c1", "c2", "c3"},
    "solo": {"loner"},
}
