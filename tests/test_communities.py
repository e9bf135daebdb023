"""Communities of artists: planted ones are found, whatever the partitioning."""

import random

from filmlake.operators import communities as operator
from filmlake.operators.communities import communities


def _modularity(edges, artists):
    """Links within communities over chance, each film in the community of most of its artists' gain."""
    degree, inside, size = {}, {}, {}
    for film, artist in edges:
        degree[film] = degree.get(film, 0) + 1
        size[artists[artist]] = size.get(artists[artist], 0) + 1
        inside[film, artists[artist]] = inside.get((film, artists[artist]), 0) + 1
    best = {}
    for (film, c), n in inside.items():
        best[film] = max(best.get(film, -1), n - degree[film] * size[c] / len(edges))
    return sum(best.values()) / len(edges)


def test_planted_communities_are_found(spark):
    # Made-up films: most cast members of a film are of one group; one film has a huge cast from everywhere.
    rng = random.Random(2)
    groups = 6
    edges = {
        (f"f{film}", (film if rng.random() < 0.85 else rng.randrange(groups)) % groups * 40 + rng.randrange(40))
        for film in range(400)
        for _ in range(rng.randrange(3, 12))
    } | {("crowd", a) for a in range(groups * 40)}
    edges = sorted((film, f"a{artist:04d}") for film, artist in edges)
    frame = spark.createDataFrame(edges, "movie_id string, artist string")
    found = {r.artist: r.community for r in communities(frame.repartition(1)).collect()}
    planted = {a: f"a{int(a[1:]) // 40 * 40:04d}" for _, a in edges}
    assert found == planted
    assert _modularity(edges, found) > 0.5
    rng.shuffle(edges)
    again = spark.createDataFrame(edges, "movie_id string, artist string").repartition(7)
    assert {r.artist: r.community for r in communities(again).collect()} == found


def test_separate_films_single_artists_and_empty_tables(spark):
    edges = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), ("3", "d"), ("3", "e")], "movie_id string, artist string")
    assert {tuple(r) for r in communities(edges).collect()} == {("a", "a"), ("b", "a"), ("c", "c"), ("d", "d"), ("e", "d")}
    assert communities(edges.limit(0)).count() == 0


def test_rounds_move_numbers_instead_of_names(spark, monkeypatch):
    kinds = []
    choose = operator._choose
    monkeypatch.setattr(operator, "_choose", lambda edges, *rest: kinds.append(dict(edges.dtypes)) or choose(edges, *rest))
    edges = spark.createDataFrame([("f1", "a"), ("f1", "b"), ("f2", "c"), ("f2", "d")], "movie_id string, artist string")
    got = {tuple(r) for r in communities(edges).collect()}
    assert got == {("a", "a"), ("b", "a"), ("c", "c"), ("d", "c")}
    assert kinds and all(set(k.values()) == {"bigint"} for k in kinds)
