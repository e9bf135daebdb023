"""Communities of a co-star graph, found on films and artists without listing pairs of artists.

Films and artists share communities. Good ones have many more credits between
their own films and artists than chance would give them (bipartite modularity):
links inside, less the product of the artists' and the films' degrees over all
links. Given the films' communities, the best community of each artist can be
told from its own films alone, and the other way round, so both sides take
turns and the measure only rises. In between, whole communities merge.

Every choice has a total order, so the result depends neither on partitioning
nor on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.numbering import number_in_order
from filmlake.operators.survivors import first_by
from filmlake.session import written

TURNS = 2
"""Turns of both sides before and after merging; the measure hardly rises after two."""

LEAST_GAIN = 0.001
"""Merging ends when a round raises the measure by no more than this."""


def _by_chance(a: Column, b: Column, links: int) -> Column:
    return a * b / F.lit(float(links))


def _choose(edges: DataFrame, side: str, other: str, links: int) -> DataFrame:
    """(side, community): the best community of every node on one side, given those of the other.

    ``edges`` has a column of each side's nodes and ``community``, that of the
    node named by ``other``.
    """
    sizes = edges.groupBy("community").agg(F.count("*").alias("size"))
    degrees = edges.groupBy(side).agg(F.count("*").alias("degree"))
    shared = edges.groupBy(side, "community").agg(F.count("*").alias("shared"))
    gain = F.col("shared") - _by_chance(F.col("degree"), F.col("size"), links)
    options = shared.join(sizes, "community").join(degrees, side)
    return first_by(options, [side], [-gain, F.col("community")], ["community"])


def _take_turns(edges: DataFrame, films: DataFrame, links: int) -> tuple[DataFrame, DataFrame]:
    """Communities of artists and films after a few turns, beginning with the films' communities."""
    for _ in range(TURNS):
        artists = _choose(edges.join(films, "movie_id"), "artist", "movie_id", links)
        artists = written(artists, "artists")
        films = written(_choose(edges.join(artists, "artist"), "movie_id", "artist", links), "films")
    return artists, films


def merge_step(flows: DataFrame, links: int) -> DataFrame:
    """(community, root, gain) of the communities that merge, the root included, and what each adds at least.

    ``flows`` counts the links from the artists of one community (column a) to
    the films of another (f). Each community picks the one with which merging
    gains most. Two that pick each other merge, and others that picked either
    of them join, if they gain from joining the group as a whole.
    """
    artist_side = flows.select(F.col("a").alias("community"), F.col("n").alias("k"), F.lit(0).alias("d"))
    film_side = flows.select(F.col("f").alias("community"), F.lit(0).alias("k"), F.col("n").alias("d"))
    sizes = artist_side.unionByName(film_side).groupBy("community").agg(F.sum("k").alias("k"), F.sum("d").alias("d"))
    pairs = flows.where("a != f").groupBy(F.least("a", "f").alias("x"), F.greatest("a", "f").alias("y")).agg(F.sum("n").alias("n"))
    ends = [sizes.select(F.col("community").alias(c), F.col("k").alias(f"k{c}"), F.col("d").alias(f"d{c}")) for c in "xy"]
    gain = F.col("n") - _by_chance(F.col("kx"), F.col("dy"), links) - _by_chance(F.col("ky"), F.col("dx"), links)
    gains = pairs.join(ends[0], "x").join(ends[1], "y").withColumn("gain", gain).where("gain > 0")
    sides = [F.struct(F.col(x).alias("x"), F.col(y).alias("y"), F.col(f"k{x}").alias("k"), F.col(f"d{x}").alias("d"), "n", "gain") for x, y in ("xy", "yx")]
    picks = first_by(gains.select(F.inline(F.array(*sides))), ["x"], [-F.col("gain"), F.col("y")], ["y", "n", "k", "d", "gain"])
    picks = written(picks, "picks")
    answers = picks.select(F.col("x").alias("y"), F.col("y").alias("answer"))
    picks = written(picks.join(answers, "y").withColumn("mutual", F.col("answer") == F.col("x")), "picks")
    hubs = picks.where("mutual").select(F.col("x").alias("y"), F.least("x", "y").alias("root"))
    candidates = picks.join(hubs, "y")
    groups = candidates.groupBy("root").agg(F.sum("k").alias("all_k"), F.sum("d").alias("all_d"))
    rest = _by_chance(F.col("k"), F.col("all_d") - F.col("d"), links) + _by_chance(F.col("d"), F.col("all_k") - F.col("k"), links)
    accepted = candidates.join(groups, "root").where(F.col("mutual") | (F.col("n") > rest))
    return accepted.select(F.col("x").alias("community"), "root", F.when(F.col("mutual"), F.col("gain") / 2).otherwise(F.col("n") - rest).alias("gain"))


def _moved(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``df`` with the communities in ``column`` replaced by what they merged into."""
    joined = df.join(roots.select(F.col("community").alias(column), "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def communities(edges: DataFrame) -> DataFrame:
    """(artist, community) for distinct (movie_id, artist) edges; a community is named after its first artist.

    Every round moves films and artists around, so they stand as numbers in the order of their names.
    """
    edges = written(edges.select("movie_id", "artist"), "named_edges")
    numbers = {c: written(number_in_order(edges.select(c).distinct(), [c], f"{c}_no"), "numbers") for c in edges.columns}
    for c, numbered in numbers.items():
        edges = edges.join(numbered, c).drop(c).withColumnRenamed(f"{c}_no", c)
    edges = written(edges, "edges")
    links = edges.count()
    each_film = edges.select("movie_id", F.col("movie_id").alias("community")).distinct()
    artists, films = _take_turns(edges, each_film, links)
    tagged = edges.join(artists.withColumnRenamed("community", "a"), "artist").join(films.withColumnRenamed("community", "f"), "movie_id")
    flows = written(tagged.groupBy("a", "f").agg(F.count("*").alias("n")), "flows")
    gained = links
    while gained > LEAST_GAIN * links:
        roots = written(merge_step(flows, links), "roots")
        gained = roots.agg(F.coalesce(F.sum("gain"), F.lit(0.0))).first()[0]
        moved = _moved(_moved(flows, "a", roots), "f", roots)
        flows = written(moved.groupBy("a", "f").agg(F.sum("n").alias("n")), "flows")
        films = written(_moved(films, "community", roots), "films")
    artists, _ = _take_turns(edges, films, links)
    first = artists.groupBy("community").agg(F.min("artist").alias("first"))
    names = numbers["artist"].select(F.col("artist_no").alias("first"), F.col("artist").alias("name"))
    return (
        artists.join(first.join(names, "first"), "community")
        .select(F.col("artist").alias("artist_no"), F.col("name").alias("community"))
        .join(numbers["artist"], "artist_no").select("artist", "community")
    )
