"""Jobs that build several tables type and parse their inputs once, not once a table."""

from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.functions.parsing import is_document, lenient_float, lenient_int
from filmlake.operators.survivors import row_hash, rows_digest
from filmlake.plans import drift, publish, star, trusted


def _plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_refresh_reads_stored_inputs(spark, sf0001, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.incremental, "refresh_star", lambda flat, nested, target: seen.extend((flat, nested)))
    monkeypatch.setattr(jobs.dashboard, "refresh", lambda *_: None)
    jobs.dashboard_incremental(spark, sf0001, str(tmp_path / "dashboard"))
    assert [_plan(df).strip().startswith("Relation") for df in seen] == [True, True]


def test_dashboard_tables_share_one_profile(spark, sf0001, tmp_path, monkeypatch):
    jobs.publish_star(spark, sf0001, str(tmp_path))
    profiles, build = [], publish.profile_from_star
    monkeypatch.setattr(publish, "profile_from_star", lambda tables: profiles.append(1) or build(tables))
    publish.refresh_dashboard(spark, str(tmp_path / "star"), str(tmp_path / "dashboard"))
    assert len(profiles) == 1


def test_repeated_artists_give_a_film_once(spark):
    # Made-up rows: one film with two artists.
    row = "id string, tituloPincipal string, anoLancamento int, genero string, notaMedia float, numeroVotos int, nomeArtista string, generoArtista string, file_path string"
    flat = spark.createDataFrame([("tt1", "One", 1990, "Drama", 7.0, 5, artist, "actor", "/a/2024/01/01/m.csv") for artist in ("Ann", "Bob")], row)
    assert star.Star(flat, None).flat_films.count() == 1


def _star(spark, store):
    # Made-up rows: one film of the export with two artists, and one of the feed.
    row = ", ".join(f"{c} {t}" for c, t in zip(star.FLAT_STAR_COLUMNS, ("string", "string", "int", "string", "float", "int", *["string"] * 3), strict=True))
    flat = spark.createDataFrame([("tt1", "One", 1990, "Drama", 7.0, 5, "actor", artist, "/a/2024/01/01/m.csv") for artist in ("Ann", "Bob")], row)
    lines = spark.createDataFrame([('[{"id": 1, "title": "Two", "popularity": 3.5}]', "/a/2024/01/01/d.json")], "value string, file_path string")
    return store(flat, trusted.trusted_nested(lines))


def test_tables_share_the_stored_films(spark):
    s = _star(spark, publish.snapshot_inputs)
    assert _plan(s.flat_films).strip().startswith("Relation")
    assert s.flat_films.count() == 1 and s.credits.count() == 2


def test_summary_is_read_off_the_written_tables(spark, tmp_path):
    s = _star(spark, publish.snapshot_inputs)
    expected = {tuple(r) for r in drift.summarise(star.Star(s.flat, s.nested).film_profile).select("genre", "measure", "n").collect()}
    version = drift.publish_summarised(s, str(tmp_path))
    assert "film_profile" not in vars(s)
    assert {tuple(r) for r in spark.read.parquet(f"{version}/{drift.SUMMARY}").select("genre", "measure", "n").collect()} == expected


def test_plain_and_other_numbers_are_typed_alike(spark):
    ints = {"12": 12, "007": 7, " -3.9 ": -3, "12\n": 12, "2147483648": None, "99999999999": None, "\\N": None, "1e3": None, "": None, None: None}
    floats = {"8.5": 8.5, "8.": 8.0, ".5": 0.5, "1e2": 100.0, " 7 ": 7.0, "8,5": None, "NaN": None, "1f": None, "\\N": None, None: None}
    for typed, cases in ((lenient_int, ints), (lenient_float, floats)):
        rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", typed("c")).collect()
        assert dict(map(tuple, rows)) == cases


def test_documents_are_told_from_other_text(spark):
    # Made-up lines, some of them damaged on purpose.
    lines = {'[{"id": 1}]': True, " \n{}\t": True, "[{'id': 1}]": True, "[1], [2]": False, '["a\tb"]': False, "[1": False, "": False}
    got = spark.createDataFrame([(line,) for line in lines], "value string").select("value", is_document("value")).collect()
    assert dict(map(tuple, got)) == lines


def test_digest_is_the_exact_sum_of_hashes(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    sums = rows.groupBy("k").agg(rows_digest(["id"]).alias("got"), F.sum(row_hash(["id"]).cast("decimal(38,0)")).alias("expected"))
    assert sums.where("got != expected or got is null").isEmpty()


def test_ranks_move_numbers_instead_of_names(spark, monkeypatch):
    seen, rank = [], jobs.graph.numbered_pagerank
    monkeypatch.setattr(jobs.graph, "numbered_pagerank", lambda edges, *args: seen.append(edges.schema["artist"].dataType.typeName()) or rank(edges, *args))
    edges = spark.createDataFrame([("f", "Ann"), ("f", "Bob"), ("g", "Cid")], "movie_id string, artist string")
    got = {r.artist: r["rank"] for r in jobs.graph.pagerank(edges).collect()}
    assert seen == ["long"] and set(got) == {"Ann", "Bob", "Cid"} and abs(sum(got.values()) - 1) < 1e-6
