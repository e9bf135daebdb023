"""Publishing reads and parses each input once, and runs steps that do not need each other together."""

import threading

from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.operators.numbering import number_in_order
from filmlake.plans import conform, layers, publish, star, trusted
from filmlake.session import together
from filmlake.sources.tables import FLAT_COLUMNS
from tests.compare import rows_of_spark

# Made-up lines, some of them damaged on purpose.
LINES = ['[{"id": 1, "title": "One", "genre_main": "Drama"}, null]', '{"id": 2, "genre_main": "Romance"}', "[]", "[1", "},", "", None, '[{"id": 3}], []']


def test_steps_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=60)
    first, second = together(lambda: (both.wait(), "a")[1], lambda: (both.wait(), "b")[1])
    assert (first, second) == ("a", "b")


def test_records_and_rejected_lines_come_from_one_parse(spark, tmp_path, monkeypatch):
    rows = [(line, f"/JSON/Drama/2024/01/0{i % 3 + 1}/drama.json") for i, line in enumerate(LINES * 2)]
    lines = spark.createDataFrame(rows, "value string, file_path string").withColumn("modified_at", F.lit("2024-01-05 10:00:00").cast("timestamp"))
    parses, parse = [], trusted.parse_batch
    monkeypatch.setattr(trusted, "parse_batch", lambda value: parses.append(1) or parse(value))
    trusted.write_feed(lines, str(tmp_path / "nested"))
    assert len(parses) == 1
    records = spark.read.schema(trusted.TRUSTED_NESTED_SCHEMA).parquet(str(tmp_path / "nested"))
    assert rows_of_spark(records.select(*trusted.TRUSTED_NESTED_COLUMNS)) == rows_of_spark(trusted.trusted_nested(lines).select(*trusted.TRUSTED_NESTED_COLUMNS))
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "nested_quarantine"))) == rows_of_spark(trusted.feed_line_rejects(lines))


def _export(spark):
    # Made-up rows: repeated ones, a film without an id, text that is no number and a genre that is not served.
    film = dict.fromkeys(FLAT_COLUMNS, "1") | {"tituloPincipal": "One", "genero": "Drama", "anoLancamento": "1999", "notaMedia": "7.5", "generoArtista": "actor"}
    changes = [{"id": "tt1", "nomeArtista": "Ann"}, {"id": "tt1", "nomeArtista": "Ann", "generoArtista": None}, {"id": "tt1", "nomeArtista": "Bob"}]
    changes += [{"id": "tt1", "anoLancamento": "1999.0", "notaMedia": "8,5"}, {"id": "tt2", "nomeArtista": None, "anoLancamento": "\\N"}, {"id": None}, {"id": "tt3", "genero": "Comedy"}]
    rows = [(*(film | change).values(), f"/Movies/2024/05/0{day}/movies.csv") for change in changes * 2 for day in (6, 7)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*FLAT_COLUMNS, "file_path"]))


def test_parts_of_the_export_give_the_same_star(spark):
    lines = spark.createDataFrame([('[{"id": 5, "title": "Five", "release_date": "2001", "cast": [{"name": "Ann", "gender": 1}, {"name": "Ann"}]}]', "/a/2024/01/01/d.json")] * 2, "value string, file_path string")
    movies, nested = _export(spark), trusted.trusted_nested(lines)
    films, artists = publish.stored_flat(movies)
    assert artists.count() == artists.distinct().count()
    parts, whole = publish.star_of_parts(films, artists, nested), star.Star(conform.conform_flat_feed(movies), nested)
    for name in publish.STAR_TABLES:
        assert rows_of_spark(getattr(parts, name)) == rows_of_spark(getattr(whole, name)), name
    assert rows_of_spark(parts.dim_credit) == rows_of_spark(star.dim_credit(whole.credits))


def test_an_export_without_served_genres_gives_no_films(spark):
    films, artists = publish.stored_flat(_export(spark).where("genero = 'Comedy'"))
    assert films.count() == artists.count() == 0


def test_rows_are_merged_while_they_are_numbered(spark):
    rows = spark.createDataFrame([("b", 3), ("a", 2), ("b", 1), (None, 5), ("c", None)], "k string, v int")
    numbered = number_in_order(rows, ["k"], "n", 3, merged=[F.min("v").alias("v")])
    assert {tuple(r) for r in numbered.collect()} == {(None, 5, 1), ("a", 2, 2), ("b", 1, 3), ("c", None, 4)}


def test_missing_tables_are_written_together(spark, sf0001, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    for name in ("publish_star", "trusted_flat"):
        write = getattr(jobs, name)
        monkeypatch.setattr(jobs, name, lambda *args, write=write: (both.wait(), write(*args))[1])
    jobs.catalog_register(spark, sf0001, target=str(tmp_path / "lake"), database="lake_together")
    assert spark.table("lake_together.dim_movie").count() > 0


def test_landed_files_are_converted_together(spark, tmp_path, monkeypatch):
    lake, both = str(tmp_path), threading.Barrier(2, timeout=60)
    export = layers.land_export(_export(spark), lake, "2024-05-06")
    (tmp_path / layers.JSON_ROOT / "Drama/2024/01/01").mkdir(parents=True)
    (tmp_path / layers.JSON_ROOT / "Drama/2024/01/01/drama_001.json").write_text('[{"id": 1, "genre_main": "Drama"}]')
    for module, name in ((layers.files, "read_landed_csv"), (layers.trusted, "write_feed")):
        step = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, step=step: (both.wait(), step(*args))[1])
    flat, nested = layers.build_trusted(spark, lake, export)
    assert (flat.count(), nested.count()) == (28, 1)
