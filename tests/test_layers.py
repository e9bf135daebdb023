"""From landing to star: odd text survives the raw files, and a run repeats itself."""

import datetime
import os

from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.plans import conform, ingestion, star
from filmlake.sources.tables import FLAT_COLUMNS, read_table
from tests.compare import rows_of_spark

# Made-up text with everything that delimited files and JSON must carry.
ODD_TEXT = ['Pipe | and "quotes"', " edges ", "two\nlines", "return\r\nand\rmore", "é𝒳 ü", "back\\slash\\", '"', "\\N", "#5", "'", "a\tb", "\n", "|"]


def _tables(spark, root):
    film = dict.fromkeys(FLAT_COLUMNS, "1") | {"genero": "Drama", "anoLancamento": "1999", "notaMedia": "7.5"}
    flat = [film | {"id": f"tt{i}", "tituloPincipal": text, "nomeArtista": text} for i, text in enumerate(ODD_TEXT)]
    flat.append(film | {"id": "tt99", "tituloPincipal": None, "nomeArtista": ""})
    rows = [(*(r[c] for c in FLAT_COLUMNS), "/Raw/Local/CSV/Movies/2024/05/06/movies.csv") for r in flat]
    day = datetime.datetime(2024, 3, 4, 12)
    ids = list(range(len(ODD_TEXT)))
    drama = [{"id": 18, "name": "Drama"}]
    made = {
        "movie_rows": (rows, ", ".join(f"{c} string" for c in [*FLAT_COLUMNS, "file_path"])),
        "ingest_requests": ([(1, "Drama", day), (2, "Drama", day), (3, "drama", day), (4, None, day)], "request_id long, tipo string, requested_at timestamp"),
        "catalogue": ([(i, 1.0, drama) for i in [*ids, 500]], "id long, popularity double, genres array<struct<id:int,name:string>>"),
        "details": (
            [(i, 1.0, drama, ODD_TEXT[i], "2001-02-03", 6.0, 9) for i in ids],
            "id long, popularity double, genres array<struct<id:int,name:string>>, title string, release_date string, vote_average double, vote_count long",
        ),
        "keyword_rows": ([(i, 0, ODD_TEXT[i]) for i in ids], "id long, pos int, name string"),
        "credit_rows": ([(i, 0, ODD_TEXT[i], None, 1) for i in ids], "id long, pos int, name string, character string, gender long"),
    }
    for name, (data, schema) in made.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")


def test_odd_text_arrives_unchanged(spark, tmp_path):
    _tables(spark, tmp_path / "in")
    lake = str(tmp_path / "lake")
    profile = {r.movie_id: r for r in jobs.ingest_to_star(spark, str(tmp_path / "in"), lake).collect()}
    assert len(profile) == 2 * len(ODD_TEXT) + 1
    for i, text in enumerate(ODD_TEXT):
        assert (profile[f"tt{i}"].title, profile[f"tt{i}"].source, profile[f"tt{i}"].n_credits) == (text, "flat", 1)
        nested = profile[str(i)]
        assert (nested.title, nested.keywords, nested.source, nested.n_female, nested.year) == (text, [text], "nested", 1, 2001)
    assert (profile["tt99"].title, profile["tt99"].n_credits) == (None, 0)
    assert [r.id for r in spark.read.parquet(f"{lake}/Rejects").collect()] == [500]
    assert os.listdir(f"{lake}/Raw/Api/JSON") == ["Drama"]


def test_a_run_equals_its_inputs_and_repeats_itself(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    first = rows_of_spark(jobs.ingest_to_star(spark, sf0001, lake))
    assert rows_of_spark(jobs.ingest_to_star(spark, sf0001, lake, run_date="2031-01-02")) == first
    names = ("ingest_requests", "catalogue", "details", "keyword_rows", "credit_rows")
    tables = [read_table(spark, sf0001, name) for name in names]
    landed, _ = ingestion.plan_genre_feed(*tables, ingestion.genre_codes(spark))
    flat = conform.conform_flat_feed(read_table(spark, sf0001, "movie_rows").withColumn("file_path", F.lit("/a/2024/01/01/movies.csv")))
    nested = landed.select("record.*", F.concat(F.lit("/"), "landing_key").alias("file_path"))
    assert rows_of_spark(star.Star(flat, nested).film_profile) == first
