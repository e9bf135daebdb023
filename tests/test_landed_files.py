"""Files that the lake has landed become trusted rows again."""

from filmlake.plans.trusted import feed_line_rejects, trusted_flat, trusted_nested
from filmlake.sources.files import read_landed_csv, read_landed_json, write_csv, write_objects
from filmlake.sources.tables import FLAT_COLUMNS


def test_landed_json_becomes_trusted_rows(spark, tmp_path):
    bodies = [
        ("Drama/2024/03/05/drama_001.json", '[{"id":1,"title":"Um"},{"id":2,"title":"Dois"}]'),
        ("Romance/2023/12/31/romance_001.json", '[{"id":3,"title":"Tr\u00eas"}]'),
        ("Romance/2024/01/01/romance_001.json", '[{"id":4}'),
    ]
    assert write_objects(spark.createDataFrame(bodies, "key string, body string"), f"file://{tmp_path}").count() == 3
    feed = read_landed_json(spark, str(tmp_path))
    rows = trusted_nested(feed).select("id", "title", "ingest_year", "ingest_month", "ingest_day").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "Um", "2024", "03", "05"), (2, "Dois", "2024", "03", "05"), (3, "Tr\u00eas", "2023", "12", "31")]
    rejects = feed_line_rejects(feed).collect()
    assert [r.value for r in rejects] == ['[{"id":4}'] and rejects[0].file_path.endswith(bodies[2][0]) and rejects[0].modified_at


def test_landed_csv_becomes_trusted_rows(spark, tmp_path):
    films = [("tt1", 'A | "B"', "\\N", *["x"] * 8), ("tt2", "two\nlines", None, *["y"] * 8)]
    export = spark.createDataFrame(films, ", ".join(f"{c} string" for c in FLAT_COLUMNS))
    write_csv(export, str(tmp_path / "Movies/2024/03/05"), "|")
    landed = read_landed_csv(spark, str(tmp_path), "|", FLAT_COLUMNS)
    assert sorted(map(tuple, trusted_flat(landed).collect())) == films
    assert all("/Movies/2024/03/05/" in r.file_path for r in landed.collect())
