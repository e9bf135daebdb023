"""Infilling texts against plain string slices, and back again."""

import hashlib
import random

from filmlake.llm import infill


def _expected(doc_id, text):
    """(form, arranged text, prefix length, middle length) by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", text, None, None
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


def _texts():
    rng = random.Random(5)
    parts = ["a", "é", "𝒳", " ", "\n", "<", ">", "P>", "<S", "<M>", "word", "<|P|>"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)]
    return [None, "", "<", "é𝒳" * 200_000, *made]


def _frame(spark, texts):
    rows = [(i, text, "kept", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n long")


def test_digests_match_plain_slices(spark, tmp_path):
    texts = _texts()
    _frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = infill.document_infills(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        form, output, prefix, middle = _expected(row.doc_id, text)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(text), form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_texts_are_arranged_and_restored(spark):
    texts = _texts()
    arranged = infill.fill_in_middle(_frame(spark, texts))
    assert arranged.columns == ["doc_id", "text", "form", "n"]
    for row in arranged.collect():
        assert (row.form, row.text) == _expected(row.doc_id, texts[row.doc_id])[:2]
    restored = {row.doc_id: row.text for row in infill.restore_texts(arranged).collect()}
    assert restored == {i: text or "" for i, text in enumerate(texts)}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    twice = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    rows = infill.fill_in_middle(twice).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert infill.fill_in_middle(twice.limit(0)).count() == 0


def test_cuts_may_fall_on_the_edges():
    for form in ("psm", "spm"):
        for first, second in ((0, 0), (0, 3), (3, 3), (1, 1)):
            assert infill.restore(infill.arrange("abc", form, first, second).text(), form).text() == "abc"
