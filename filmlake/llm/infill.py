"""Fill-in-the-middle training text, arranged with a piece table.

A document becomes descriptors (buffer, start, end) over two buffers that
never change: its text and the marks. Cutting the text splits a descriptor,
arranging the parts permutes descriptors, and the inverse permutation restores
the text. Only the final text or its hash reads the buffers, piece by piece.

Cuts and forms are drawn from a hash of the seed and the document's id, so a
rerun, or another partitioning, gives the same text. Three forms exist:

* ``plain``: the text as it is. Texts that are empty or hold a mark stay plain,
  as does a tenth of the others.
* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.sources.tables import read_table

MARKS = ("<P>", "<M>", "<S>")
"""Marks before prefix, middle and suffix."""

ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
"""Which part comes first, second and third in each arranged form; parts count as prefix, middle, suffix."""

PLAIN_PERCENT = 10
SPM_PERCENT = 20

_CHUNK = 1 << 16


class Piece(NamedTuple):
    """Characters [start, end) of one buffer."""

    buffer: int
    start: int
    end: int


class PieceTable:
    """A text described by pieces of unchanging buffers."""

    def __init__(self, buffers: Sequence[str], pieces: Sequence[Piece]):
        self.buffers = buffers
        self.pieces = list(pieces)

    def cut(self, *places: int) -> list[PieceTable]:
        """Split before each character number in ``places`` (ascending) into one table more than places."""
        parts, rest = [], self.pieces
        done = 0
        for place in places:
            left, right, room = [], [], place - done
            for piece in rest:
                taken = min(max(room, 0), piece.end - piece.start)
                left.append(piece._replace(end=piece.start + taken))
                right.append(piece._replace(start=piece.start + taken))
                room -= taken
            parts.append(PieceTable(self.buffers, [p for p in left if p.start < p.end]))
            rest, done = [p for p in right if p.start < p.end], place
        return [*parts, PieceTable(self.buffers, rest)]

    def chunks(self) -> Iterator[str]:
        """The text in order, never more than a chunk at once."""
        for buffer, start, end in self.pieces:
            for at in range(start, end, _CHUNK):
                yield self.buffers[buffer][at : min(at + _CHUNK, end)]

    def text(self) -> str:
        return "".join(self.chunks())

    def sha256(self) -> str:
        """Lowercase hex digest of the text in UTF-8, streamed from the pieces."""
        digest = hashlib.sha256()
        for chunk in self.chunks():
            digest.update(chunk.encode())
        return digest.hexdigest()


def _joined(tables: Sequence[PieceTable]) -> PieceTable:
    return PieceTable(tables[0].buffers, [piece for table in tables for piece in table.pieces])


def arrange(text: str, form: str, first: int, second: int) -> PieceTable:
    """The text cut before characters ``first`` and ``second`` and arranged in the given form."""
    table = PieceTable((text, "".join(MARKS)), [Piece(0, 0, len(text))])
    if form == "plain":
        return table
    marks = PieceTable(table.buffers, [Piece(1, 0, len(table.buffers[1]))]).cut(len(MARKS[0]), len(MARKS[0] + MARKS[1]))
    parts = table.cut(first, second)
    return _joined([each for part in ORDERS[form] for each in (marks[part], parts[part])])


def restore(text: str, form: str) -> PieceTable:
    """The original text of an arranged one: its marks are located, and its parts put back in order."""
    whole = PieceTable((text,), [Piece(0, 0, len(text))])
    if form == "plain":
        return whole
    places, at = [], 0
    for part in ORDERS[form]:
        at = text.index(MARKS[part], at)
        places += [at, at + len(MARKS[part])]
        at = places[-1]
    parts = dict(zip(ORDERS[form], whole.cut(*places)[2::2], strict=True))
    return _joined([parts[part] for part in range(len(MARKS))])


def draw(text: str, doc_id: str | None, seed: int) -> tuple[str, int, int]:
    """(form, first cut, second cut) of a document; a missing id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()
    a, b, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or any(mark in text for mark in MARKS) or form % 100 >= 100 - PLAIN_PERCENT:
        return "plain", first, second
    return ("spm" if order % 100 < SPM_PERCENT else "psm"), first, second


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The documents with ``text`` arranged for infilling and a column ``form`` that names how.

    Rows are kept one to one; a null text becomes an empty one. An input
    column named ``form`` is replaced, all others pass through.
    """

    @F.pandas_udf("text string, form string")
    def arranged(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(ids, texts, strict=True):
            form, first, second = draw(text, doc_id, seed)
            rows.append((arrange(text, form, first, second).text(), form))
        return pd.DataFrame(rows, columns=["text", "form"])

    made = arranged(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")))
    return documents.withColumn("form", made).withColumns({"text": F.col("form.text"), "form": F.col("form.form")})


def restore_texts(documents: DataFrame) -> DataFrame:
    """Undo :func:`fill_in_middle`: the original texts, without the column ``form``."""

    @F.pandas_udf("string")
    def restored(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(text, form).text() for text, form in zip(texts, forms, strict=True)], dtype=object)

    return documents.withColumn("text", restored("text", "form")).drop("form")


def document_infills(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """How each document is cut and arranged, with hashes of the arranged and of the restored text.

    The texts themselves stay in the tasks. Lengths count characters and are
    null where the text stays plain.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
    def digests(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(ids, texts, strict=True):
            form, first, second = draw(text, doc_id, seed)
            output = arrange(text, form, first, second)
            lengths = (None, None) if form == "plain" else (first, second - first)
            rows.append((len(text), form, *lengths, output.sha256(), restore(output.text(), form).sha256()))
        columns = ["n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
        return pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    documents = read_table(spark, root, "documents")
    made = digests(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")))
    return documents.select("doc_id", made.alias("made")).select("doc_id", "made.*")
