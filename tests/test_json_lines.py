"""A landed line counts only if it is one complete JSON document."""

import pytest

from filmlake.functions.parsing import parse_batch

LINES = [
    ('[{"id":1}]', [1]),
    ('[{"id":1},{"id":2}]', [1, 2]),
    ('{"id":3}', [3]),
    ("[]", []),
    ('[{"id":1},null]', [1, None]),
    (' [{"id":4}] ', [4]),
    ('[{"id":1}][{"id":2}]', None),
    ('[{"id":1}],[{"id":2}]', None),
    ('{"id":1}{"id":2}', None),
    ('{"id":1},{"id":2}', None),
    ('[{"id":1}] tail', None),
    ('[{"id":1},{"id":', None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("line,ids", LINES)
def test_only_whole_documents_are_parsed(spark, line, ids):
    row = spark.createDataFrame([(line,)], "value string").select(parse_batch("value").alias("b")).first()
    assert (None if row.b is None else [r and r.id for r in row.b]) == ids
