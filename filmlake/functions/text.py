"""Name normalisation for matching text that differs only in form.

Spark has no Unicode normalisation built in, so NFC runs in an Arrow-batched
pandas UDF; callers apply it to distinct values only. The UDF body is a
closure, so it travels to executors by value and needs nothing installed there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def norm_name(c: Column | str) -> Column:
    """NFC, lower case, trimmed, inner white space runs collapsed to one space."""

    def normalise_batch(values: pd.Series) -> pd.Series:
        import re
        import unicodedata

        spaces = re.compile(r"\s+")
        return values.map(lambda t: spaces.sub(" ", unicodedata.normalize("NFC", t).lower().strip()), na_action="ignore")

    return F.pandas_udf(normalise_batch, T.StringType())(c)
