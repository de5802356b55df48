"""Row keys as text, the form in which violations and deletions name rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.schema import PRIMARY_KEYS

# Timestamps inside a row key are written with microseconds.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def key_part(c: str, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(c), KEY_TIME_FORMAT)
    return F.col(c).cast("string")


def row_key(table: str, df) -> Column:
    """The key of a row of ``table`` as text, parts joined by '|'."""
    types = dict(df.dtypes)
    cols = PRIMARY_KEYS[table]
    if len(cols) == 1:
        return key_part(cols[0], types[cols[0]])
    return F.concat_ws("|", *[key_part(c, types[c]) for c in cols])
