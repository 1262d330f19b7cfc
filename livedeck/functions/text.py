"""String helpers: failure reasons, card id lists and declared length limits."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_trim_lower(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def normalize_reason(reason: Column) -> Column:
    """A failure reason in Unicode NFC form, trimmed of white space at both ends, lower-cased.

    Case and surrounding white space stop mattering while accents still do. Spark has no
    built-in NFC normalisation, so this runs as an Arrow-batched pandas UDF; callers apply it
    to distinct raw reasons after an aggregation, not to every event.
    """
    return _nfc_trim_lower(reason)


def card_id_list(ids: Column) -> Column:
    """A comma-separated card id string as an ordered ``array<bigint>``.

    Pieces are trimmed and empty pieces dropped, so ``1, 2,`` gives [1, 2]; a NULL string gives
    an empty list. A piece that is not an integer becomes NULL in the list.
    """
    pieces = F.filter(F.transform(F.split(F.coalesce(ids, F.lit("")), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")), lambda p: p != "")
    return F.transform(pieces, lambda p: p.try_cast("bigint"))


def char_length(c: Column) -> Column:
    """Length in Unicode code points, white space included."""
    return F.char_length(c)
