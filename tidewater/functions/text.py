"""Text normalisation helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Unicode white space per Python's str.isspace, as a regex class; Spark's
# trim() only removes ASCII spaces.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]"


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(text, f"^{_WS}+|{_WS}+$", "")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition. Spark has no built-in normaliser, so this
    runs as an Arrow-batched pandas UDF over distinct values only."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def fold_country(text: Column) -> Column:
    """NFC, trimmed of Unicode white space, lower-cased; empty becomes NULL."""
    folded = F.lower(strip_unicode_space(nfc(text)))
    return F.when(folded != "", folded)
