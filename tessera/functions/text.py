"""Text functions: mojibake repair, folding to plain ASCII, digit extraction.

``repair_mojibake`` and ``digits_only`` are native Spark expressions.  Only
``fold_text`` needs Python, because Spark has no Unicode compatibility
decomposition (NFKD); it runs as an Arrow-batched pandas UDF, and only for
values that are not already plain ASCII.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters whose presence suggests UTF-8 bytes that were decoded as Latin-1.
MOJIBAKE_MARKERS = ("Ã", "Â", "â")


def repair_mojibake(c: Column | str) -> Column:
    """Re-read double-encoded text as UTF-8, once, only when that is valid.

    Text is repaired only if it contains a marker character.  Every
    character must then fit in one Latin-1 byte and those bytes must be
    valid UTF-8; otherwise the original text is kept whole.  Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    has_marker = F.lit(False)
    for marker in MOJIBAKE_MARKERS:
        has_marker = has_marker | F.contains(c, F.lit(marker))
    latin1_only = ~c.rlike("[^\\x{00}-\\x{FF}]")
    reread = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(has_marker & latin1_only, F.coalesce(reread, c)).otherwise(c)


def fold_value(text: str | None) -> str | None:
    """Lower-case, NFKD-decompose and drop non-ASCII (no repair step)."""
    if text is None:
        return None
    if text.isascii():
        return text.lower()
    decomposed = unicodedata.normalize("NFKD", text.lower())
    return decomposed.encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _fold_ascii(values: pd.Series) -> pd.Series:
    return pd.Series(
        [None if v is None or v != v else fold_value(v) for v in values], dtype=object
    )


def fold_text(c: Column | str) -> Column:
    """Repair mojibake, lower-case, decompose (NFKD) and keep only ASCII.

    No trimming and no collapsing of spaces; null stays null.  Capitals that
    only the decomposition brings out stay ('TM' from a trademark sign), so
    folding again may lower-case those and changes nothing else.  Pure-ASCII text (its
    character count equals its byte count) has nothing to repair or
    decompose, so it is lower-cased natively and never sent to Python; only
    the other values cross into the Arrow-batched UDF.
    """
    c = F.col(c) if isinstance(c, str) else c
    ascii_only = F.length(c) == F.octet_length(c)
    in_python = _fold_ascii(repair_mojibake(F.when(~ascii_only, c)))
    return F.when(ascii_only, F.lower(c)).otherwise(in_python)


def normalize_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fold every string column of ``df`` (or only ``cols``), in one projection."""
    names = cols if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: fold_text(c) for c in names})


def digits_only(c: Column | str) -> Column:
    """Keep only the decimal digits of a text, in order (Unicode digits count).

    Null stays null, text without digits becomes empty, leading zeros stay.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "(?U)\\D", "")
