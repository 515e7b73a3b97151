"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Rows of one hot key are spread over this many sub-groups before any step that
# needs the rows of a key together.
SALTS = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return the written table.

    Later steps read the files, so a lost executor recomputes nothing, and a
    result used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character as it is; null is empty.

    ``lower`` is far faster than ``translate`` and gives the same result unless
    it would change a character outside ASCII, so only such texts are translated.
    """
    text = F.coalesce(text, F.lit(""))
    rest = F.regexp_replace(text, r"[\x00-\x7F]++", "")
    plain = (F.octet_length(text) == F.char_length(text)) | (F.lower(rest) == rest)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def salt(key: Column, salts: int = SALTS) -> Column:
    """Sub-group number of a row, from a column that differs between rows of one group."""
    return F.pmod(F.xxhash64(key), F.lit(salts)).cast("int")
