"""Hash-based surrogate keys and content fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import md5, sha2, unhex

from tallyhouse.functions.columns import ColumnOrName, as_column


def surrogate_id(business_key: ColumnOrName) -> Column:
    """Hash the business key into a 128-bit surrogate key that is stable across runs and rebuilds."""
    return md5(as_column(business_key).cast("string"))


def fingerprint(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, so values can be compared without shuffling the full text."""
    return unhex(sha2(text, 256))
