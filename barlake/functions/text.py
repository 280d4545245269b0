"""Text expressions for request logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ``apikey=`` query parameter (any letter case) and its value up to ``&``, white space or the end.
API_KEY_VALUE = r"(?i)(apikey=)[^&\s]*"


def redact_credentials(text) -> Column:
    """``text`` with the value of every ``apikey=`` parameter replaced by ``***``."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, API_KEY_VALUE, "$1***")
