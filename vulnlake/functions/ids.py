"""Vulnerability identifier checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CVE-, four ASCII digits, -, one or more ASCII digits, any letter case.
CVE_ID_PATTERN = r"(?i)^CVE-[0-9]{4}-[0-9]+$"

# White space removed around a requested id (the usual ASCII blanks and tabs).
_TRIM_PATTERN = r"^\s+|\s+$"


def trimmed(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, _TRIM_PATTERN, "")


def valid_cve_id(text: Column | str) -> Column:
    """True when the trimmed id has the CVE-YYYY-N form; null or empty gives false."""
    return F.coalesce(trimmed(text).rlike(CVE_ID_PATTERN), F.lit(False))


def normalized_cve_id(text: Column | str) -> Column:
    """The trimmed, upper-cased id when valid, else null."""
    return F.when(valid_cve_id(text), F.upper(trimmed(text)))


# Reference SQL (DuckDB) of the id check over the plan_requests table.
CVE_ID_VALIDATION_SQL = r"""
WITH t AS (SELECT request_id, cve_id, regexp_replace(cve_id, '^\s+|\s+$', '', 'g') AS trimmed FROM plan_requests)
SELECT request_id, cve_id, coalesce(regexp_matches(trimmed, '(?i)^CVE-[0-9]{4}-[0-9]+$'), false) AS is_valid,
  CASE WHEN coalesce(regexp_matches(trimmed, '(?i)^CVE-[0-9]{4}-[0-9]+$'), false) THEN upper(trimmed) END AS normalized_id
FROM t
"""
