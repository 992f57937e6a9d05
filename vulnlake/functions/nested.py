"""Column expressions over the nested description-feed record.

All array access goes through ``get``, which gives null for a missing index, so an
absent, null or empty list yields nulls and zero counts rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnlake.functions.parsing import parse_decimal

# Score versions, newest first: the version label and the metrics field that holds it.
CVSS_VERSIONS = [
    ("4.0", "cvssMetricV40"),
    ("3.1", "cvssMetricV31"),
    ("3.0", "cvssMetricV30"),
    ("2.0", "cvssMetricV2"),
]

# Output attribute -> source field inside cvssData, per version (None: version lacks it).
# v2.0 keeps its severity beside cvssData rather than inside it.
CVSS_FIELD_MAP = {
    "cvss_base_score": {"4.0": "baseScore", "3.1": "baseScore", "3.0": "baseScore", "2.0": "baseScore"},
    "cvss_base_severity": {"4.0": "baseSeverity", "3.1": "baseSeverity", "3.0": "baseSeverity", "2.0": "^baseSeverity"},
    "cvss_vector_string": {"4.0": "vectorString", "3.1": "vectorString", "3.0": "vectorString", "2.0": "vectorString"},
    "attack_vector": {"4.0": "attackVector", "3.1": "attackVector", "3.0": "attackVector", "2.0": "accessVector"},
    "attack_complexity": {"4.0": "attackComplexity", "3.1": "attackComplexity", "3.0": "attackComplexity", "2.0": "accessComplexity"},
    "privileges_required": {"4.0": "privilegesRequired", "3.1": "privilegesRequired", "3.0": "privilegesRequired", "2.0": None},
    "user_interaction": {"4.0": "userInteraction", "3.1": "userInteraction", "3.0": "userInteraction", "2.0": None},
    "confidentiality_impact": {"4.0": "vulnConfidentialityImpact", "3.1": "confidentialityImpact", "3.0": "confidentialityImpact", "2.0": "confidentialityImpact"},
    "integrity_impact": {"4.0": "vulnIntegrityImpact", "3.1": "integrityImpact", "3.0": "integrityImpact", "2.0": "integrityImpact"},
    "availability_impact": {"4.0": "vulnAvailabilityImpact", "3.1": "availabilityImpact", "3.0": "availabilityImpact", "2.0": "availabilityImpact"},
}


def first_item(array: Column) -> Column:
    """The first element of a list, null when the list is null or empty."""
    return F.get(array, 0)


def english_text(entries: Column) -> Column:
    """``value`` of the first ``{lang, value}`` entry whose lang is exactly 'en'."""
    return F.get(F.filter(entries, lambda e: e["lang"] == F.lit("en")), 0)["value"]


def primary_cwe(weaknesses: Column) -> Column:
    """English text of the first weakness only; later weaknesses are ignored."""
    return english_text(first_item(weaknesses)["description"])


def first_affected(affected: Column, field: str) -> Column:
    """``vendor`` or ``product`` of affected[0].affectedData[0]."""
    return F.get(first_item(affected)["affectedData"], 0)[field]


def list_size(array: Column) -> Column:
    """Number of elements, 0 when the list is null."""
    return F.coalesce(F.array_size(array), F.lit(0)).cast("int")


def _version_entry(metrics: Column, field: str) -> Column:
    return first_item(metrics[field])


def cvss_attribute(metrics: Column, output: str) -> Column:
    """One CVSS attribute, the first non-null value in newest-version order."""
    candidates = []
    for version, field in CVSS_VERSIONS:
        source = CVSS_FIELD_MAP[output][version]
        if source is None:
            continue
        entry = _version_entry(metrics, field)
        if source.startswith("^"):
            value = entry[source[1:]]
        else:
            value = entry["cvssData"][source]
        if output == "cvss_base_score":
            value = parse_decimal(value)
        candidates.append(value)
    return F.coalesce(*candidates)


def cvss_version(metrics: Column) -> Column:
    """The newest version whose first entry has a base score that parses as a number."""
    expr = None
    for version, field in reversed(CVSS_VERSIONS):
        score = parse_decimal(_version_entry(metrics, field)["cvssData"]["baseScore"])
        expr = F.when(score.isNotNull(), F.lit(version)) if expr is None else F.when(
            score.isNotNull(), F.lit(version)
        ).otherwise(expr)
    return expr


def cvss_attributes(metrics: Column) -> list[Column]:
    """All ten attributes, each aliased with its output name, in table order."""
    return [cvss_attribute(metrics, name).alias(name) for name in CVSS_FIELD_MAP]
