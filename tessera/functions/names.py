"""Column expressions that read identity and dates out of bundle folder names.

Folder names look like ``output-<serial>__<slide>__<barcode>__<yyyyMMdd>__<HHmmss>``,
optionally followed by ``__<suffix>``. All rules are plain Spark expressions, so
they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Barcode token: the run of single-underscore-joined words before the timestamp.
BARCODE_PATTERN = r"__([^_]+(?:_[^_]+)*)__[0-9]{8}__[0-9]{6}(?:$|__)"
# Date token directly followed by a time token.
TIMESTAMP_DATE_PATTERN = r"__([0-9]{8})__[0-9]{6}(?:$|__)"


def last_component(path: Column) -> Column:
    """The last path component after removing trailing '/'."""
    return F.regexp_extract(F.regexp_replace(path, "/+$", ""), r"([^/]*)$", 1)


def barcode_from_id(experiment_id: Column) -> Column:
    """Token before the timestamp in the folder name, else the whole id as given."""
    token = F.regexp_extract(last_component(experiment_id), BARCODE_PATTERN, 1)
    return F.coalesce(F.nullif(token, F.lit("")), experiment_id)


def calendar_date(token: Column) -> Column:
    """``yyyyMMdd`` as a date when it is a real calendar date with year at least 1."""
    d = F.try_to_date(token, "yyyyMMdd")
    return F.when(token.rlike("^[0-9]{8}$") & (F.year(d) >= 1), d)


def imaging_date_from_id(experiment_id: Column) -> Column:
    """Date of the timestamp in the folder name, else the leftmost valid 8-digit token."""
    stamped = calendar_date(F.regexp_extract(experiment_id, TIMESTAMP_DATE_PATTERN, 1))
    tokens = F.split(experiment_id, "__")
    valid = F.filter(tokens, lambda t: calendar_date(t).isNotNull())
    fallback = calendar_date(F.get(valid, 0))
    return F.coalesce(stamped, fallback)


def experiment_path(experiment_id: Column, input_root: str) -> Column:
    """Bundle folder: the id itself when absolute, else under the input root; no trailing '/'."""
    joined = F.when(experiment_id.startswith("/"), experiment_id).otherwise(
        F.concat(F.lit(input_root.rstrip("/") + "/"), experiment_id))
    return F.regexp_replace(joined, "/+$", "")


def non_empty(value: Column) -> Column:
    """Null for null or ''."""
    return F.when(value.isNotNull() & (value != ""), value)
