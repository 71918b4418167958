"""Columns that summarise found spans, an array of structs with kind, start and end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_summary(kinds: list[str]) -> list[Column]:
    """Count of each of ``kinds``, a digest of their spans, and the list of all spans."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return [*[count_of(spans, k).alias(f"n_{k}") for k in kinds],
            F.sha2(span_list(known), 256).alias("base_sha256"), span_list(spans).alias("spans")]
