"""Settings documents: the QC configuration and the two lookups.

The three documents are small and of fixed size, so the configuration is read
once on the driver to build plan constants (prefix tests, marker lists, metric
titles). The lookups are also exposed as tables through ``scan_lookups``, which
parses them with Spark so a malformed document fails the job.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONFIG_FILE = "qc_config.json"
PANEL_FILE = "panel_mapping.json"
INSTRUMENT_FILE = "instrument_mapping.json"

# The species cohorts that get a history curve, in report order.
COHORTS = ("mouse", "human", "macaque", "marmoset")


@dataclass(frozen=True)
class QCParams:
    """Thresholds of the molecule filter and the tile-based region rules."""

    min_quality: float = 20.0
    tile_um: float = 10.0
    min_tile_count: int = 2
    min_stain: float = 200.0
    min_marker_count: int = 4

    @property
    def tile_area(self) -> float:
        return self.tile_um * self.tile_um


@dataclass
class Settings:
    input_root: str
    qc_root: str
    tracker_file: str
    marker_genes: list
    control_prefixes: list
    metric_titles: dict
    tracker_columns: list
    engine_version: str
    panels: list = field(default_factory=list)        # [(panel, species)] in document order
    instruments: list = field(default_factory=list)   # [(serial, nickname)] in document order
    params: QCParams = field(default_factory=QCParams)

    @property
    def tracker_path(self) -> str:
        return f"{self.qc_root}/qc_metadata_trackers/{self.tracker_file}"

    def panel_species(self) -> Column:
        """Map literal from panel key to species, for an exact lookup."""
        if not self.panels:
            return F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
        return F.create_map(*[F.lit(x) for kv in self.panels for x in kv])

    def instrument_entries(self) -> Column:
        """Array literal of (position, serial, nickname) in document order."""
        if not self.instruments:
            return F.array().cast(T.ArrayType(T.StructType([
                T.StructField("position", T.IntegerType()),
                T.StructField("serial", T.StringType()),
                T.StructField("nickname", T.StringType())])))
        return F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("serial"), F.lit(n).alias("nickname"))
            for i, (s, n) in enumerate(self.instruments)
        ])


def _documents(settings_files: DataFrame) -> dict:
    # The settings table holds three short documents; bring them to the driver once.
    rows = settings_files.select("file_name", "content").collect()
    return {r["file_name"]: r["content"] for r in rows}


def load_settings(settings_files: DataFrame, params: QCParams | None = None) -> Settings:
    docs = _documents(settings_files)
    config = json.loads(docs[CONFIG_FILE])
    panels = json.loads(docs.get(PANEL_FILE, "{}"), object_pairs_hook=list)
    instruments = json.loads(docs.get(INSTRUMENT_FILE, "{}"), object_pairs_hook=list)
    return Settings(
        input_root=config["input_root"].rstrip("/"),
        qc_root=config["qc_root"].rstrip("/"),
        tracker_file=config["tracker_file"],
        marker_genes=list(config.get("marker_genes", [])),
        control_prefixes=list(config.get("control_prefixes", [])),
        metric_titles=dict(config.get("metric_titles", {})),
        tracker_columns=list(config.get("tracker_columns", [])),
        engine_version=config.get("engine_version"),
        panels=[(k, (v or {}).get("species")) for k, v in _object_entries(panels)],
        instruments=[(k, v) for k, v in _object_entries(instruments)],
        params=params or QCParams(),
    )


def _object_entries(pairs):
    """Entries of a JSON object in document order; a repeated key keeps its first place and last value."""
    merged = dict(pairs)
    for k, v in merged.items():
        yield k, dict(v) if isinstance(v, list) else v


_PANEL_DOC = T.MapType(T.StringType(), T.StructType([T.StructField("species", T.StringType())]))
_INSTRUMENT_DOC = T.MapType(T.StringType(), T.StringType())


def scan_lookups(settings_files: DataFrame) -> DataFrame:
    """Panel and instrument lookups as one table of (kind, lookup_key, value, position).

    Keys keep their case and spaces; position is the 1-based order of the entry in
    its document. A document that is not valid JSON fails the job.
    """
    strict = {"mode": "FAILFAST"}
    panels = (
        settings_files.where(F.col("file_name") == PANEL_FILE)
        .select(F.posexplode(F.from_json("content", _PANEL_DOC, strict)).alias("pos", "lookup_key", "entry"))
        .select(F.lit("panel").alias("kind"), "lookup_key", F.col("entry.species").alias("value"), "pos")
    )
    instruments = (
        settings_files.where(F.col("file_name") == INSTRUMENT_FILE)
        .select(F.posexplode(F.from_json("content", _INSTRUMENT_DOC, strict)).alias("pos", "lookup_key", "value"))
        .select(F.lit("instrument").alias("kind"), "lookup_key", "value", "pos")
    )
    return panels.unionByName(instruments).select(
        "kind", "lookup_key", "value", (F.col("pos") + 1).cast("int").alias("position"))
