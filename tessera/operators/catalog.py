"""Catalog: identity, paths and metadata of every requested experiment.

All lookups are exact projections against the settings documents (a map or an
ordered array literal), so no join is needed for them; detected panels come
from the run summaries through an equi-join on ``experiment_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import barcode_from_id, experiment_path, imaging_date_from_id, non_empty
from ..functions.ordered import prefix_aggregate
from ..sources.run_summaries import detect_panel, parse_run_summaries
from ..sources.settings import Settings
from .reference_common import BARCODE, CONFIG_CTE

BUNDLE_FILES = ("transcripts.parquet", "morphology.ome.tif", "metrics_summary.csv")


def extract_barcode(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "experiment_id", barcode_from_id(F.col("experiment_id")).alias("barcode"))


def extract_imaging_date(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "experiment_id", imaging_date_from_id(F.col("experiment_id")).alias("imaging_date"))


def resolved_barcode(requests: DataFrame):
    """The request's barcode override when not null, else the folder-name barcode."""
    return F.coalesce(requests["barcode"], barcode_from_id(requests["experiment_id"]))


def resolve_paths(requests: DataFrame, settings: Settings) -> DataFrame:
    path = experiment_path(F.col("experiment_id"), settings.input_root)
    barcode = F.coalesce(F.col("barcode"), barcode_from_id(F.col("experiment_id")))
    return (
        requests.select("request_id", "experiment_id", barcode.alias("barcode"), path.alias("experiment_path"))
        .withColumns({
            "transcripts_path": F.concat(F.col("experiment_path"), F.lit("/transcripts.parquet")),
            "image_path": F.concat(F.col("experiment_path"), F.lit("/morphology.ome.tif")),
            "summary_path": F.concat(F.col("experiment_path"), F.lit("/metrics_summary.csv")),
            "tracker_path": F.lit(settings.tracker_path),
            "output_path": F.concat(F.lit(settings.qc_root + "/qc_data/"), F.col("barcode")),
        })
    )


def instrument_for_path(path, settings: Settings):
    """Nickname of the earliest lookup entry whose serial occurs in ``path``."""
    hits = F.filter(settings.instrument_entries(), lambda e: F.instr(path, e["serial"]) > 0)
    return F.get(hits, 0)["nickname"]


def detected_panels(run_summaries: DataFrame) -> DataFrame:
    return detect_panel(parse_run_summaries(run_summaries)).withColumnRenamed("gene_panel", "detected_panel")


def _with_panel(requests: DataFrame, run_summaries: DataFrame) -> DataFrame:
    detected = detected_panels(run_summaries)
    return requests.join(detected, "experiment_id", "left").withColumn(
        "final_panel", F.coalesce(non_empty(F.col("gene_panel")), F.col("detected_panel")))


def lookup_species(requests: DataFrame, run_summaries: DataFrame, settings: Settings) -> DataFrame:
    joined = _with_panel(requests, run_summaries)
    return joined.select(
        "request_id",
        F.col("final_panel").alias("gene_panel"),
        F.try_element_at(settings.panel_species(), F.col("final_panel")).alias("species"),
    )


def lookup_instrument(requests: DataFrame, settings: Settings) -> DataFrame:
    path = experiment_path(F.col("experiment_id"), settings.input_root)
    return requests.select("request_id", instrument_for_path(path, settings).alias("instrument"))


def build_catalog(requests: DataFrame, run_summaries: DataFrame, settings: Settings,
                  keep_detected: bool = False) -> DataFrame:
    """One row per request: overrides win over detected identity and metadata."""
    joined = _with_panel(requests, run_summaries)
    path = experiment_path(F.col("experiment_id"), settings.input_root)
    looked_up_species = F.try_element_at(settings.panel_species(), F.col("final_panel"))
    detected_instrument = instrument_for_path(F.col("experiment_path"), settings)
    barcode = F.coalesce(F.col("barcode"), barcode_from_id(F.col("experiment_id")))
    catalog = joined.select(
        "request_id", "experiment_id",
        barcode.alias("barcode"),
        F.col("final_panel").alias("gene_panel"),
        F.col("species").alias("species_override"),
        F.col("instrument").alias("instrument_override"),
        F.coalesce(F.col("imaging_date"), imaging_date_from_id(F.col("experiment_id"))).alias("imaging_date"),
        path.alias("experiment_path"),
        "pixel_classification", "make_figures", "force_mask",
        looked_up_species.alias("detected_species"),
    ).withColumn("detected_instrument", detected_instrument)
    catalog = catalog.withColumns({
        "species": F.coalesce(non_empty(F.col("species_override")), F.col("detected_species")),
        "instrument": F.coalesce(F.col("instrument_override"), F.col("detected_instrument")),
        "output_path": F.concat(F.lit(settings.qc_root + "/qc_data/"), F.col("barcode")),
    })
    columns = ["request_id", "experiment_id", "barcode", "gene_panel", "species", "instrument",
               "imaging_date", "experiment_path", "output_path", "pixel_classification",
               "make_figures", "force_mask"]
    if keep_detected:
        columns += ["detected_species", "detected_instrument"]
    return catalog.select(*columns)


def expected_files(requests: DataFrame, settings: Settings) -> DataFrame:
    """(request, file, path) for the three files every bundle should hold."""
    path = experiment_path(F.col("experiment_id"), settings.input_root)
    files = F.array(*[F.lit(f) for f in BUNDLE_FILES])
    return requests.select("request_id", "experiment_id", path.alias("experiment_path"),
                           F.explode(files).alias("file")).withColumn(
        "path", F.concat_ws("/", F.col("experiment_path"), F.col("file")))


def audit_inputs(requests: DataFrame, bundle_files: DataFrame, settings: Settings) -> DataFrame:
    """'OK' or 'MISSING' for each expected bundle file; reads the listing only."""
    listing = bundle_files.select("path", "size_bytes")
    return (
        expected_files(requests, settings)
        .join(listing, "path", "left")
        .select("request_id", "experiment_id", "file", "path",
                F.when(F.col("size_bytes").isNotNull(), F.lit("OK")).otherwise(F.lit("MISSING")).alias("status"),
                "size_bytes")
    )


def listed_folders(bundle_files: DataFrame) -> DataFrame:
    """Every folder that has at least one listed file somewhere below it."""
    parts = F.split(F.col("path"), "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                            lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return (bundle_files.where(F.size(F.split(F.col("path"), "/")) > 1)
            .select(F.explode(ancestors).alias("folder")).where(F.col("folder") != "").distinct())


def barcode_collisions(catalog: DataFrame) -> DataFrame:
    """Barcodes carried by two or more distinct experiments."""
    return (
        catalog.select("barcode", "experiment_id").distinct()
        .groupBy("barcode")
        .agg(F.count(F.lit(1)).alias("n_experiments"), F.sort_array(F.collect_list("experiment_id")).alias("experiment_ids"))
        .where(F.col("n_experiments") >= 2)
    )


def unmatched_lookups(requests: DataFrame, run_summaries: DataFrame, settings: Settings) -> DataFrame:
    """Panels without an exact lookup key and paths without a known serial, with near misses."""
    catalog = build_catalog(requests, run_summaries, settings, keep_detected=True)
    keys = [k for k, _ in settings.panels]
    near = {}
    for k in keys:
        near.setdefault(k.strip().lower(), k)
    known = F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")
    normal = (F.create_map(*[F.lit(x) for kv in near.items() for x in kv]) if near
              else F.create_map().cast("map<string,string>"))
    panel_known = F.array_contains(known, F.col("gene_panel"))
    trimmed = F.lower(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""))
    panels = (
        catalog.where(F.col("gene_panel").isNotNull() & ~panel_known)
        .groupBy(F.col("gene_panel").alias("value")).agg(F.count(F.lit(1)).alias("n_requests"))
        .select(F.lit("panel").alias("kind"), "value", "n_requests",
                F.try_element_at(normal, trimmed).alias("near_match"))
    )
    paths = (
        catalog.where(F.col("detected_instrument").isNull())
        .groupBy(F.col("experiment_path").alias("value")).agg(F.count(F.lit(1)).alias("n_requests"))
        .select(F.lit("path").alias("kind"), "value", "n_requests", F.lit(None).cast("string").alias("near_match"))
    )
    return panels.unionByName(paths)


def request_resubmissions(requests: DataFrame) -> DataFrame:
    """Experiments requested more than once and whether the repeats disagree."""
    compared = ["barcode", "species", "gene_panel", "instrument", "imaging_date",
                "pixel_classification", "make_figures", "force_mask"]
    signature = F.struct(*[F.col(c) for c in compared])
    return (
        requests.groupBy("experiment_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sort_array(F.collect_list("request_id")).alias("request_ids"),
            F.min("request_id").alias("first_request_id"),
            F.count_distinct(F.to_json(signature, {"ignoreNullFields": "false"})).alias("n_variants"),
        )
        .where(F.col("n_requests") >= 2)
        .select("experiment_id", "n_requests", "request_ids", "first_request_id",
                (F.col("n_variants") > 1).alias("differs"))
    )


def late_requests(requests: DataFrame) -> DataFrame:
    """Requests submitted earlier than some request listed before them."""
    scanned = prefix_aggregate(
        requests.select("request_id", "submitted_at"),
        [F.col("request_id")], F.col("submitted_at"), "latest_before", how="max")
    return (
        scanned.where(F.col("submitted_at") < F.col("latest_before"))
        .select("request_id", "submitted_at",
                F.floor((F.unix_micros(F.col("latest_before")) - F.unix_micros(F.col("submitted_at"))) / 1_000_000)
                .cast("long").alias("lag_seconds"))
    )


def refresh_masks(requests: DataFrame, bundle_files: DataFrame, settings: Settings) -> DataFrame:
    """Per request: compute region masks anew, reuse stored ones, or skip."""
    barcode = F.coalesce(F.col("barcode"), barcode_from_id(F.col("experiment_id")))
    wanted = requests.select(
        "request_id", barcode.alias("barcode"), "pixel_classification", "force_mask"
    ).withColumn("mask_path", F.concat(F.lit(settings.qc_root + "/qc_data/"), F.col("barcode"), F.lit("/tissue_mask.tif")))
    stored = bundle_files.select(F.col("path").alias("mask_path"), F.lit(True).alias("mask_stored"))
    joined = wanted.join(stored, "mask_path", "left").withColumn(
        "mask_stored", F.coalesce(F.col("mask_stored"), F.lit(False)))
    action = (F.when(~F.col("pixel_classification"), F.lit("skip"))
              .when(F.col("force_mask") | ~F.col("mask_stored"), F.lit("compute"))
              .otherwise(F.lit("reuse")))
    return joined.select("request_id", "barcode", "mask_stored", action.alias("action"))


def unrequested_bundles(transcripts: DataFrame, requests: DataFrame, tracker: DataFrame) -> DataFrame:
    """Bundles with molecules that no request names, with their barcode and tracker presence."""
    # Counted before experiments are picked: picking first could leave a large one in one task.
    molecules = (transcripts.select("experiment_id", "transcript_id").distinct()
                 .groupBy("experiment_id").agg(F.count("transcript_id").alias("raw_count"))
                 .join(requests.select("experiment_id"), "experiment_id", "left_anti"))
    known = tracker.select("barcode").distinct().select("barcode", F.lit(True).alias("in_tracker"))
    return (molecules.withColumn("barcode", barcode_from_id(F.col("experiment_id")))
            .join(known, "barcode", "left")
            .select("experiment_id", "raw_count", "barcode",
                    F.coalesce(F.col("in_tracker"), F.lit(False)).alias("in_tracker")))


EXTRACT_BARCODE_SQL = f"""
SELECT request_id, experiment_id, {BARCODE} AS barcode FROM qc_requests
"""

_VALID_DATE = """CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') AND try_strptime({0}, '%Y%m%d') >= TIMESTAMP '0001-01-01'
                 THEN try_strptime({0}, '%Y%m%d')::DATE END"""

EXTRACT_IMAGING_DATE_SQL = f"""
WITH d AS (SELECT request_id, experiment_id,
                  regexp_extract(experiment_id, '__([0-9]{{8}})__[0-9]{{6}}(?:$|__)', 1) AS stamp,
                  string_split(experiment_id, '__') AS tokens
           FROM qc_requests)
SELECT request_id, experiment_id,
       coalesce({_VALID_DATE.format('stamp')},
                list_filter(list_transform(tokens, lambda tok: {_VALID_DATE.format('tok')}),
                            lambda x: x IS NOT NULL)[1]) AS imaging_date
FROM d
"""

_EXPERIMENT_PATH = """regexp_replace(CASE WHEN starts_with(experiment_id, '/') THEN experiment_id
                           ELSE cfg.input_root || '/' || experiment_id END, '/+$', '')"""

RESOLVE_PATHS_SQL = f"""
WITH {CONFIG_CTE},
r AS (SELECT request_id, experiment_id, coalesce(barcode, {BARCODE}) AS barcode, {_EXPERIMENT_PATH} AS experiment_path,
             cfg.qc_root AS qc_root,
             json_extract_string((SELECT content FROM settings_files WHERE file_name = 'qc_config.json'),
                                 '$.tracker_file') AS tracker_file
      FROM qc_requests, cfg)
SELECT request_id, experiment_id, barcode, experiment_path,
       experiment_path || '/transcripts.parquet' AS transcripts_path,
       experiment_path || '/morphology.ome.tif' AS image_path,
       experiment_path || '/metrics_summary.csv' AS summary_path,
       qc_root || '/qc_metadata_trackers/' || tracker_file AS tracker_path,
       qc_root || '/qc_data/' || barcode AS output_path
FROM r
"""

AUDIT_INPUTS_SQL = f"""
WITH {CONFIG_CTE},
r AS (SELECT request_id, experiment_id, {_EXPERIMENT_PATH} AS experiment_path FROM qc_requests, cfg),
f AS (SELECT * FROM (VALUES ('transcripts.parquet'), ('morphology.ome.tif'), ('metrics_summary.csv')) v(file))
SELECT r.request_id, r.experiment_id, f.file, r.experiment_path || '/' || f.file AS path,
       CASE WHEN b.path IS NULL THEN 'MISSING' ELSE 'OK' END AS status, b.size_bytes
FROM r CROSS JOIN f LEFT JOIN bundle_files b ON b.path = r.experiment_path || '/' || f.file
"""

LATE_REQUESTS_SQL = """
WITH w AS (SELECT request_id, submitted_at,
                  max(submitted_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      AS latest
           FROM qc_requests)
SELECT request_id, submitted_at, ((epoch_us(latest) - epoch_us(submitted_at)) // 1000000)::BIGINT AS lag_seconds
FROM w WHERE submitted_at < latest
"""

REQUEST_RESUBMISSIONS_SQL = """
SELECT experiment_id, count(*)::BIGINT AS n_requests, list_sort(list(request_id)) AS request_ids,
       min(request_id) AS first_request_id,
       count(DISTINCT to_json(struct_pack(b := barcode, s := species, g := gene_panel, i := instrument,
                                          d := imaging_date, p := pixel_classification, m := make_figures,
                                          f := force_mask))) > 1 AS differs
FROM qc_requests GROUP BY experiment_id HAVING count(*) >= 2
"""

BARCODE_COLLISIONS_SQL = f"""
WITH c AS (SELECT DISTINCT coalesce(barcode, {BARCODE}) AS barcode, experiment_id FROM qc_requests)
SELECT barcode, count(*)::BIGINT AS n_experiments, list_sort(list(experiment_id)) AS experiment_ids
FROM c GROUP BY barcode HAVING count(*) >= 2
"""

UNREQUESTED_BUNDLES_SQL = f"""
WITH m AS (SELECT experiment_id, count(DISTINCT transcript_id)::BIGINT AS raw_count FROM transcripts t
           WHERE NOT EXISTS (SELECT 1 FROM qc_requests q WHERE q.experiment_id = t.experiment_id)
           GROUP BY experiment_id),
b AS (SELECT experiment_id, raw_count, {BARCODE} AS barcode FROM m)
SELECT experiment_id, raw_count, barcode,
       EXISTS (SELECT 1 FROM qc_tracker k WHERE k.barcode = b.barcode) AS in_tracker
FROM b
"""

# Serials of the instrument document in document order, each with its nickname.
_INSTRUMENTS = """ins AS (SELECT unnest(json_keys(content)) AS serial, unnest(range(1, len(json_keys(content)) + 1)) AS pos,
                    content FROM settings_files WHERE file_name = 'instrument_mapping.json')"""

LOOKUP_INSTRUMENT_SQL = f"""
WITH {CONFIG_CTE}, {_INSTRUMENTS},
r AS (SELECT request_id, {_EXPERIMENT_PATH} AS experiment_path FROM qc_requests, cfg),
hit AS (SELECT r.request_id, arg_min(json_extract_string(ins.content, '$."' || ins.serial || '"'), ins.pos) AS instrument
        FROM r JOIN ins ON contains(r.experiment_path, ins.serial) GROUP BY r.request_id)
SELECT r.request_id, hit.instrument FROM r LEFT JOIN hit USING (request_id)
"""

SCAN_LOOKUPS_SQL = f"""
WITH {_INSTRUMENTS},
pan AS (SELECT unnest(json_keys(content)) AS k, unnest(range(1, len(json_keys(content)) + 1)) AS pos, content
        FROM settings_files WHERE file_name = 'panel_mapping.json')
SELECT 'panel' AS kind, k AS lookup_key, json_extract_string(content, '$."' || k || '".species') AS value,
       pos::INT AS position FROM pan
UNION ALL
SELECT 'instrument', serial, json_extract_string(content, '$."' || serial || '"'), pos::INT FROM ins
"""

REFRESH_MASKS_SQL = f"""
WITH {CONFIG_CTE},
r AS (SELECT request_id, coalesce(barcode, {BARCODE}) AS barcode, pixel_classification, force_mask, cfg.qc_root
      FROM qc_requests, cfg),
s AS (SELECT r.*, EXISTS (SELECT 1 FROM bundle_files b
                          WHERE b.path = r.qc_root || '/qc_data/' || r.barcode || '/tissue_mask.tif') AS mask_stored
      FROM r)
SELECT request_id, barcode, mask_stored,
       CASE WHEN NOT pixel_classification THEN 'skip'
            WHEN force_mask OR NOT mask_stored THEN 'compute' ELSE 'reuse' END AS action
FROM s
"""
