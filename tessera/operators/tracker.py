"""The QC history tracker: typed reading, fill-only merging, corrections and audits.

The tracker is one line per experiment run, keyed by barcode. Merges never
overwrite a stored value: a known barcode's first line only gets its empty cells
filled, and unknown barcodes are appended. Every operation is set-based, so a
whole batch of records merges in one job, and the merged tracker is always
written to a new location; the tracker being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordered import row_positions
from ..functions.text import with_shortest_text
from ..session import checkpointed, path_exists
from ..sources.tables import TRACKER_COLUMNS

LONG_COLUMNS = ("n_genes", "filtered_transcript_count", "on_tissue_transcript_count")
DATE_COLUMNS = ("imaging_date",)
DOUBLE_COLUMNS = (
    "transcript_density_um2", "transcript_density_um2_per_gene", "damage_area", "transcripts_area",
    "detachment_area", "ventricle_area", "total_area", "damage_percent", "transcripts_percent",
    "detachment_percent", "ventricle_percent",
)
TYPES = {c: ("long" if c in LONG_COLUMNS else "date" if c in DATE_COLUMNS
             else "double" if c in DOUBLE_COLUMNS else "string") for c in TRACKER_COLUMNS}
SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(), "double": T.DoubleType(), "date": T.DateType()}

# Columns a QC run produces; the tracker adds ``project``.
RECORD_COLUMNS = [c for c in TRACKER_COLUMNS if c != "project"]
# Metric columns that a later run could fill.
GAP_COLUMNS = [c for c in TRACKER_COLUMNS[TRACKER_COLUMNS.index("n_genes"):TRACKER_COLUMNS.index("ventricle_percent") + 1]
               if c != "imaging_date"]

TRACKER_SCHEMA = T.StructType([T.StructField(c, SPARK_TYPES[TYPES[c]]) for c in TRACKER_COLUMNS])


def _blank(cell: Column) -> Column:
    return cell.isNull() | cell.rlike(r"^\s*$") | (F.lower(F.trim(cell)) == "nan")


_NUMBER = r"(?i)^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)$"


def parse_cell(cell: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, invalid flag) of one text cell of the tracker."""
    blank = _blank(cell)
    if kind == "string":
        return F.when(~blank, cell), F.lit(False)
    if kind == "long":
        digits = F.regexp_extract(cell, r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$", 1)
        value = F.when(~blank & (digits != ""), digits.try_cast("long"))
    elif kind == "double":
        text = F.trim(cell)
        # A cast alone also takes Java's suffixed literals, such as 12d.
        value = F.when(~blank & text.rlike(_NUMBER), text.try_cast("double"))
    else:
        text = F.trim(cell)
        value = F.when(~blank & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return value, ~blank & value.isNull()


def _fail_on_invalid(df: DataFrame, columns: list[str]) -> DataFrame:
    flags = [F.when(F.col(f"__bad_{c}"), F.lit(c)) for c in columns]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    message = F.concat(F.lit("invalid tracker cell(s) in line "), F.col("line_no").cast("string"),
                       F.lit(": "), F.array_join(bad, ", "))
    checked = df.where(F.when(F.size(bad) > 0, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.drop(*[f"__bad_{c}" for c in columns])


def tracker_read(raw: DataFrame, materialize: bool = True) -> DataFrame:
    """Typed tracker lines; any malformed numeric or date cell fails the job.

    Blank, white-space-only and 'nan' cells are null; whole-number columns accept
    a zero fraction ('1234.0'); text, barcodes included, is kept exactly. The
    result is checkpointed so that every cell of every line is validated, even
    when a later step reads only a few columns.
    """
    cols = {}
    for c in TRACKER_COLUMNS:
        value, invalid = parse_cell(F.col(c), TYPES[c])
        cols[c] = value
        cols[f"__bad_{c}"] = invalid
    typed = raw.select("line_no", *[cols[k].alias(k) for k in cols])
    typed = _fail_on_invalid(typed, TRACKER_COLUMNS)
    return checkpointed(typed) if materialize else typed


def read_tracker_table(spark, path: str) -> DataFrame:
    """Read a tracker stored as Parquet text lines (line_no plus text columns); fails when missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"tracker not found: {path}")
    from ..sources.tables import QC_TRACKER
    return spark.read.schema(QC_TRACKER).parquet(path)


def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in DOUBLE_COLUMNS
                           if c in df.columns})


def first_lines(tracker: DataFrame) -> DataFrame:
    """The first (smallest line_no) line of each barcode."""
    firsts = tracker.groupBy("barcode").agg(F.min("line_no").alias("line_no"))
    return tracker.join(firsts, ["barcode", "line_no"], "left_semi")


def merged_records(records: DataFrame) -> DataFrame:
    """Per barcode: the first non-null value of each column in request order, and its request."""
    records = _nan_to_null(records)
    rid = F.col("request_id")
    data = [c for c in RECORD_COLUMNS if c != "barcode"]
    aggs = []
    for c in data:
        order = F.when(F.col(c).isNotNull(), rid)
        aggs.append(F.min_by(F.col(c), order).alias(c))
        aggs.append(F.min(order).alias(f"__src_{c}"))
    aggs.append(F.min(rid).alias("__first_request"))
    return records.groupBy("barcode").agg(*aggs)


def tracker_upsert(tracker: DataFrame, records: DataFrame) -> DataFrame:
    """Fill-only merge of records into a typed tracker; returns the full tracker with ``position``.

    Known barcodes: only the first line changes, and only its empty cells.
    Unknown barcodes: one appended line each. Lines equal in every column are
    then dropped, keeping the first; positions run over existing lines by
    line_no, then appended barcodes by first request.
    """
    tracker = _nan_to_null(tracker)
    data = [c for c in RECORD_COLUMNS if c != "barcode"]
    merged = merged_records(records)
    new = merged.select("barcode", *[F.col(c).alias(f"__new_{c}") for c in data])
    firsts = tracker.groupBy("barcode").agg(F.min("line_no").alias("__first_line"))
    # Lines without a barcode stay as they are.
    existing = (tracker.join(firsts, "barcode", "left").join(new, "barcode", "left")
                .withColumn("__is_first", F.col("line_no") == F.col("__first_line")))
    existing = existing.select(
        "barcode",
        *[F.when(F.col("__is_first"), F.coalesce(F.col(c), F.col(f"__new_{c}"))).otherwise(F.col(c)).alias(c)
          for c in data],
        "project",
        F.lit(0).alias("__source"), F.col("line_no").alias("__order"),
    )
    appended = merged.join(firsts, "barcode", "left_anti").select(
        "barcode", *data, F.lit(None).cast("string").alias("project"),
        F.lit(1).alias("__source"), F.col("__first_request").alias("__order"))
    union = existing.unionByName(appended)
    kept = union.groupBy(*TRACKER_COLUMNS).agg(F.min(F.struct("__source", "__order")).alias("__key"))
    positioned = row_positions(kept, [F.col("__key.__source"), F.col("__key.__order")])
    return positioned.select("position", *TRACKER_COLUMNS)


def merge_changes(tracker: DataFrame, records: DataFrame) -> tuple[int, int]:
    """How many lines merging ``records`` appends, and how many empty cells of present lines it fills."""
    data = [c for c in RECORD_COLUMNS if c != "barcode"]
    present = first_lines(tracker).select("barcode", "line_no", F.struct(*data).alias("old"))
    cells = [(F.col("old")[c].isNull() & F.col(c).isNotNull()).cast("long") for c in data]
    counted = merged_records(records).join(present, "barcode", "left").agg(
        F.count_if(F.col("line_no").isNull()), F.sum(F.when(F.col("line_no").isNotNull(), sum(cells))))
    appended, filled = counted.first()
    return appended, filled or 0


def write_tracker(tracker: DataFrame, location: str) -> DataFrame:
    """Write a full tracker (position plus all columns) as Parquet and read it back."""
    tracker.write.mode("errorifexists").parquet(location)
    return tracker.sparkSession.read.parquet(location)


def _as_text(column: str) -> Column:
    kind = TYPES.get(column, "string")
    c = F.col(column)
    if kind == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if kind == "double":
        return F.lit(None).cast("string")
    return c.cast("string")


def _long_cells(df: DataFrame, columns: list[str], keys: list[str], extra: dict[str, dict[str, Column]]) -> DataFrame:
    """Unpivot ``columns`` into (column_name, text, number) rows, plus per-column extras."""
    entries = []
    for c in columns:
        fields = [F.lit(c).alias("column_name")]
        for name, per_col in extra.items():
            fields.append(per_col[c].alias(name))
        entries.append(F.struct(*fields))
    return df.select(*keys, F.explode(F.array(*entries)).alias("__cell")).select(*keys, "__cell.*")


def tracker_fill_log(tracker: DataFrame, records: DataFrame) -> DataFrame:
    """Every first-line cell of a known barcode that the merge filled, with its source request."""
    data = [c for c in RECORD_COLUMNS if c != "barcode"]
    merged = merged_records(records)
    firsts = first_lines(_nan_to_null(tracker))
    joined = firsts.select("barcode", *[F.col(c).alias(f"__old_{c}") for c in data]).join(merged, "barcode")
    cells = _long_cells(joined, data, ["barcode"], {
        "was_null": {c: F.col(f"__old_{c}").isNull() for c in data},
        "request_id": {c: F.col(f"__src_{c}") for c in data},
        "text": {c: _as_text(c) for c in data},
        "number": {c: (F.col(c).cast("double") if TYPES[c] == "double" else F.lit(None).cast("double"))
                   for c in data},
    })
    filled = cells.where(F.col("was_null") & F.col("request_id").isNotNull())
    filled = with_shortest_text(filled, "number", "number_text")
    return filled.select("barcode", "column_name", "request_id",
                         F.coalesce(F.col("text"), F.col("number_text")).alias("new_value"))


def tracker_conflicts(tracker: DataFrame, records: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Fresh values that differ from the stored first line and so were not written."""
    data = [c for c in RECORD_COLUMNS if c != "barcode"]
    firsts = first_lines(_nan_to_null(tracker)).select("barcode", *[F.col(c).alias(f"__old_{c}") for c in data])
    joined = _nan_to_null(records).join(firsts, "barcode")

    def differs(c: str) -> Column:
        old, new = F.col(f"__old_{c}"), F.col(c)
        if TYPES[c] in ("long", "double"):
            a, b = old.cast("double"), new.cast("double")
            scale = F.greatest(F.abs(a), F.abs(b))
            return F.abs(a - b) > F.lit(tolerance) * scale
        return old != new

    def text_of(column: Column, c: str) -> Column:
        if TYPES[c] == "date":
            return F.date_format(column, "yyyy-MM-dd")
        if TYPES[c] == "double":
            return F.lit(None).cast("string")
        return column.cast("string")

    cells = _long_cells(joined, data, ["request_id", "barcode"], {
        "conflict": {c: F.col(f"__old_{c}").isNotNull() & F.col(c).isNotNull() & differs(c) for c in data},
        "stored_text": {c: text_of(F.col(f"__old_{c}"), c) for c in data},
        "fresh_text": {c: text_of(F.col(c), c) for c in data},
        "stored_number": {c: (F.col(f"__old_{c}") if TYPES[c] == "double" else F.lit(None).cast("double"))
                          for c in data},
        "fresh_number": {c: (F.col(c) if TYPES[c] == "double" else F.lit(None).cast("double")) for c in data},
    }).where(F.col("conflict"))
    cells = with_shortest_text(with_shortest_text(cells, "stored_number", "__sn"), "fresh_number", "__fn")
    return cells.select("request_id", "column_name", "barcode",
                        F.coalesce(F.col("stored_text"), F.col("__sn")).alias("stored_value"),
                        F.coalesce(F.col("fresh_text"), F.col("__fn")).alias("fresh_value"))


def tracker_gaps(tracker: DataFrame) -> DataFrame:
    """First lines with empty metric cells, listing the empty columns in tracker order."""
    firsts = first_lines(_nan_to_null(tracker))
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in GAP_COLUMNS]), lambda x: x.isNotNull())
    return (firsts.select("barcode", "line_no", missing.alias("missing"))
            .where(F.size("missing") > 0)
            .select("barcode", "line_no", F.size("missing").cast("int").alias("n_missing"), "missing"))


def tracker_dedupe(raw: DataFrame) -> DataFrame:
    """Lines identical in every text column collapse to the first; null equals null."""
    return raw.groupBy(*TRACKER_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("n_copies")
    ).select("line_no", "barcode", "n_copies")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Raw lines after dropping exact repeats, keeping each one's first line_no."""
    return raw.groupBy(*TRACKER_COLUMNS).agg(F.min("line_no").alias("line_no"))


def tracker_duplicate_barcodes(raw: DataFrame) -> DataFrame:
    """Barcodes with several differing lines, and the columns in which they differ."""
    lines = distinct_lines(raw)
    checks = []
    for c in TRACKER_COLUMNS:
        col = F.col(c)
        varies = (F.min(col) < F.max(col)) | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1))))
        checks.append(varies.alias(f"__d_{c}"))
    grouped = lines.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list("line_no")).alias("line_nos"), *checks)
    differing = F.filter(F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in TRACKER_COLUMNS]),
                         lambda x: x.isNotNull())
    return grouped.where(F.col("n_lines") >= 2).select("barcode", "n_lines", "line_nos", differing.alias("differing"))


def tracker_filter(tracker: DataFrame, species: str = "", project: str = "") -> DataFrame:
    """Lines of one species (argument lower-cased), else of one project, else all."""
    if species:
        return tracker.where(F.col("species") == species.lower())
    if project:
        if "project" not in tracker.columns:
            raise ValueError("the tracker has no project column")
        return tracker.where(F.col("project") == project.lower())
    return tracker


def tracker_update_column(tracker: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply manual corrections: (outcome per correction, corrected tracker).

    The largest correction_id wins per (barcode, column); it overwrites the
    first line of the barcode unconditionally, null included. Unknown barcodes
    change nothing; an unknown column is created as text. One whose name differs
    from another column's only in case is stored with a number after it, since a
    stored table cannot hold both names.

    A value that is no number or date, though its column holds such, empties the
    cell, which the next merge may fill; its text is kept in a column named after
    that one with ``_entered``.
    """
    firsts = tracker.groupBy("barcode").agg(F.min("line_no").alias("target_line_no"))
    winners = corrections.groupBy("barcode", "column_name").agg(F.max("correction_id").alias("__winner"))
    outcome = (corrections.join(firsts, "barcode", "left").join(winners, ["barcode", "column_name"])
               .select("correction_id", "barcode", "column_name", "target_line_no",
                       F.col("target_line_no").isNull().alias("unknown_barcode"),
                       ((F.col("correction_id") == F.col("__winner")) & F.col("target_line_no").isNotNull())
                       .alias("applied"), "value"))
    applied = outcome.where("applied")
    # A correction that was delivered more than once changes its cell once.
    per_cell = applied.groupBy(F.col("target_line_no").alias("line_no"), "column_name").agg(F.max("value").alias("value"))
    per_line = per_cell.groupBy("line_no").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("__fix"))
    unreadable = F.lit(False)
    for c in [x for x in tracker.columns if TYPES.get(x, "string") != "string"]:
        unreadable = unreadable | ((F.col("column_name") == c) & parse_cell(F.col("value"), TYPES[c])[1])
    # Column names are schema, not data: a short list of distinct names.
    named = applied.select("column_name", F.coalesce(unreadable, F.lit(False)).alias("unreadable")).distinct().collect()
    new_columns = sorted({r.column_name for r in named} - set(tracker.columns))
    fixed = tracker.join(per_line, "line_no", "left")
    cols, entered = {}, {}
    for c in [x for x in tracker.columns if x != "line_no"]:
        fix = F.col("__fix")[c]
        has = F.coalesce(F.array_contains(F.map_keys(F.col("__fix")), F.lit(c)), F.lit(False))
        value, invalid = parse_cell(fix, TYPES.get(c, "string"))
        cols[c] = F.when(has, value).otherwise(F.col(c))
        entered[c] = F.when(invalid, fix)
    added = [(c, F.col("__fix")[c]) for c in new_columns]
    added += [(f"{r.column_name}_entered", entered[r.column_name]) for r in sorted(named) if r.unreadable]
    taken = {c.lower() for c in tracker.columns}
    for c, text in added:
        stored = next(n for n in [c, *(f"{c}_{i}" for i in range(2, len(added) + 3))] if n.lower() not in taken)
        taken.add(stored.lower())
        cols[stored] = text
    corrected = fixed.select("line_no", *[v.alias(k) for k, v in cols.items()])
    return outcome.drop("value"), corrected


def export_csv(tracker: DataFrame, location: str, parts: int = 1) -> None:
    """Write a typed tracker as CSV with a header, in line order.

    One file by default; more ``parts`` are written side by side, in the order of their names. Blank
    cells are written empty and dates as yyyy-MM-dd.
    """
    ordered = tracker.repartition(1) if parts == 1 else tracker.repartitionByRange(parts, "line_no")
    (ordered.sortWithinPartitions("line_no").select(*TRACKER_COLUMNS)
     .write.mode("errorifexists")
     .option("header", True).option("nullValue", "").option("dateFormat", "yyyy-MM-dd").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(location))


def import_csv(spark, location: str) -> DataFrame:
    """Read a tracker CSV back as typed lines numbered 1..n in file order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in TRACKER_COLUMNS])
    text = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("multiLine", True)
            .option("nullValue", "").option("escape", '"').csv(location)
            .withColumn("__file_order", F.struct(F.input_file_name(), F.monotonically_increasing_id())))
    numbered = row_positions(text, [F.col("__file_order")], out="line_no").drop("__file_order")
    return tracker_read(numbered)


def open_tracker(spark, path: str) -> DataFrame:
    """The typed tracker at ``path``, in any of the forms in which trackers are stored.

    Text lines (``line_no`` plus text columns) and CSV files (``.csv``) are parsed and validated. A
    merged tracker is typed already: its positions become the line numbers, so the next run can
    continue from it. A missing tracker is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"tracker not found: {path}")
    if path.rstrip("/").endswith(".csv"):
        return import_csv(spark, path)
    stored = spark.read.parquet(path)
    if "position" in stored.columns:
        return stored.select(F.col("position").cast("long").alias("line_no"), *TRACKER_COLUMNS)
    return tracker_read(read_tracker_table(spark, path))


def tracker_layout(tracker_columns: list[str]) -> list[tuple[int, str]]:
    return [(i + 1, c) for i, c in enumerate(tracker_columns)]


def tracker_init(spark, tracker_columns: list[str], location: str, file_format: str = "parquet") -> DataFrame:
    """Seed an empty tracker at ``location`` unless a tracker already exists there.

    ``parquet`` seeds the stored form the batch jobs read (``line_no`` plus the
    configured columns as text); ``csv`` seeds a header-only CSV file. An
    existing tracker is never touched. Returns the seeded layout: one row per
    configured column with its 1-based position.
    """
    if not path_exists(spark, location):
        text = [T.StructField(c, T.StringType()) for c in tracker_columns]
        if file_format == "parquet":
            schema = T.StructType([T.StructField("line_no", T.LongType())] + text)
            spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(location)
        elif file_format == "csv":
            (spark.createDataFrame([], T.StructType(text)).coalesce(1).write.mode("ignore")
             .option("header", True).csv(location))
        else:
            raise ValueError(f"unknown tracker format: {file_format}")
    layout = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType())])
    return spark.createDataFrame(tracker_layout(tracker_columns), layout)


TRACKER_DEDUPE_SQL = f"""
SELECT min(line_no) AS line_no, barcode, count(*)::BIGINT AS n_copies
FROM qc_tracker GROUP BY {", ".join(TRACKER_COLUMNS)}
"""


def _sql_blank(column: str) -> str:
    return f"({column} IS NULL OR regexp_full_match({column}, '\\s*') OR lower(trim({column})) = 'nan')"


def sql_typed_cell(column: str) -> str:
    """DuckDB expression of one tracker cell typed as tracker_read types it."""
    kind = TYPES.get(column, "string")
    if kind == "string":
        value = column
    elif kind == "long":
        value = f"TRY_CAST(regexp_extract({column}, '^\\s*([+-]?[0-9]+)(?:\\.0*)?\\s*$', 1) AS BIGINT)"
    elif kind == "double":
        value = f"TRY_CAST(trim({column}) AS DOUBLE)"
    else:
        value = f"TRY_CAST(try_strptime(trim({column}), '%Y-%m-%d') AS DATE)"
    return f"CASE WHEN {_sql_blank(column)} THEN NULL ELSE {value} END"


# First text line of every barcode, as stored.
_FIRST_LINES = """first_lines AS (SELECT * FROM qc_tracker q
    WHERE line_no = (SELECT min(line_no) FROM qc_tracker r WHERE r.barcode = q.barcode))"""

TRACKER_GAPS_SQL = f"""
WITH {_FIRST_LINES},
m AS (SELECT barcode, line_no,
             list_filter([{", ".join(f"CASE WHEN {_sql_blank(c)} THEN '{c}' END" for c in GAP_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS missing
      FROM first_lines)
SELECT barcode, line_no, len(missing)::INT AS n_missing, missing FROM m WHERE len(missing) > 0
"""

TRACKER_FILTER_MOUSE_SQL = f"""
SELECT line_no, barcode, {sql_typed_cell("species")} AS species FROM qc_tracker
WHERE {sql_typed_cell("species")} = 'mouse'
"""

TRACKER_DUPLICATE_BARCODES_SQL = f"""
WITH d AS (SELECT min(line_no) AS line_no, {", ".join(TRACKER_COLUMNS)} FROM qc_tracker GROUP BY ALL),
g AS (SELECT barcode, count(*)::BIGINT AS n_lines, list_sort(list(line_no)) AS line_nos,
             list_filter([{", ".join(
                 f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
                 for c in TRACKER_COLUMNS)}], lambda x: x IS NOT NULL) AS differing
      FROM d GROUP BY barcode)
SELECT * FROM g WHERE n_lines >= 2
"""
