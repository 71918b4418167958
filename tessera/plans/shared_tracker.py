"""A tracker that several QC runs merge into at the same time.

The tracker is a folder of versions. A merge starts from the newest one, writes the whole merged tracker
to a new folder and then tries to commit it as the next version. Only one writer can create a version's
commit file; the others merge again, into what that writer committed. So no line is lost, and a run that
stops part way leaves the last committed version as it was.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tracker as trk
from ..session import checkpointed, child_files, create_if_absent, read_text
from .batch import RECORD_OUTPUT, QCRun

#: Runs that compute at the same time.
WRITERS = 4


class SharedTracker:
    """The newest committed version of a tracker folder, and merges into it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def version(self) -> int | None:
        """The newest version, or None before the first."""
        return max((int(name) for name in child_files(self.spark, f"{self.folder}/versions") if name.isdigit()), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """The typed lines of a version (default: the newest)."""
        version = self.version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"tracker not found: {self.folder}")
        return trk.open_tracker(self.spark, read_text(self.spark, self._commit(version)))

    def _commit(self, version: int) -> str:
        return f"{self.folder}/versions/{version:020d}"

    def _write(self, version: int, tracker: DataFrame) -> bool:
        """Write a tracker (with ``position``) and commit it; False if another writer has this version."""
        data = f"{self.folder}/data/{uuid.uuid4().hex}"
        trk.write_tracker(tracker, data)
        return create_if_absent(self.spark, self._commit(version), data)

    def start(self, tracker: DataFrame) -> None:
        """Make ``tracker`` version 0, unless there is one."""
        if self.version() is None:
            self._write(0, tracker.withColumnRenamed("line_no", "position"))

    def merge(self, records: DataFrame) -> int:
        """Merge ``records`` (see ``tracker_upsert``) into the newest version; returns the version made."""
        while True:
            version = self.version()
            merged = trk.tracker_upsert(self.read(version), records)
            if self._write(version + 1, merged):
                return version + 1


def parallel_runs(run: QCRun, folder: str) -> DataFrame:
    """QC of each instrument's requests as a run of its own, all merging into one tracker in ``folder``.

    Returns a row per run, numbered in the order in which the runs merged, with what its merge changed.
    """
    run.require_tracker()
    shared = SharedTracker(run.spark, folder)
    shared.start(run.tracker())
    first = shared.version()
    catalog = checkpointed(run.catalog().select("request_id", "experiment_id", "instrument"))
    # One row for each instrument of the site.
    instruments = [r["instrument"] for r in catalog.select("instrument").distinct().collect()]

    def one(instrument: str | None) -> tuple:
        mine = catalog.where(F.col("instrument").eqNullSafe(F.lit(instrument)))
        # A run shuffles the molecules of its own experiments alone.
        own = QCRun(run.spark, run.inputs, run.settings, run.requests.join(mine, "request_id", "left_semi"),
                    experiments=mine.select("experiment_id").distinct(), tracker_path=run.tracker_path)
        records = own.records().select(*RECORD_OUTPUT)
        version = shared.merge(records)
        before, after = shared.read(version - 1), shared.read(version)
        appended, filled = trk.merge_changes(before, records)
        lines = after.count()
        return instrument, version - first, records.count(), appended, filled, before.count() + appended - lines, lines

    with ThreadPoolExecutor(WRITERS) as writers:
        rows = list(writers.map(one, instruments))
    return run.spark.createDataFrame(
        rows, "instrument string, merge_no int, records long, appended long, filled long, dropped long, tracker_lines long")
