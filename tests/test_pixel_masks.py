"""Pixel-resolution masks of the batch tables against a pixel-by-pixel Python labelling."""

import math

import pyarrow.parquet as pq

from tessera.plans import jobs


def test_pixel_runs_match_python(spark, odd_tables):
    regions = {(r.experiment_id, r.tile_x, r.tile_y): r.region
               for r in jobs.tile_classification(spark, odd_tables).collect() if r.region != "detachment"}
    expected = set()
    for row in pq.read_table(f"{odd_tables}/stain_rows.parquet").to_pylist():
        eid, r, um = row["experiment_id"], row["row_index"], row["pixel_um"]
        labels = []
        for c, value in enumerate(row["intensities"]):
            if value is None:
                labels.append(None)
                continue
            region = regions.get((eid, math.floor(c * um / 10), math.floor(r * um / 10)))
            if region == "transcripts":
                labels.append("tissue")
            elif region is not None:
                labels.append(region)
            else:
                labels.append("detachment" if value >= 200 else None)
        # Runs of consecutive pixels with equal labels; an unreadable pixel ends a run.
        start = None
        for c in range(len(labels) + 1):
            current = labels[c] if c < len(labels) else None
            if start is not None and current != labels[start]:
                expected.add((eid, r, labels[start], start, c - 1, c - start))
                start = None
            if start is None and current is not None:
                start = c
    got = {tuple(x) for x in jobs.pixel_region_masks(spark, odd_tables).collect()}
    assert got == expected
