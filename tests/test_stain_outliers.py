"""Stain outliers of the batch tables against NumPy medians and the modified z-score rule."""

import numpy as np
import pytest

from tessera.operators import regions as reg
from tessera.plans import jobs
from tessera.sources.settings import load_settings
from tessera.sources.tables import BatchInputs


def lower_median(values):
    return float(np.percentile(np.array(values), 50, method="inverted_cdf"))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_outliers_match_numpy(spark, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    inputs = BatchInputs(spark, folder)
    settings = load_settings(inputs.settings_files)
    stain = reg.stain_tiles(inputs.stain_rows, settings)
    signal = jobs.signal_mask(spark, folder)
    sig = {(r.experiment_id, r.tile_x, r.tile_y) for r in signal.collect()}
    tissue = {}
    for r in stain.collect():
        if (r.experiment_id, r.tile_x, r.tile_y) in sig:
            tissue.setdefault(r.experiment_id, []).append(((r.tile_x, r.tile_y), r.mean_intensity))
    expected = {}
    for e, tiles in tissue.items():
        values = [v for _, v in tiles]
        med = lower_median(values)
        mad = lower_median([abs(v - med) for v in values])
        if mad <= 0:
            continue
        for (x, y), v in tiles:
            z = 0.6745 * (v - med) / mad
            if abs(z) > 3.5:
                expected[(e, x, y)] = ("bright" if z > 0 else "dark", round(z, 9))
    # An accuracy above the tile count makes the approximate medians exact.
    got = {(r.experiment_id, r.tile_x, r.tile_y): (r.direction, round(r.robust_z, 9))
           for r in reg.stain_tile_outliers(stain, signal, accuracy=10_000_000).collect()}
    assert got == expected
    assert len(got) > 0


def test_flat_and_small_cases(spark):
    stain = spark.createDataFrame(
        [("flat", 0, 0, 600.0, 4), ("flat", 1, 0, 600.0, 4), ("flat", 2, 0, 600.0, 4),
         ("mix", 0, 0, 600.0, 4), ("mix", 1, 0, 610.0, 4), ("mix", 2, 0, 590.0, 4), ("mix", 3, 0, 605.0, 4),
         ("mix", 4, 0, 20.0, 4), ("mix", 5, 0, 1200.0, 4), ("mix", 9, 9, 5000.0, 4)],
        "experiment_id string, tile_x long, tile_y long, mean_intensity double, n_pixels long")
    # Tile (9, 9) has no molecule signal, so it is background and never scored.
    signal = stain.where("tile_x < 9").select("experiment_id", "tile_x", "tile_y")
    got = {(r.experiment_id, r.tile_x): r.direction
           for r in reg.stain_tile_outliers(stain, signal, accuracy=10_000_000).collect()}
    assert got == {("mix", 4): "dark", ("mix", 5): "bright"}
