"""Connected tile groups against a brute-force flood fill on random tile maps."""

import random
from collections import deque

from pyspark.sql import functions as F

from tessera.operators import components as comp


def flood(cells):
    seen, groups = set(), []
    for start in sorted(cells, key=lambda c: (c[1], c[0])):
        if start in seen:
            continue
        queue, members = deque([start]), []
        seen.add(start)
        while queue:
            x, y = queue.popleft()
            members.append((x, y))
            for nxt in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if nxt in cells and nxt not in seen:
                    seen.add(nxt)
                    queue.append(nxt)
        first = min(members, key=lambda c: (c[1], c[0]))
        groups.append((first, len(members)))
    return sorted(groups)


def random_map(seed, size=18, fill=0.55):
    rng = random.Random(seed)
    return {(x, y) for x in range(-3, size) for y in range(-2, size) if rng.random() < fill}


def test_sections_match_flood_fill(spark):
    maps = {"A": random_map(1), "B": random_map(2, fill=0.4), "C": {(0, 0)}}
    rows = [(e, x, y, 1) for e, cells in maps.items() for x, y in cells]
    tiles = spark.createDataFrame(rows, "experiment_id string, tile_x long, tile_y long, n_transcripts long")
    got = comp.tissue_sections(tiles, 100.0)
    for e, cells in maps.items():
        mine = sorted(((r.first_tile_x, r.first_tile_y), r.n_tiles)
                      for r in got.where(F.col("experiment_id") == e).collect())
        assert mine == flood(cells), e


def test_enclosed_holes_match_flood_fill(spark):
    cells = random_map(5, size=14, fill=0.7)
    xs, ys = [c[0] for c in cells], [c[1] for c in cells]
    box = {(x, y) for x in range(min(xs), max(xs) + 1) for y in range(min(ys), max(ys) + 1)}
    empty = box - cells
    open_cells = {c for c in empty if c[0] in (min(xs), max(xs)) or c[1] in (min(ys), max(ys))}
    queue = deque(open_cells)
    while queue:
        x, y = queue.popleft()
        for nxt in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
            if nxt in empty and nxt not in open_cells:
                open_cells.add(nxt)
                queue.append(nxt)
    expected = flood(empty - open_cells)
    tiles = spark.createDataFrame([("E", x, y, 2) for x, y in cells],
                                  "experiment_id string, tile_x long, tile_y long, n_transcripts long")
    got = sorted(((r.first_tile_x, r.first_tile_y), r.n_tiles) for r in comp.enclosed_holes(tiles).collect())
    assert got == expected
