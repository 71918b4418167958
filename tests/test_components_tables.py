"""Connected tile groups of the batch tables against a flood fill of the same tiles."""

from collections import defaultdict, deque

import pytest

from tessera.plans import jobs


def groups_of(cells):
    """(first tile, members) of each edge-connected group; first = smallest tile_y, then tile_x."""
    seen, out = set(), []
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
        out.append((min(members, key=lambda c: (c[1], c[0])), members))
    return out


def by_experiment(rows):
    cells = defaultdict(dict)
    for r in rows:
        cells[r.experiment_id][(r.tile_x, r.tile_y)] = r
    return cells


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_tissue_sections_match_flood_fill(spark, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    signal = by_experiment(jobs.signal_mask(spark, folder).collect())
    expected = []
    for e, cells in signal.items():
        for (fx, fy), members in groups_of(set(cells)):
            xs, ys = [m[0] for m in members], [m[1] for m in members]
            expected.append((e, fx, fy, len(members), 100.0 * len(members),
                             sum(cells[m].n_transcripts for m in members), min(xs), max(xs), min(ys), max(ys)))
    got = [tuple(r) for r in jobs.tissue_sections(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_damage_lesions_match_flood_fill(spark, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    damage = by_experiment(jobs.damage_mask(spark, folder).collect())
    expected = [(e, fx, fy, len(members), 100.0 * len(members))
                for e, cells in damage.items() for (fx, fy), members in groups_of(set(cells))]
    got = [tuple(r) for r in jobs.damage_lesions(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_enclosed_holes_match_flood_fill(spark, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    signal = by_experiment(jobs.signal_mask(spark, folder).collect())
    expected = []
    for e, cells in signal.items():
        xs, ys = [c[0] for c in cells], [c[1] for c in cells]
        x0, x1, y0, y1 = min(xs), max(xs), min(ys), max(ys)
        empty = {(x, y) for x in range(x0, x1 + 1) for y in range(y0, y1 + 1)} - set(cells)
        reach = {c for c in empty if c[0] in (x0, x1) or c[1] in (y0, y1)}
        queue = deque(reach)
        while queue:
            x, y = queue.popleft()
            for nxt in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if nxt in empty and nxt not in reach:
                    reach.add(nxt)
                    queue.append(nxt)
        expected += [(e, fx, fy, len(members)) for (fx, fy), members in groups_of(empty - reach)]
    got = [tuple(r) for r in jobs.enclosed_holes(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
