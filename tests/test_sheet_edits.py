"""Edit lists against every possible choice of staying rows, on made-up sheets."""

import itertools
import os
import random

import numpy as np
import pytest

from orderlens.plans import params, sheet_edits
from orderlens.plans.reports import channel_order_report
from orderlens.plans.row_history import tables_as_of
from orderlens.sources.tables import ShopTables

SHEET = "id long, row_no long, col_a string, col_b string, col_c string, col_d string, col_e string, col_f string"


def apply_edits(old, edits):
    """The sheet (row number -> id and cells) after deleting, updating and inserting."""
    deleted = {e.old_row for e in edits if e.edit == "delete"}
    updates = {e.old_row: (e.id, *e[4:]) for e in edits if e.edit == "update"}
    rows = [updates.get(row, cells) for row, cells in sorted(old.items()) if row not in deleted]
    for e in sorted((e for e in edits if e.edit == "insert"), key=lambda e: e.new_row):
        rows.insert(e.new_row - 2, (e.id, *e[4:]))
    return dict(enumerate(rows, 2))


def fewest_edits(old, new):
    """The fewest edits, and of those lists the staying old rows that come first."""
    new_rows, best = {cells[0]: (row, cells) for row, cells in new.items()}, None
    shared = [row for row, cells in sorted(old.items()) if cells[0] in new_rows]
    for size in range(len(shared) + 1):
        for stays in itertools.combinations(shared, size):
            places = [new_rows[old[row][0]][0] for row in stays]
            if places == sorted(places):
                edits = len(old) + len(new) - 2 * size + sum(old[row] != new_rows[old[row][0]][1] for row in stays)
                best = min(best or (edits, stays), (edits, stays))
    return best


@pytest.mark.parametrize("seed", range(4))
def test_fewest_edits(spark, monkeypatch, seed):
    monkeypatch.setattr(sheet_edits, "BLOCK", 4)
    rng = random.Random(seed)

    def sheet(ids):
        return {row: (i, str(i), rng.choice("xy"), None, None, rng.choice(["z", None, "z"]), None) for row, i in enumerate(ids, 2)}

    old_ids = rng.sample(range(14), 11)
    new_ids = [i for i in old_ids if rng.random() < 0.9] + [20, 21]
    for _ in range(seed * 2):
        new_ids.insert(rng.randrange(len(new_ids)), new_ids.pop(rng.randrange(len(new_ids))))
    old, new = sheet(old_ids), sheet(new_ids)
    frames = [spark.createDataFrame([(cells[0], row, *cells[1:]) for row, cells in rows.items()], SHEET) for rows in (old, new)]
    edits = sheet_edits.sheet_edit_list(*frames).collect()
    assert apply_edits(old, edits) == new
    count, stays = fewest_edits(old, new)
    assert len(edits) == count
    assert tuple(sorted(set(old) - {e.old_row for e in edits if e.edit == "delete"})) == stays


def test_heaviest_sequence():
    rng = np.random.default_rng(1)
    for _ in range(300):
        places, weights = rng.permutation(7) * 3, rng.integers(1, 4, 7)
        options = [c for size in range(8) for c in itertools.combinations(range(7), size) if all(np.diff(places[list(c)]) > 0)]
        best = min(options, key=lambda c: (-weights[list(c)].sum(), c))
        assert tuple(np.flatnonzero(sheet_edits.staying_pieces(places, weights))) == best


def test_edits_turn_the_last_report_into_the_new_one(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tables = ShopTables.from_parquet(spark, folder)
    old, new = ({r.row_no: (r.id, r.col_a, r.col_b, r.col_c, r.col_d, r.col_e, r.col_f) for r in sheet_edits.channel_sheet(
        channel_order_report(at, params.STANDARD_START, params.STANDARD_END)).collect()} for at in (tables_as_of(tables, params.STANDARD_PREVIOUS), tables))
    edits = sheet_edits.run_sheet_edit_list(spark, folder).collect()
    assert old != new and apply_edits(old, edits) == new
    assert len(edits) < len(new) / 4
    empty = spark.createDataFrame([], SHEET)
    assert sheet_edits.sheet_edit_list(empty, empty).collect() == []
