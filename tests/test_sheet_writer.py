"""Writing the sheet as a whole or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.sources.sheet import SHEET_COLUMNS
from orderlens.sources.sheet_writer import read_sheet, read_sheets, write_sheet, write_sheets


def grid(spark, rows, word):
    cells = [F.concat(F.lit(word), F.col("id").cast("string")).alias(name) for name in SHEET_COLUMNS[:-1]]
    return spark.range(2, rows + 2, numPartitions=4).select(F.col("id").alias("row_no"), *cells, F.lit(None).cast("string").alias("col_f"))


def content(df):
    return sorted(tuple(row) for row in df.select("row_no", *SHEET_COLUMNS).collect())


def test_a_write_replaces_the_sheet(spark, scratch):
    assert read_sheet(spark, scratch).count() == 0
    for rows, word in ((2500, "line\né "), (10, "b")):
        write_sheet(grid(spark, rows, word), scratch)
        assert content(read_sheet(spark, scratch)) == content(grid(spark, rows, word))
    write_sheet(grid(spark, 3, "c"), scratch, "other")
    assert read_sheet(spark, scratch).count() == 10
    write_sheet(grid(spark, 0, "d"), scratch)
    assert read_sheet(spark, scratch).count() == 0


def test_a_failed_write_changes_nothing(spark, scratch):
    write_sheet(grid(spark, 20, "a"), scratch)
    before, files = content(read_sheet(spark, scratch)), sorted(os.listdir(scratch))
    new = grid(spark, 3000, "b")
    unnumbered = new.withColumn("row_no", F.when(F.col("row_no") != 2900, F.col("row_no")))
    for broken in (unnumbered, new.unionByName(new.where("row_no = 7"))):
        with pytest.raises(Exception):
            write_sheet(broken, scratch)
        assert content(read_sheet(spark, scratch)) == before
        assert sorted(os.listdir(scratch)) == files


def test_sheets_change_together(spark, scratch):
    def named(rows, word, *sheets):
        return grid(spark, rows, word).withColumn("sheet", F.explode(F.array(*map(F.lit, sheets))))

    def counts():
        return dict(read_sheets(spark, scratch, ["x", "y", "z"]).groupBy("sheet").count().collect())

    write_sheet(grid(spark, 4, "a"), scratch, "z")
    write_sheets(named(1500, "b", "x", "y"), scratch, ["x", "y"])
    assert counts() == {"x": 1500, "y": 1500, "z": 4}
    twice = named(20, "c", "x", "y").unionByName(named(20, "c", "y"))
    for broken in (twice, named(20, "c", "x", "other")):
        with pytest.raises(Exception):
            write_sheets(broken, scratch, ["x", "y"])
        assert counts() == {"x": 1500, "y": 1500, "z": 4}
    write_sheets(named(7, "d", "y"), scratch, ["x", "y"])
    assert counts() == {"y": 7, "z": 4}  # a sheet without rows is emptied
