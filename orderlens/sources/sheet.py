"""The target sheet as a grid of cells, and the sinks that update it.

A sheet is a DataFrame ``row_no BIGINT, col_a ... col_f STRING``; row 1 is
the header.  Reports land from row 2 in fixed six-column ranges.  Writes
are expressed as joins on ``row_no`` so they run distributed:

``overlay``  a written cell takes the new value unless that is NULL, which
             keeps the old cell; rows past the report keep their old cells
             (how a plain range update behaves).
``replace``  rows 2..k+1 hold exactly the report and later rows vanish.

Both are idempotent: writing the same report twice gives the same sheet.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHEET_COLUMNS = ("col_a", "col_b", "col_c", "col_d", "col_e", "col_f")
SHEET_LETTERS = ("A", "B", "C", "D", "E", "F")
DEFAULT_SHEET = "raw-data"


def report_grid(report: DataFrame, row_col: str, cells: list[Column | str], offset: int = 0,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows as sheet rows: ``row_no = row_col + offset`` and six text
    cells, plus the ``keep`` columns unchanged."""
    out = [(F.col(row_col) + F.lit(offset)).alias("row_no")]
    for name, cell in zip(SHEET_COLUMNS, cells):
        c = F.col(cell) if isinstance(cell, str) else cell
        out.append(c.cast("string").alias(name))
    return report.select(*out, *keep)


def write_range(new: DataFrame, old: DataFrame, mode: str = "overlay", first_row: int = 2) -> DataFrame:
    """The whole sheet after writing ``new`` (rows ``first_row`` ..) over ``old``.

    The header rows before ``first_row`` never change.
    """
    if mode not in ("overlay", "replace"):
        raise ValueError("mode must be 'overlay' or 'replace'")
    old = old.select("row_no", *SHEET_COLUMNS)
    new = new.select("row_no", *SHEET_COLUMNS)
    header = old.where(F.col("row_no") < first_row)
    if mode == "replace":
        return header.unionByName(new)
    body_old = old.where(F.col("row_no") >= first_row)
    n = new.select("row_no", *[F.col(c).alias("_new_" + c) for c in SHEET_COLUMNS], F.lit(True).alias("_w"))
    merged = body_old.join(n, "row_no", "full_outer")
    cells = [F.when(F.col("_w").isNotNull(), F.coalesce(F.col("_new_" + c), F.col(c))).otherwise(F.col(c)).alias(c)
             for c in SHEET_COLUMNS]
    return header.unionByName(merged.select("row_no", *cells))


def sheet_as_report(sheet: DataFrame, first_row: int = 2) -> DataFrame:
    """Read an exported product report back from the sheet.

    Rows from ``first_row`` whose first cell holds an id; an id written in
    several rows counts by its lowest row.  Columns as in the report, with
    ``id`` as BIGINT.
    """
    rows = (sheet.where((F.col("row_no") >= first_row) & F.col("col_a").isNotNull())
            .withColumn("_id", F.col("col_a").try_cast("bigint")).where(F.col("_id").isNotNull()))
    first = rows.groupBy("_id").agg(F.min(F.struct("row_no", *SHEET_COLUMNS[1:])).alias("r"))
    return first.select(F.col("_id").alias("id"),
                        F.col("r.col_b").alias("create_time"), F.col("r.col_c").alias("ord_category"),
                        F.col("r.col_d").alias("phone_number"), F.col("r.col_e").alias("name"),
                        F.col("r.col_f").alias("total_order"))


def grid_payloads(report: DataFrame, row_col: str, number_cell: str | None, text_cells: list[str],
                  rows_per_block: int = 1000, sheet: str = DEFAULT_SHEET, row_offset: int = 1) -> DataFrame:
    """Bounded update requests: one per block of ``rows_per_block`` report rows.

    Columns: block_no, first_row, last_row, a1_range and payload, a JSON
    object ``{"values": [[number, text, ...], ...]}`` in row order (all cells
    are text without a ``number_cell``).  A block
    never holds more than ``rows_per_block`` rows, so gathering it is bounded.
    """
    texts = F.to_json(F.array(*[F.col(c) for c in text_cells]))
    row_json = texts if number_cell is None else F.concat(F.lit("["), F.coalesce(F.col(number_cell).cast("string"), F.lit("null")), F.lit(","),
                        texts.substr(F.lit(2), F.length(texts)))
    blocks = report.select(
        F.floor((F.col(row_col) - 1) / rows_per_block).cast("bigint").alias("block_no"),
        (F.col(row_col) + F.lit(row_offset)).alias("sheet_row"), row_json.alias("row_json"))
    grouped = blocks.groupBy("block_no").agg(
        F.min("sheet_row").alias("first_row"), F.max("sheet_row").alias("last_row"),
        F.array_sort(F.collect_list(F.struct("sheet_row", "row_json"))).alias("rows"))
    payload = F.concat(F.lit('{"values":['),
                       F.array_join(F.transform("rows", lambda r: r["row_json"]), ","), F.lit("]}"))
    return grouped.select("block_no", "first_row", "last_row",
                          F.format_string(f"{sheet}!A%d:F%d", "first_row", "last_row").alias("a1_range"),
                          payload.alias("payload"))


def json_records(df: DataFrame) -> DataFrame:
    """Rows as JSON objects keyed by column name (``record``); NULL fields are
    written as null rather than left out."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))


def write_grid_table(grid: DataFrame, folder: str) -> str:
    """Store a sheet grid as a new version of the table in ``folder``, in row
    order: each file holds one stretch of rows, and their number follows the
    size of the grid.  Returns the version path."""
    from orderlens.sources import store

    return store.save_parquet(grid.repartitionByRange("row_no").sortWithinPartitions("row_no"), folder)


GRID_SCHEMA = ("row_no bigint, col_a string, col_b string, col_c string, col_d string, col_e string, "
               "col_f string")


def read_grid_table(spark, folder: str) -> DataFrame:
    """The latest stored version of the sheet grid in ``folder``."""
    from orderlens.sources import store

    return store.read_latest(spark, folder, lambda p: spark.read.parquet(p).select("row_no", *SHEET_COLUMNS),
                             lambda: spark.createDataFrame([], GRID_SCHEMA))


class RecordingSheetClient:
    """An offline stand-in for the spreadsheet service: it accepts every update
    and answers with what it took.  Made for local runs and tests."""

    def update(self, a1_range: str, payload: str) -> str:
        json.loads(payload)
        return payload


def push_payloads(payloads: DataFrame, client_factory: Callable[[], object], max_parallel: int = 4,
                  retries: int = 3, backoff_seconds: float = 1.0) -> DataFrame:
    """Send each block's payload to ``client_factory().update(a1_range, payload)``
    and return ``a1_range, accepted``, the service's answers.

    The blocks are sent once, when this is called: the answers are stored in
    the shared folder.  At most ``max_parallel`` tasks talk to the service at
    once; each block is retried with growing pauses, and one that stays
    undelivered fails the job.  A block carries its fixed range, so a repeated
    send (a retry, or a re-run task) writes the same cells again.
    """
    from orderlens.sources.store import materialize

    def send(batches):
        client = client_factory()
        for batch in batches:
            answers = []
            for a1_range, payload in zip(batch["a1_range"], batch["payload"]):
                for attempt in range(retries + 1):
                    try:
                        answers.append(client.update(a1_range, payload))
                        break
                    except Exception:
                        if attempt == retries:
                            raise
                        time.sleep(backoff_seconds * (2 ** attempt))
            yield batch[["a1_range"]].assign(accepted=answers)

    sent = payloads.select("a1_range", "payload").coalesce(max_parallel).mapInPandas(send, "a1_range string, accepted string")
    return materialize(sent, "sheet-answers")


def accepted_rows(answers: DataFrame) -> DataFrame:
    """``row_no, a1_range, col_a .. col_f`` of every sheet row in the accepted updates."""
    values = F.from_json("accepted", "values array<array<string>>")["values"]
    first = F.regexp_extract("a1_range", r"![A-Z]+([0-9]+):", 1).cast("bigint")
    rows = answers.select("a1_range", first.alias("first"), F.posexplode(values).alias("place", "cells"))
    return rows.select((F.col("first") + F.col("place")).alias("row_no"), "a1_range",
                       *[F.col("cells")[i].alias(name) for i, name in enumerate(SHEET_COLUMNS)])
