"""Sheets as a Spark data source that takes a whole write or nothing.

``df.write.format("sheet")`` sends the rows of a grid (``sheet, row_no, col_a .. col_f``) from
the tasks to a hidden staging area.  Only when all tasks are done does one request publish the
staged rows to all sheets; a failed job discards them, so readers see all old reports or all new ones.

Options: ``client``, the service's client as ``module:name``; ``location``, its only
argument; ``sheets``, the names of the targets as a JSON list.  A client offers

``stage(staging, part, first_row, rows)``  keep consecutive rows of six cells,
``publish(staging, contents)``             make exactly these parts the content of each named sheet, all at once,
``discard(staging)``                       drop what was staged.
"""

from __future__ import annotations

import importlib
import json
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from orderlens.sources.sheet import DEFAULT_SHEET, GRID_SCHEMA, SHEET_COLUMNS

#: Rows per request to the service.
ROWS_PER_PART = 1000
FOLDER_CLIENT = "orderlens.sources.sheet_writer:FolderSheetClient"


class FolderSheetClient:
    """Sheets kept as JSON lines in a folder that all executors share."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)

    def _write(self, path: str, text: str) -> None:
        with self.files.open_output_stream(path) as out:
            out.write(text.encode())

    def stage(self, staging: str, part: str, first_row: int, rows: list[list[str | None]]) -> None:
        self.files.create_dir(f"{self.folder}/{staging}")
        lines = [json.dumps({"row_no": first_row + i, **dict(zip(SHEET_COLUMNS, cells))}) for i, cells in enumerate(rows)]
        self._write(f"{self.folder}/{staging}/{part}.json", "\n".join(lines))

    def publish(self, staging: str, contents: dict[str, list[str]]) -> None:
        """The lists of parts appear in one file under its final name, and the latest list of a sheet counts."""
        self.files.create_dir(f"{self.folder}/published")
        listed = {sheet: [f"{staging}/{part}.json" for part in parts] for sheet, parts in contents.items()}
        self._write(f"{self.folder}/{staging}.list", json.dumps(listed))
        self.files.move(f"{self.folder}/{staging}.list", f"{self.folder}/published/{time.time_ns():020d}.list")

    def discard(self, staging: str) -> None:
        if self.files.get_file_info(f"{self.folder}/{staging}").type == fs.FileType.Directory:
            self.files.delete_dir(f"{self.folder}/{staging}")

    def published(self, sheets: Sequence[str]) -> dict[str, list[str]]:
        """The parts of each sheet's latest content, relative to the folder, all as of one moment."""
        lists = self.files.get_file_info(fs.FileSelector(f"{self.folder}/published", allow_not_found=True))
        found: dict[str, list[str]] = {}
        for path in sorted((info.path for info in lists), reverse=True):
            if found.keys() >= set(sheets):
                break
            with self.files.open_input_stream(path) as source:
                found = json.loads(source.read()) | found
        return {sheet: found.get(sheet, []) for sheet in sheets}


@dataclass
class StagedParts(WriterCommitMessage):
    """``(sheet, first_row, last_row, part)`` of everything one task staged."""

    parts: list[tuple[str, int, int, str]]


class SheetWriter(DataSourceArrowWriter):
    def __init__(self, client: str, location: str, sheets: list[str]):
        self.client, self.location, self.sheets = client, location, sheets
        self.staging = f"staging-{uuid.uuid4().hex}"

    def _connect(self):
        module, name = self.client.split(":")
        return getattr(importlib.import_module(module), name)(self.location)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedParts:
        client, staged = self._connect(), []
        sheet, first, rows = None, 0, []

        def send() -> None:
            if rows:
                # A repeated task stages parts of its own; only those of the attempt that counts are published.
                part = uuid.uuid4().hex
                client.stage(self.staging, part, first, rows)
                staged.append((sheet, first, first + len(rows) - 1, part))

        for batch in iterator:
            for row in batch.to_pylist():
                if row["row_no"] is None:
                    raise ValueError("a sheet row needs a number")
                if row["sheet"] not in self.sheets:
                    raise ValueError(f"{row['sheet']} is none of the sheets to publish")
                if len(rows) == ROWS_PER_PART or (row["sheet"], row["row_no"]) != (sheet, first + len(rows)):
                    send()
                    sheet, first, rows = row["sheet"], row["row_no"], []
                rows.append([row[name] for name in SHEET_COLUMNS])
        send()
        return StagedParts(staged)

    def commit(self, messages: list[StagedParts | None]) -> None:
        parts = sorted(part for message in messages if message for part in message.parts)
        for (before, _, last, _), (sheet, first, _, _) in zip(parts, parts[1:]):
            if sheet == before and first <= last:
                raise ValueError(f"row {first} of sheet {sheet} was written twice")
        self._connect().publish(self.staging, {sheet: [part for name, _, _, part in parts if name == sheet] for sheet in self.sheets})

    def abort(self, messages: list[StagedParts | None]) -> None:
        self._connect().discard(self.staging)


class SheetDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sheet"

    def writer(self, schema, overwrite: bool) -> SheetWriter:
        missing = {"sheet", "row_no", *SHEET_COLUMNS} - set(schema.fieldNames())
        if missing:
            raise ValueError(f"a sheet needs the columns {', '.join(sorted(missing))}")
        return SheetWriter(self.options["client"], self.options["location"], json.loads(self.options["sheets"]))


def write_sheets(grid: DataFrame, location: str, sheets: Sequence[str], client: str = FOLDER_CLIENT) -> None:
    """Replace the content of all ``sheets`` by the rows of ``grid`` that name them, or leave all as they were when the job fails.

    A sheet without rows becomes empty.  A row without a number, a number that occurs twice in a sheet
    and a row of another sheet fail the job.
    """
    grid.sparkSession.dataSource.register(SheetDataSource)
    rows = grid.select("sheet", "row_no", *SHEET_COLUMNS).repartitionByRange("sheet", "row_no").sortWithinPartitions("sheet", "row_no")
    rows.write.format("sheet").mode("append").options(client=client, location=location, sheets=json.dumps(list(sheets))).save()


def write_sheet(grid: DataFrame, location: str, sheet: str = DEFAULT_SHEET, client: str = FOLDER_CLIENT) -> None:
    """``write_sheets`` for a single sheet, whose rows need not name it."""
    write_sheets(grid.withColumn("sheet", F.lit(sheet)), location, [sheet], client)


def read_sheet(spark: SparkSession, folder: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The content last published to a sheet in ``folder`` (empty when there is none)."""
    return read_sheets(spark, folder, [sheet]).drop("sheet")


def read_sheets(spark: SparkSession, folder: str, sheets: Sequence[str]) -> DataFrame:
    """The rows of several sheets in ``folder`` as of one moment, each with the name of its ``sheet``."""
    content = spark.createDataFrame([], f"sheet string, {GRID_SCHEMA}")
    for sheet, parts in FolderSheetClient(folder).published(sheets).items():
        if parts:
            rows = spark.read.schema(GRID_SCHEMA).json([f"{folder.rstrip('/')}/{part}" for part in parts])
            content = content.unionByName(rows.withColumn("sheet", F.lit(sheet)))
    return content
