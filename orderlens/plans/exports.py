"""Exporting reports: to the sheet, to files and to the remote service.

product_order_sheet_sync / channel_order_sheet_sync
    The whole sheet after writing a report from row 2 (overlay or replace),
    stored block by block in a target table.
report_grid_payloads, product_report_remote_push
    Bounded update requests with fixed A1 ranges, and their delivery with
    capped parallelism and retries.
product_report_sheet_commit
    The report published to a sheet as a whole, or not at all when the job fails.
brand_sheets_publish
    Every brand's report published to a sheet of its own, all together or none.
report_row_addresses, report_cell_coercion, report_file_export
    Row numbers, typed cells and a CSV export of the reports.
sheet_stale_cells, report_version_diff
    What an overlay write leaves behind, and how the sheet differs from a
    fresh report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import FORM_BRANDS, REPORT_ATTRIBUTE_KEYS
from orderlens.functions.labels import expand_platforms, platform_label
from orderlens.functions.text import format_sheet_time
from orderlens.operators.coerce import coerce_cells
from orderlens.operators.ordering import address_rows
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.plans.analytics import BRAND_REPORT_ROWS_SQL, brand_report_rows
from orderlens.plans.reports import (CHANNEL_ORDER_REPORT_SQL, channel_order_report, format_product_report,
                                     product_report_rows)
from orderlens.session import new_work_dir
from orderlens.sources import sheet, sheet_writer, store
from orderlens.sources.tables import ShopTables

REPORT_CSV_SCHEMA = ("row_no bigint, id bigint, create_time string, shop_sale string, "
                     "phone_number string, name string, total_order string")
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def addressed_product_report(tables: ShopTables, start, end, products, platforms="All",
                             first_row: int = 2) -> DataFrame:
    """Product report rows with ``sheet_row``: note time (NULL last), then id."""
    rows = product_report_rows(tables, start, end, products, platforms)
    numbered = address_rows(rows, [F.col("date_time").asc_nulls_last(), F.col("id").asc()],
                            first_row=first_row, column="sheet_row")
    return numbered


def report_row_addresses(tables: ShopTables, start, end, products, platforms="All",
                         first_row: int = 2) -> DataFrame:
    return addressed_product_report(tables, start, end, products, platforms, first_row).select("id", "sheet_row")


def product_report_grid(tables: ShopTables, start, end, products, platforms="All") -> DataFrame:
    numbered = addressed_product_report(tables, start, end, products, platforms)
    return sheet.report_grid(numbered, "sheet_row",
                             ["id", format_sheet_time("date_time"), platform_label("ord_category"),
                              "phone_number", "name", "total_order"])


def channel_report_grid(tables: ShopTables, start, end) -> DataFrame:
    report = channel_order_report(tables, start, end)
    return sheet.report_grid(report, "row_no",
                             ["id", "create_time", "shop_sale", "phone_number", "name", "total_order"], offset=1)


def product_order_sheet_sync(tables: ShopTables, start, end, products, platforms="All",
                             mode: str = "overlay") -> DataFrame:
    """The whole sheet after writing the product report from row 2."""
    return sheet.write_range(product_report_grid(tables, start, end, products, platforms),
                             tables.sheet_rows, mode)


def channel_order_sheet_sync(tables: ShopTables, start, end, mode: str = "overlay") -> DataFrame:
    """The whole sheet after writing the channel report from row 2."""
    return sheet.write_range(channel_report_grid(tables, start, end), tables.sheet_rows, mode)


def report_grid_payloads(tables: ShopTables, start, end, rows_per_block: int = 1000,
                         sheet_name: str = sheet.DEFAULT_SHEET) -> DataFrame:
    """The channel report cut into update requests of at most ``rows_per_block`` rows."""
    report = channel_order_report(tables, start, end)
    return sheet.grid_payloads(report, "row_no", "id",
                               ["create_time", "shop_sale", "phone_number", "name", "total_order"],
                               rows_per_block, sheet_name)


def report_cell_coercion(tables: ShopTables, start, end, products, platforms="All") -> DataFrame:
    """Typed values for the declared columns only: the time and the total.
    Phones and names stay text, so leading zeros, '+' and '=' survive."""
    report = format_product_report(product_report_rows(tables, start, end, products, platforms))
    typed = coerce_cells(report.withColumn("total", F.col("total_order")).withColumn("create_ts", F.col("create_time")),
                         {"total": "decimal", "create_ts": "sheet_time"})
    return typed.select("id", "create_ts", "ord_category", "phone_number", "name", "total",
                        (F.col("total_order").isNotNull() & F.col("total").isNull()).alias("bad_total"))


def export_report_csv(report: DataFrame, folder: str) -> str:
    """Write a report as CSV with a header as the new version of the export in
    ``folder``; readers see only this version's rows.  NULL is written as an
    empty field and empty text as a quoted empty field, so the two stay apart."""
    return store.save_version(
        lambda path: report.orderBy("row_no").write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path),
        folder)


def read_report_csv(spark: SparkSession, folder: str, schema: str = REPORT_CSV_SCHEMA) -> DataFrame:
    """The latest CSV export in ``folder``, with the report's column types."""
    return store.read_latest(
        spark, folder,
        lambda path: spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("nullValue", None).csv(path),
        lambda: spark.createDataFrame([], schema))


def report_file_export(tables: ShopTables, start, end, folder: str) -> DataFrame:
    """Export the channel report to ``folder`` and return the export read back."""
    export_report_csv(channel_order_report(tables, start, end), folder)
    return read_report_csv(tables.spark, folder)


def sheet_stale_cells(tables: ShopTables, start, end, products, platforms="All") -> DataFrame:
    """Old non-NULL cells from row 2 that an overlay write keeps although they
    belong to no order of the new report."""
    new = product_report_grid(tables, start, end, products, platforms)
    old = tables.sheet_rows.where(F.col("row_no") >= 2)
    cells = old.select("row_no", F.explode(F.array(*[
        F.struct(F.lit(letter).alias("sheet_column"), F.col(c).alias("old_value"), F.lit(c).alias("name"))
        for letter, c in zip(sheet.SHEET_LETTERS, sheet.SHEET_COLUMNS)])).alias("cell"))
    cells = cells.select("row_no", "cell.*").where(F.col("old_value").isNotNull())
    new_cells = new.select("row_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("new_value")) for c in sheet.SHEET_COLUMNS]))
        .alias("cell")).select("row_no", "cell.*").withColumn("_written", F.lit(True))
    joined = cells.join(new_cells, ["row_no", "name"], "left")
    reason = (F.when(F.col("_written").isNull(), "beyond_report")
              .when(F.col("new_value").isNull(), "null_in_report"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("row_no", "sheet_column", "old_value", "reason"))


def report_version_diff(tables: ShopTables, start, end, products, platforms="All") -> DataFrame:
    """Orders added, removed or changed between the sheet and a fresh report."""
    old = (tables.sheet_rows.where((F.col("row_no") >= 2) & F.col("col_a").isNotNull())
           .groupBy("col_a").agg(F.min(F.struct("row_no", *sheet.SHEET_COLUMNS[1:])).alias("r"))
           .select(F.col("col_a").alias("id"), *[F.col("r." + c).alias("old_" + c) for c in sheet.SHEET_COLUMNS[1:]]))
    report = format_product_report(product_report_rows(tables, start, end, products, platforms))
    new = report.select(F.col("id").cast("string").alias("id"),
                        *[F.col(src).alias("new_" + c) for src, c in
                          zip(["create_time", "ord_category", "phone_number", "name", "total_order"],
                              sheet.SHEET_COLUMNS[1:])],
                        F.lit(True).alias("_in_report"))
    in_sheet = F.col("old_marker").isNotNull()
    joined = old.withColumn("old_marker", F.lit(True)).join(new, "id", "full_outer")
    differs = F.lit(False)
    for c in sheet.SHEET_COLUMNS[1:]:
        differs = differs | ~F.col("old_" + c).eqNullSafe(F.col("new_" + c))
    status = (F.when(~in_sheet, "added").when(F.col("_in_report").isNull(), "removed")
              .when(differs, "changed"))
    return joined.select("id", status.alias("status")).where(F.col("status").isNotNull())


def product_report_payloads(tables: ShopTables, start, end, products, platforms="All", rows_per_block: int = 1000) -> DataFrame:
    """The product report as bounded sheet updates from row 2 on, every cell as text."""
    grid = product_report_grid(tables, start, end, products, platforms)
    return sheet.grid_payloads(grid.withColumn("place", F.col("row_no") - 1), "place", None, list(sheet.SHEET_COLUMNS), rows_per_block)


def product_report_remote_push(tables: ShopTables, start, end, products, client_factory, platforms="All",
                               rows_per_block: int = 1000, max_parallel: int = 4) -> DataFrame:
    """Send the product report to the spreadsheet service and return the sheet rows it accepted."""
    payloads = store.materialize(product_report_payloads(tables, start, end, products, platforms, rows_per_block), "payloads")
    return sheet.accepted_rows(sheet.push_payloads(payloads, client_factory, max_parallel=max_parallel))


def _std(spark, data_dir):
    return ShopTables.from_parquet(spark, data_dir), params.STANDARD_START, params.STANDARD_END


def run_product_order_sheet_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the synced sheet to a target table and returns it, read back."""
    tables, start, end = _std(spark, data_dir)
    result = product_order_sheet_sync(tables, start, end, params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)
    folder = new_work_dir(spark, "product-sheet")
    sheet.write_grid_table(result, folder)
    return sheet.read_grid_table(spark, folder)


def run_channel_order_sheet_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, start, end = _std(spark, data_dir)
    result = channel_order_sheet_sync(tables, start, end)
    folder = new_work_dir(spark, "channel-sheet")
    sheet.write_grid_table(result, folder)
    return sheet.read_grid_table(spark, folder)


def run_report_grid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_grid_payloads(*_std(spark, data_dir), rows_per_block=1000)


def run_report_row_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_row_addresses(*_std(spark, data_dir), params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)


def run_report_cell_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_cell_coercion(*_std(spark, data_dir), params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)


def run_report_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_file_export(*_std(spark, data_dir), new_work_dir(spark, "channel-csv"))


def run_sheet_stale_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_stale_cells(*_std(spark, data_dir), params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)


def run_report_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_version_diff(*_std(spark, data_dir), params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)


def run_product_report_remote_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends the standard product report to the offline client."""
    return product_report_remote_push(*_std(spark, data_dir), params.STANDARD_PRODUCTS, sheet.RecordingSheetClient, params.STANDARD_PLATFORMS)


def run_remote_sheet_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocks of the standard product report that the offline client accepted, with their rows."""
    rows = run_product_report_remote_push(spark, data_dir)
    return rows.groupBy("a1_range").agg(F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))


def run_product_report_sheet_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet after the standard product report was published to it."""
    folder = new_work_dir(spark, "published-sheet")
    sheet_writer.write_sheet(product_report_grid(*_std(spark, data_dir), params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS), folder)
    return sheet_writer.read_sheet(spark, folder)


def brand_sheets_grid(tables: ShopTables, start, end, platforms="All", brands: Sequence[str] = FORM_BRANDS) -> DataFrame:
    """``sheet, row_no, col_a .. col_f``: each brand's order report by note time from row 2 of the brand's sheet."""
    rows = brand_report_rows(tables, start, end, platforms, brands)
    numbered = address_rows(rows, [F.asc("brand"), F.asc_nulls_last("date_time"), F.asc("id")])
    # One row per brand.
    firsts = numbered.groupBy("brand").agg(F.min("sheet_row").alias("first"))
    cells = ["id", format_sheet_time("date_time"), platform_label("ord_category"), "phone_number", "name", "total_order"]
    cells = [(F.col(cell) if isinstance(cell, str) else cell).cast("string").alias(name) for cell, name in zip(cells, sheet.SHEET_COLUMNS)]
    return numbered.join(firsts, "brand").select(F.col("brand").alias("sheet"), (F.col("sheet_row") - F.col("first") + 2).alias("row_no"), *cells)


def run_brand_sheets_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brands' sheets after their standard reports were published together."""
    folder = new_work_dir(spark, "published-sheets")
    sheet_writer.write_sheets(brand_sheets_grid(*_std(spark, data_dir), params.STANDARD_PLATFORMS), folder, FORM_BRANDS)
    return sheet_writer.read_sheets(spark, folder, FORM_BRANDS).withColumnRenamed("sheet", "brand")


# Reference SQL of the standard runs.
_CODES = _sql.in_list(expand_platforms(params.STANDARD_PLATFORMS))
_PRODUCT_ROWS = f"""
  SELECT p.id, n.date_time, n.ord_category, a.phone_number, a.name, a.total_order,
         row_number() OVER (ORDER BY n.date_time ASC NULLS LAST, p.id ASC) + 1 AS sheet_row
  FROM posts p
  JOIN ({_sql.first_note(f"ord_category IN {_CODES}")}) n ON n.order_id = p.id
  JOIN ({_sql.attribute_pivot(REPORT_ATTRIBUTE_KEYS)}) a ON a.post_id = p.id
  WHERE {_sql.valid_order_where("p", params.STANDARD_START, params.STANDARD_END)}
    AND p.id IN (SELECT i.order_id FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
                 WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
                   AND m.meta_value IN {_sql.in_list(params.STANDARD_PRODUCTS)})
"""

_PRODUCT_GRID = f"""
  SELECT sheet_row AS row_no, CAST(id AS VARCHAR) AS col_a, {_sql.sheet_time("date_time")} AS col_b,
         {_sql.platform_case("ord_category")} AS col_c, phone_number AS col_d, name AS col_e, total_order AS col_f
  FROM ({_PRODUCT_ROWS}) r
"""

PRODUCT_REPORT_SHEET_COMMIT_SQL = _PRODUCT_GRID

_CHANNEL_GRID = f"""
  SELECT row_no + 1 AS row_no, CAST(id AS VARCHAR) AS col_a, create_time AS col_b, shop_sale AS col_c,
         phone_number AS col_d, name AS col_e, total_order AS col_f
  FROM ({CHANNEL_ORDER_REPORT_SQL}) r
"""


def _overlay_sql(grid: str) -> str:
    cells = ", ".join(f"CASE WHEN g.row_no IS NOT NULL THEN coalesce(g.{c}, s.{c}) ELSE s.{c} END AS {c}"
                      for c in sheet.SHEET_COLUMNS)
    return f"""
SELECT row_no, col_a, col_b, col_c, col_d, col_e, col_f FROM sheet_rows WHERE row_no < 2
UNION ALL
SELECT coalesce(g.row_no, s.row_no) AS row_no, {cells}
FROM (SELECT * FROM sheet_rows WHERE row_no >= 2) s FULL OUTER JOIN ({grid}) g ON g.row_no = s.row_no
"""


PRODUCT_ORDER_SHEET_SYNC_SQL = _overlay_sql(_PRODUCT_GRID)
CHANNEL_ORDER_SHEET_SYNC_SQL = _overlay_sql(_CHANNEL_GRID)

PRODUCT_REPORT_REMOTE_PUSH_SQL = f"""
WITH g AS ({_PRODUCT_GRID}), b AS (SELECT *, (row_no - 2) // 1000 AS block FROM g)
SELECT row_no, 'raw-data!A' || min(row_no) OVER (PARTITION BY block) || ':F' || max(row_no) OVER (PARTITION BY block) AS a1_range,
       col_a, col_b, col_c, col_d, col_e, col_f
FROM b
"""

REPORT_ROW_ADDRESSES_SQL = f"SELECT id, sheet_row FROM ({_PRODUCT_ROWS}) r"

REPORT_CELL_COERCION_SQL = f"""
SELECT id, date_trunc('second', date_time) AS create_ts, {_sql.platform_case("ord_category")} AS ord_category,
       phone_number, name, {_sql.plain_decimal("total_order")} AS total,
       total_order IS NOT NULL AND {_sql.plain_decimal("total_order")} IS NULL AS bad_total
FROM ({_PRODUCT_ROWS}) r
"""

REPORT_FILE_EXPORT_SQL = CHANNEL_ORDER_REPORT_SQL

SHEET_STALE_CELLS_SQL = f"""
WITH g AS ({_PRODUCT_GRID}),
old AS (
  SELECT row_no, c.sheet_column, c.old_value, c.name FROM sheet_rows,
  UNNEST([{{'sheet_column': 'A', 'old_value': col_a, 'name': 'col_a'}},
          {{'sheet_column': 'B', 'old_value': col_b, 'name': 'col_b'}},
          {{'sheet_column': 'C', 'old_value': col_c, 'name': 'col_c'}},
          {{'sheet_column': 'D', 'old_value': col_d, 'name': 'col_d'}},
          {{'sheet_column': 'E', 'old_value': col_e, 'name': 'col_e'}},
          {{'sheet_column': 'F', 'old_value': col_f, 'name': 'col_f'}}]) AS u(c)
  WHERE row_no >= 2 AND c.old_value IS NOT NULL
)
SELECT o.row_no, o.sheet_column, o.old_value,
       CASE WHEN g.row_no IS NULL THEN 'beyond_report' ELSE 'null_in_report' END AS reason
FROM old o LEFT JOIN g ON g.row_no = o.row_no
WHERE g.row_no IS NULL
   OR (CASE o.name WHEN 'col_a' THEN g.col_a WHEN 'col_b' THEN g.col_b WHEN 'col_c' THEN g.col_c
                   WHEN 'col_d' THEN g.col_d WHEN 'col_e' THEN g.col_e ELSE g.col_f END) IS NULL
"""

REPORT_VERSION_DIFF_SQL = f"""
WITH s AS (
  SELECT col_a AS id, col_b, col_c, col_d, col_e, col_f FROM (
    SELECT *, row_number() OVER (PARTITION BY col_a ORDER BY row_no) AS rn FROM sheet_rows
    WHERE row_no >= 2 AND col_a IS NOT NULL) WHERE rn = 1
), r AS (SELECT col_a AS id, col_b, col_c, col_d, col_e, col_f FROM ({_PRODUCT_GRID}) g)
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN s.id IS NULL THEN 'added' WHEN r.id IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM s FULL OUTER JOIN r ON s.id = r.id
WHERE s.id IS NULL OR r.id IS NULL
   OR s.col_b IS DISTINCT FROM r.col_b OR s.col_c IS DISTINCT FROM r.col_c OR s.col_d IS DISTINCT FROM r.col_d
   OR s.col_e IS DISTINCT FROM r.col_e OR s.col_f IS DISTINCT FROM r.col_f
"""

BRAND_SHEETS_PUBLISH_SQL = f"""
SELECT brand, 1 + row_number() OVER (PARTITION BY brand ORDER BY date_time ASC NULLS LAST, id) AS row_no,
       CAST(id AS VARCHAR) AS col_a, {_sql.sheet_time("date_time")} AS col_b, {_sql.platform_case("ord_category")} AS col_c,
       phone_number AS col_d, name AS col_e, total_order AS col_f
FROM ({BRAND_REPORT_ROWS_SQL}) r
"""
