"""Jobs over the change-data feed, which holds each row before and after a change.

order_status_history
    How long each order stayed in each status.
order_status_sequences
    Orders that went through given statuses, one after another, within a given time.
report_refresh_latency
    How long changes waited until a report refresh made them current.
channel_report_gaps
    The sheet ranges that differ from the last refresh, so only those are sent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.filters import to_timestamp_bound
from orderlens.operators.ordering import address_rows
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.plans.reports import CHANNEL_ORDER_REPORT_SQL, channel_order_report
from orderlens.sources.sheet import DEFAULT_SHEET
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables


def _state(values: str) -> Column:
    """Whether the order exists and its status, from the values of its post."""
    return F.struct(F.col(values).isNotNull().alias("exists"), F.col(f"{values}.post_status").alias("post_status"))


def order_status_history(tables: ShopTables) -> DataFrame:
    """One row per order and unbroken period with one status, numbered in order.

    ``valid_from`` and ``valid_to`` are NULL where the feed shows no beginning
    or end.  A repeated event changes no status, so repeats need no removal.
    """
    changes = tables.row_changes.where(
        (F.col("source_table") == "posts")
        & (F.when(F.col("after").isNotNull(), F.col("after.post_type")).otherwise(F.col("before.post_type")) == "shop_order"))
    by_event = Window.partitionBy("order_id").orderBy("event_id")
    steps = (changes.select("order_id", "event_id", "arrived_at", _state("before").alias("before"), _state("after").alias("after"))
             .withColumn("first", F.row_number().over(by_event) == 1)
             .withColumn("earlier", F.when(F.col("first"), F.col("before")).otherwise(F.lag("after").over(by_event))))
    # The state before the first change opens the sequence; after it, only changes of state count.
    opening = F.when(F.col("first"), F.struct(F.lit(0).alias("step"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                                              F.col("before").alias("state")))
    change = F.when(~F.col("earlier").eqNullSafe(F.col("after")),
                    F.struct(F.lit(1).alias("step"), F.col("arrived_at").alias("valid_from"), F.col("after").alias("state")))
    states = steps.select("order_id", "event_id", F.explode(F.array_compact(F.array(opening, change))).alias("s")) \
        .select("order_id", "event_id", "s.*")
    by_step = Window.partitionBy("order_id").orderBy("event_id", "step")
    periods = (states.withColumn("valid_to", F.lead("valid_from").over(by_step))
               .withColumn("period", F.count_if("state.exists").over(by_step.rowsBetween(Window.unboundedPreceding, 0)))
               .where("state.exists")
               .select("order_id", "period", "state.post_status", "valid_from", "valid_to"))
    never = F.lit(None).cast("timestamp_ntz")
    unchanged = (tables.posts.where(F.col("post_type") == "shop_order").select(F.col("id").alias("order_id"), "post_status")
                 .join(changes.select("order_id").distinct(), "order_id", "left_anti")
                 .select("order_id", F.lit(1).cast("bigint").alias("period"), "post_status",
                         never.alias("valid_from"), never.alias("valid_to")))
    return periods.unionByName(unchanged)


def order_status_sequences(periods: DataFrame, sequence: Sequence[str], within: dt.timedelta) -> DataFrame:
    """``order_id, period, started_at, reached_at``, one row for each run of successive periods of
    :func:`order_status_history` whose statuses equal ``sequence``.

    The last status must begin at most ``within`` after the first, whose beginning must be known.
    Runs may overlap; a time without the order breaks them.
    """
    if len(sequence) < 2:
        raise ValueError("a sequence has two or more statuses")
    by_period = Window.partitionBy("order_id").orderBy("period")
    matches = F.col("post_status") == sequence[0]
    for step, status in enumerate(sequence[1:], 1):
        follows = F.lead("valid_from", step).over(by_period) == (F.col("valid_to") if step == 1 else F.lead("valid_to", step - 1).over(by_period))
        matches = matches & follows & (F.lead("post_status", step).over(by_period) == status)
    # Statuses outside the sequence still separate its periods, so nothing is filtered before.
    runs = periods.select("order_id", "period", F.col("valid_from").alias("started_at"),
                          F.lead("valid_from", len(sequence) - 1).over(by_period).alias("reached_at"), matches.alias("matches"))
    return runs.where(F.col("matches") & (F.col("reached_at") <= F.col("started_at") + F.lit(within))).drop("matches")


def _aligned_blocks(refreshes: DataFrame) -> DataFrame:
    """Each refresh's event range cut into blocks ``(level, block)`` of 2^level aligned ids.

    A range of n ids needs at most two blocks a level, so about 2 log2(n).
    """
    ranged = refreshes.where(F.col("first_event_id") <= F.col("last_event_id"))
    top = F.floor(F.log2(F.col("last_event_id") - F.col("first_event_id") + 1)).cast("int") + 1
    levels = ranged.select("refresh_id", "finished_at", "first_event_id", "last_event_id",
                           F.explode(F.sequence(F.lit(0), top)).alias("level"))
    # The whole blocks of this level inside the range: from `lo` up to, not including, `hi`.
    levels = (levels.withColumn("lo", F.expr("-shiftright(-first_event_id, level)"))
              .withColumn("hi", F.expr("shiftright(last_event_id + 1, level)")).where("lo < hi"))
    # An odd end has no partner to form a block of the next level with.
    left, right = F.when(F.expr("lo & 1 = 1"), F.col("lo")), F.when(F.expr("hi & 1 = 1"), F.col("hi") - 1)
    return levels.select("refresh_id", "finished_at", "level", F.explode(F.array_compact(F.array(left, right))).alias("block"))


def report_refresh_latency(tables: ShopTables) -> DataFrame:
    """Per refresh, the changes it was the first to make current and their waiting
    times; one row without a refresh counts the changes that none has read.

    Event ranges may overlap, so this is a range join.  Ranges are cut into
    aligned blocks and changes look up the block of each size they lie in:
    equal keys, one row a block, and no pairs of changes and refreshes.
    """
    done = tables.report_refreshes.where((F.col("outcome") == "ok") & F.col("finished_at").isNotNull())
    first = F.min(F.struct("finished_at", "refresh_id")).alias("refresh")
    blocks = materialize(_aligned_blocks(done).groupBy("level", "block").agg(first), "refresh-blocks")
    # At most one level for each bit of an id.
    levels = sorted(row["level"] for row in blocks.select("level").distinct().collect())
    wanted = F.array(*[F.lit(level) for level in levels]).cast("array<int>")
    lookups = (tables.row_changes.select("event_id", "arrived_at", F.explode_outer(wanted).alias("level"))
               .withColumn("block", F.expr("shiftright(event_id, level)")))
    # Repeated events fold into one here too.
    changes = (lookups.join(blocks, ["level", "block"], "left").groupBy("event_id")
               .agg(F.min("arrived_at").alias("arrived_at"), F.min("refresh").alias("refresh")))
    seconds = F.expr("CAST(CAST(refresh.finished_at - arrived_at AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    return (changes.select("refresh.refresh_id", "refresh.finished_at", seconds.alias("seconds"))
            .groupBy("refresh_id", "finished_at")
            .agg(F.count(F.lit(1)).alias("changes"), F.avg("seconds").cast("double").alias("mean_seconds"),
                 F.max("seconds").cast("double").alias("max_seconds")))


# The key of the changed row in the feed, and the columns of each table that reports read.
_ROW_KEYS = {"posts": "order_id", "postmeta": "meta_id", "order_notes": "note_id"}
_ROW_COLUMNS = {
    "posts": {"id": "order_id", "post_type": "before.post_type", "post_status": "before.post_status",
              "post_date": "before.post_date"},
    "postmeta": {"meta_id": "meta_id", "post_id": "order_id", "meta_key": "before.meta_key",
                 "meta_value": "before.meta_value"},
    "order_notes": {"note_id": "note_id", "order_id": "order_id", "date_time": "before.date_time",
                    "ord_category": "before.ord_category"},
}


def tables_as_of(tables: ShopTables, time) -> ShopTables:
    """Posts, attributes and notes as they stood at ``time``, with the columns the reports read.

    A row changed since then gets its values before the first such change.
    """
    later = tables.row_changes.where(F.col("arrived_at") > F.lit(to_timestamp_bound(time, "time")))
    result = tables
    for name, columns in _ROW_COLUMNS.items():
        row_id, key = _ROW_KEYS[name], next(iter(columns))
        first = (later.where((F.col("source_table") == name) & F.col(row_id).isNotNull()).groupBy(F.col(row_id).alias("_row"))
                 .agg(F.min_by(F.struct("order_id", "meta_id", "note_id", "before"), "event_id").alias("_first")))
        first = materialize(first, f"changed-{name}")
        earlier = first.select("_first.*").where(F.col("before").isNotNull()) \
            .select(*[F.col(source).alias(column) for column, source in columns.items()])
        now = tables.table(name).select(*columns)
        kept = now.join(first.select("_row"), now[key] == F.col("_row"), "left_anti")
        result = result.with_table(name, kept.unionByName(earlier))
    return result


def channel_report_gaps(tables: ShopTables, start, end, previous) -> DataFrame:
    """Runs of adjacent sheet rows whose channel report cells changed since ``previous``."""
    cells = ("id", "create_time", "shop_sale", "phone_number", "name", "total_order")
    new = channel_order_report(tables, start, end).select("row_no", F.struct(*cells).alias("new"))
    old = channel_order_report(tables_as_of(tables, previous), start, end).select("row_no", F.struct(*cells).alias("old"))
    changed = (new.join(old, "row_no", "full").where(~F.col("new").eqNullSafe(F.col("old")))
               .select((F.col("row_no") + 1).alias("sheet_row")))
    # Along a run, the sheet row and the position among changed rows grow together.
    placed = address_rows(changed, [F.col("sheet_row").asc()], first_row=1, column="position")
    runs = (placed.groupBy(F.col("sheet_row") - F.col("position"))
            .agg(F.min("sheet_row").alias("first_row"), F.max("sheet_row").alias("last_row")))
    return runs.select("first_row", "last_row",
                       F.format_string(f"{DEFAULT_SHEET}!A%d:F%d", "first_row", "last_row").alias("a1_range"))


def run_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_history(ShopTables.from_parquet(spark, data_dir))


def run_order_status_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that waited for payment, were put on hold and then completed, all within two days."""
    return order_status_sequences(order_status_history(ShopTables.from_parquet(spark, data_dir)), params.STANDARD_SEQUENCE, dt.timedelta(days=2))


def run_report_refresh_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_refresh_latency(ShopTables.from_parquet(spark, data_dir))


def run_channel_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_report_gaps(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START, params.STANDARD_END,
                               params.STANDARD_PREVIOUS)


# Reference SQL of the standard runs.
ORDER_STATUS_HISTORY_SQL = """
WITH c AS (
  SELECT DISTINCT order_id, event_id, arrived_at, before IS NOT NULL AS had, before.post_status AS old_status,
         after IS NOT NULL AS has, after.post_status AS new_status
  FROM row_changes
  WHERE source_table = 'posts' AND CASE WHEN after IS NULL THEN before.post_type ELSE after.post_type END = 'shop_order'
), points AS (
  SELECT order_id, event_id, arrived_at AS t, has AS present, new_status AS status FROM c
  UNION ALL
  SELECT order_id, -1, NULL, arg_min(had, event_id), arg_min(struct_pack(s := old_status), event_id).s FROM c GROUP BY order_id
), marked AS (
  SELECT *, row_number() OVER w = 1 OR present <> lag(present) OVER w OR status IS DISTINCT FROM lag(status) OVER w AS begins
  FROM points WINDOW w AS (PARTITION BY order_id ORDER BY event_id)
), periods AS (
  SELECT *, lead(t) OVER (PARTITION BY order_id ORDER BY event_id) AS until FROM marked WHERE begins
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY event_id) AS period, status AS post_status,
       t AS valid_from, until AS valid_to
FROM periods WHERE present
UNION ALL
SELECT id, 1, post_status, NULL, NULL FROM posts WHERE post_type = 'shop_order' AND id NOT IN (SELECT order_id FROM c)
"""

ORDER_STATUS_SEQUENCES_SQL = f"""
WITH periods AS ({ORDER_STATUS_HISTORY_SQL})
SELECT a.order_id, a.period, a.valid_from AS started_at, c.valid_from AS reached_at
FROM periods a
JOIN periods b ON b.order_id = a.order_id AND b.period = a.period + 1 AND b.valid_from = a.valid_to
JOIN periods c ON c.order_id = a.order_id AND c.period = a.period + 2 AND c.valid_from = b.valid_to
WHERE [a.post_status, b.post_status, c.post_status] = {list(params.STANDARD_SEQUENCE)} AND c.valid_from <= a.valid_from + INTERVAL 2 DAY
"""

REPORT_REFRESH_LATENCY_SQL = """
WITH c AS (SELECT DISTINCT event_id, arrived_at FROM row_changes),
covered AS (
  SELECT c.event_id, c.arrived_at, r.refresh_id, r.finished_at,
         row_number() OVER (PARTITION BY c.event_id ORDER BY r.finished_at, r.refresh_id) AS place
  FROM c LEFT JOIN (SELECT * FROM report_refreshes WHERE outcome = 'ok' AND finished_at IS NOT NULL) r
    ON c.event_id BETWEEN r.first_event_id AND r.last_event_id
)
SELECT refresh_id, finished_at, count(*) AS changes, avg(epoch_us(finished_at) - epoch_us(arrived_at)) / 1e6 AS mean_seconds,
       max(epoch_us(finished_at) - epoch_us(arrived_at)) / 1e6 AS max_seconds
FROM covered WHERE place = 1 GROUP BY 1, 2
"""


def _table_as_of_sql(name: str) -> str:
    columns, key = _ROW_COLUMNS[name], _ROW_KEYS[name]
    own = next(iter(columns))
    changed = (f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY event_id) AS place FROM row_changes "
               f"WHERE source_table = '{name}' AND {key} IS NOT NULL AND arrived_at > {_sql.ts(params.STANDARD_PREVIOUS)}")
    return (f"SELECT {', '.join(columns)} FROM main.{name} WHERE {own} NOT IN (SELECT {key} FROM ({changed})) UNION ALL "
            f"SELECT {', '.join(columns.values())} FROM ({changed}) WHERE place = 1 AND before IS NOT NULL")


CHANNEL_REPORT_GAPS_SQL = f"""
WITH new_report AS ({CHANNEL_ORDER_REPORT_SQL}),
old_report AS (
  WITH {", ".join(f"{name} AS ({_table_as_of_sql(name)})" for name in _ROW_COLUMNS)}
  SELECT * FROM ({CHANNEL_ORDER_REPORT_SQL})
), changed AS (
  SELECT row_no + 1 AS r FROM (
    (SELECT * FROM new_report EXCEPT SELECT * FROM old_report) UNION (SELECT * FROM old_report EXCEPT SELECT * FROM new_report))
  GROUP BY row_no
), placed AS (SELECT r, r - row_number() OVER (ORDER BY r) AS run FROM changed)
SELECT min(r) AS first_row, max(r) AS last_row, 'raw-data!A' || min(r) || ':F' || max(r) AS a1_range FROM placed GROUP BY run
"""
