"""Order jobs and reports over the change feed (``order_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.config import DEFAULT_REPORT_DAY
from shoppulse.functions import text as T
from shoppulse.operators import orders as O
from shoppulse.plans.keyed_table import KeyedTable
from shoppulse.session import run_dir
from shoppulse.sources import changes as C
from shoppulse.sources.tables import read_table

ORDER_OUTPUT = config.ORDER_COLUMNS + ["create_date", "create_hour"]


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change-feed columns the order jobs read."""
    return read_table(spark, base_dir, "order_changes",
                      ["entry_id", "database", "table_name", "entry_type", "op", "rows"])


def order_table(spark: SparkSession, root: str) -> KeyedTable:
    """The order table: key ``id``, latest change wins, partitioned by create date.

    An order whose latest insert has an unreadable create_time is stored as a
    tombstone (``rejected``), so an older readable version does not show.  An order that
    is inserted again on another day leaves a tombstone in the old one, so each day can
    be read on its own.
    """
    return KeyedTable(spark, root, keys=["id"], order_cols=["entry_id", "row_index"],
                      keep="last", partition_col="create_date", sort_within=["id"],
                      tombstone_col="rejected")


def order_state_table(spark: SparkSession, root: str) -> KeyedTable:
    """Current order state: key ``id``; the last change (a delete as a tombstone) wins."""
    return KeyedTable(spark, root, keys=["id"], order_cols=["entry_id", "row_index"],
                      keep="last", tombstone_col="deleted")


def valid_and_rejected(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders with a readable create_time, and the others with a reason."""
    ok = T.create_time_valid(F.col("create_time"))
    rejects = enriched.where(~ok).select(
        "id", "entry_id", "create_time",
        F.lit("create_time is not yyyy-MM-dd HH:mm:ss").alias("reason"))
    return enriched.where(ok), rejects


def parse_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """New orders typed: the quoted amount read as a decimal."""
    orders = O.decode(O.new_orders(feed(spark, base_dir)))
    return orders.select("id", "user_id", "province_id", "order_status", "create_time",
                         "total_amount")


def order_date_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create date and hour of each new order, read from its text as written."""
    orders = O.new_orders(feed(spark, base_dir), ["create_time"]).select(
        "id", C.image_field("create_time").alias("create_time"))
    return orders.select("id", T.create_date(F.col("create_time")).alias("create_date"),
                         T.create_hour(F.col("create_time")).alias("create_hour"))


def order_mask_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masked consignee phone of each new order."""
    orders = O.new_orders(feed(spark, base_dir), ["consignee_tel"])
    return orders.select("id", T.mask_phone(C.image_field("consignee_tel")).alias("consignee_tel"))


def first_order_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each new order flagged when it is its buyer's first."""
    return O.first_order_flags(feed(spark, base_dir))


def order_amount_total(spark: SparkSession, base_dir: str,
                       day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Summed amount of the orders created on ``day``, any status."""
    return O.amount_total(O.dated_orders(feed(spark, base_dir)), day)


def order_amount_hourly(spark: SparkSession, base_dir: str,
                        day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """A day's order amounts by hour of creation."""
    return O.amount_hourly(O.dated_orders(feed(spark, base_dir)), day)


def merge_order_changes(table: KeyedTable, changes: DataFrame, batch_id: int | str) -> None:
    """Merge one batch of change entries into the order-state table.

    Rows are stored as ``(id, entry_id, row_index, op)`` plus the columns the
    state exposes; the reader keeps each id's last change and drops deletes.
    Re-applying the same entries rewrites the same batch folder.
    """
    latest = O.latest_change(O.change_log(changes))
    rows = latest.select(
        "id", "entry_id", "row_index", F.col("op").eqNullSafe("DELETE").alias("deleted"),
        C.image_field("order_status").alias("order_status"),
        C.image_field("user_id").alias("user_id"),
        C.image_field("operate_time").alias("operate_time"),
        C.image_field("total_amount").alias("total_amount"),
        C.image_field("create_time").alias("create_time"))
    table.write_batch(rows, batch_id, reduce=False)


def read_order_state(table: KeyedTable) -> DataFrame:
    """Current state of every order present in the table."""
    return table.read().select("id", "order_status", "user_id", "operate_time",
                               T.amount(F.col("total_amount")).alias("total_amount"),
                               F.col("entry_id").alias("last_entry_id"))


def entry_batches(entries: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split entries into ``n_batches`` consecutive ranges of ``entry_id``."""
    low, high = entries.agg(F.min("entry_id"), F.max("entry_id")).first()
    if low is None:
        return [entries]
    width = (high - low) // n_batches + 1
    return [entries.where((F.col("entry_id") >= low + i * width)
                          & (F.col("entry_id") < low + (i + 1) * width)) for i in range(n_batches)]


def merged_order_state(spark: SparkSession, base_dir: str, n_batches: int = 3,
                       root: str | None = None) -> KeyedTable:
    """Merge the change feed into an order-state table, batch by batch, and return it."""
    table = order_state_table(spark, root or run_dir(spark, "order-state"))
    for i, batch in enumerate(entry_batches(feed(spark, base_dir), n_batches)):
        merge_order_changes(table, batch, i)
    return table


def order_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders per create date and status, with their summed amount.

    Built from the merged order state, so updates move an order to its new
    status and deleted orders drop out; orders without a readable create_time
    are left out.
    """
    state = merged_order_state(spark, base_dir).read()
    live = state.where(T.create_time_valid(F.col("create_time")))
    return (live.groupBy(T.create_date(F.col("create_time")).alias("create_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(T.amount(F.col("total_amount"))).cast("decimal(16,2)").alias("order_amount")))


def order_state_merge(spark: SparkSession, base_dir: str, n_batches: int = 3,
                      root: str | None = None) -> DataFrame:
    """Merge the change feed, in entry order and in batches, into current order state."""
    return read_order_state(merged_order_state(spark, base_dir, n_batches, root))


def status_change_table(spark: SparkSession, root: str) -> KeyedTable:
    """Every status an order was given, one row a change, however often it is applied."""
    return KeyedTable(spark, root, keys=["id", "entry_id", "row_index"], order_cols=["executed_ms"])


def order_status_history(spark: SparkSession, base_dir: str, n_batches: int = 3,
                         root: str | None = None) -> DataFrame:
    """The periods in which each order had one status, from the feed applied in batches."""
    table = status_change_table(spark, root or run_dir(spark, "order-status"))
    entries = read_table(spark, base_dir, "order_changes", [
        "entry_id", "database", "table_name", "entry_type", "op", "executed_ms", "rows"])
    for i, batch in enumerate(entry_batches(entries, n_batches)):
        changes = O.change_log(batch, ("executed_ms",)).where(
            F.col("op").isin("INSERT", "UPDATE", "DELETE"))
        table.write_batch(changes.select("id", "entry_id", "row_index", "op", "executed_ms",
                                         C.image_field("order_status").alias("order_status")), i)
    return O.status_periods(table.read())


def _one_day_each(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """``orders`` with tombstones that leave each order visible on one day only.

    A stored older version on another day gets a tombstone there; an order that is
    older than a stored version becomes one.
    """
    version, new = F.struct("entry_id", "row_index"), F.struct("new.entry_id", "new.row_index")
    met = stored.select("id", "create_date", version.alias("version")).join(
        orders.select("id", "entry_id", "row_index", F.col("create_date").alias("day")).alias("new"),
        "id")
    left_behind = (met.where((F.col("version") < new) & ~F.col("create_date").eqNullSafe(F.col("day")))
                   .select("id", "create_date", "new.entry_id", "new.row_index",
                           F.lit(True).alias("rejected")).distinct())
    outdated = met.where(F.col("version") > new).select("id", F.lit(True).alias("outdated")).distinct()
    current = (orders.join(outdated, "id", "left")
               .withColumn("rejected", F.col("rejected") | F.coalesce("outdated", F.lit(False)))
               .drop("outdated"))
    return current.unionByName(left_behind, allowMissingColumns=True)


def store_order_rows(table: KeyedTable, rows: DataFrame, batch_id: int | str) -> DataFrame:
    """Upsert inserted rows (``entry_id, row_index, image``) into the order table.

    Returns the rejects: orders whose create_time cannot be read, which are tombstones in
    the table, and rows without an id.  Stored versions are looked up in the range of the
    batch's ids only, by which the files are sorted.
    """
    enriched = O.enrich(O.decode(C.latest_per_order(rows)))
    _, rejects = valid_and_rejected(enriched)
    nameless = rows.where(C.image_field("id").isNull()).select(
        F.lit(None).cast("string").alias("id"), "entry_id",
        C.image_field("create_time").alias("create_time"), F.lit("no id").alias("reason"))
    orders = enriched.withColumn("rejected", ~T.create_time_valid(F.col("create_time"))).select(
        "entry_id", "row_index", *ORDER_OUTPUT, "rejected")
    if table.exists():
        ids = orders.agg(F.min("id"), F.max("id")).first()
        orders = _one_day_each(orders, table.stored(
            exclude_batch=batch_id, where=F.col("id").between(ids[0], ids[1])))
    table.write_batch(orders, batch_id, reduce=False)
    return rejects.union(nameless.dropDuplicates(["entry_id", "create_time"]))


def store_orders(table: KeyedTable, changes: DataFrame, batch_id: int | str) -> DataFrame:
    """Upsert one batch of new orders from the change feed; return the rejects."""
    return store_order_rows(table, C.order_inserts(changes), batch_id)


def order_audit(records: DataFrame, table: KeyedTable) -> DataFrame:
    """What became of every record of the new-order topic, per create date.

    ``records`` are ``entry_id, row_index, image``.  Of the records of one order the table
    keeps the last, stored or rejected; the others are superseded.  Records without an id are
    rejected.
    """
    kept = table.read(include_tombstones=True).select(
        "id", "entry_id", "row_index", "rejected", "total_amount", F.lit(True).alias("is_last"))
    dated = records.select("entry_id", "row_index", C.image_field("id").alias("id"),
                           T.create_date(C.image_field("create_time")).alias("create_date"))
    fate = (F.when(F.col("id").isNull(), "rejected").when(F.col("is_last").isNull(), "superseded")
            .when(F.col("rejected"), "rejected").otherwise("stored"))
    judged = dated.join(kept, ["id", "entry_id", "row_index"], "left").withColumn("fate", fate)
    return judged.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("published"),
        *[F.count_if(F.col("fate") == name).alias(name)
          for name in ("superseded", "rejected", "stored")],
        F.sum(F.when(F.col("fate") == "stored", F.col("total_amount"))).cast("decimal(38,2)")
        .alias("stored_amount"))


# -- expected results as DuckDB SQL over the same tables, used by the tests ------

# Inserted order_info rows, one per distinct entry and row, with their image.
ORDER_INSERT_ROWS_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM order_changes
           WHERE database = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'order_info'
             AND op = 'INSERT')
SELECT entry_id, i - 1 AS row_index, rows[i] AS image FROM e, range(1, len(rows) + 1) t(i)
"""

# The latest inserted image per order id.
NEW_ORDERS_SQL = f"""
WITH r AS ({ORDER_INSERT_ROWS_SQL}),
k AS (SELECT *, image['id'] AS id,
             row_number() OVER (PARTITION BY image['id'] ORDER BY entry_id DESC, row_index DESC) AS rn
      FROM r WHERE image['id'] IS NOT NULL)
SELECT id, entry_id, row_index, image FROM k WHERE rn = 1
"""

CREATE_TIME_OK = (r"(regexp_full_match(image['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')"
                  r" AND try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL)")

PARSED_ORDERS_SQL = f"""
SELECT id, image['user_id'] AS user_id, image['province_id'] AS province_id,
       image['order_status'] AS order_status, image['create_time'] AS create_time,
       TRY_CAST(NULLIF(image['total_amount'], '') AS DECIMAL(16,2)) AS total_amount
FROM ({NEW_ORDERS_SQL})
"""

ORDER_DATE_HOUR_SQL = f"""
SELECT id,
       CASE WHEN {CREATE_TIME_OK} THEN CAST(substr(image['create_time'], 1, 10) AS DATE) END
         AS create_date,
       CASE WHEN {CREATE_TIME_OK} THEN substr(image['create_time'], 12, 2) END AS create_hour
FROM ({NEW_ORDERS_SQL})
"""

MASKED_PHONES_SQL = f"""
SELECT id, CASE WHEN image['consignee_tel'] IS NULL THEN NULL
                ELSE substr(image['consignee_tel'], 1, 4) || '*******' END AS consignee_tel
FROM ({NEW_ORDERS_SQL})
"""

FIRST_ORDER_FLAGS_SQL = f"""
WITH o AS (SELECT id, image['user_id'] AS user_id, image['create_time'] AS create_time
           FROM ({NEW_ORDERS_SQL})
           WHERE {CREATE_TIME_OK} AND image['user_id'] IS NOT NULL AND image['user_id'] <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY create_time,
                                   TRY_CAST(id AS DECIMAL(38,0)) NULLS FIRST, id) AS rn FROM o)
SELECT id, user_id, rn = 1 AS is_first FROM r
"""

DATED_ORDERS_SQL = f"""
SELECT id, CAST(substr(image['create_time'], 1, 10) AS DATE) AS create_date,
       substr(image['create_time'], 12, 2) AS create_hour,
       TRY_CAST(NULLIF(image['total_amount'], '') AS DECIMAL(16,2)) AS total_amount
FROM ({NEW_ORDERS_SQL}) WHERE {CREATE_TIME_OK}
"""

ORDER_AMOUNT_TOTAL_SQL = f"""
SELECT CAST(sum(total_amount) AS DECIMAL(16,2)) AS order_amount
FROM ({DATED_ORDERS_SQL}) WHERE create_date = DATE '2025-03-05'
"""

ORDER_AMOUNT_HOURLY_SQL = f"""
SELECT create_hour, CAST(sum(total_amount) AS DECIMAL(16,2)) AS order_amount
FROM ({DATED_ORDERS_SQL}) WHERE create_date = DATE '2025-03-05' GROUP BY create_hour
"""

ORDER_STATE_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM order_changes
           WHERE database = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'order_info'),
r AS (SELECT entry_id, i - 1 AS row_index, op, rows[i] AS image
      FROM e, range(1, len(rows) + 1) t(i)),
k AS (SELECT *, image['id'] AS id,
             row_number() OVER (PARTITION BY image['id'] ORDER BY entry_id DESC, row_index DESC) AS rn
      FROM r WHERE image['id'] IS NOT NULL)
SELECT id, image['order_status'] AS order_status, image['user_id'] AS user_id,
       image['operate_time'] AS operate_time,
       TRY_CAST(NULLIF(image['total_amount'], '') AS DECIMAL(16,2)) AS total_amount,
       entry_id AS last_entry_id
FROM k WHERE rn = 1 AND op IS DISTINCT FROM 'DELETE'
"""

STORED_ORDERS_SQL = f"""
SELECT id, CAST(substr(image['create_time'], 1, 10) AS DATE) AS create_date,
       substr(image['create_time'], 12, 2) AS create_hour,
       TRY_CAST(NULLIF(image['total_amount'], '') AS DECIMAL(16,2)) AS total_amount,
       CASE WHEN image['consignee_tel'] IS NULL THEN NULL
            ELSE substr(image['consignee_tel'], 1, 4) || '*******' END AS consignee_tel,
       image['order_status'] AS order_status
FROM ({NEW_ORDERS_SQL}) WHERE {CREATE_TIME_OK}
"""

ENRICHED_ORDERS_SQL = f"""
SELECT id, image['province_id'] AS province_id, image['consignee'] AS consignee,
       image['order_comment'] AS order_comment,
       CASE WHEN image['consignee_tel'] IS NULL THEN NULL
            ELSE substr(image['consignee_tel'], 1, 4) || '*******' END AS consignee_tel,
       image['order_status'] AS order_status, image['payment_way'] AS payment_way,
       image['user_id'] AS user_id, image['img_url'] AS img_url,
       TRY_CAST(NULLIF(image['total_amount'], '') AS DECIMAL(16,2)) AS total_amount,
       image['expire_time'] AS expire_time, image['delivery_address'] AS delivery_address,
       image['create_time'] AS create_time, image['operate_time'] AS operate_time,
       image['tracking_no'] AS tracking_no, image['parent_order_id'] AS parent_order_id,
       image['out_trade_no'] AS out_trade_no, image['trade_body'] AS trade_body,
       CAST(substr(image['create_time'], 1, 10) AS DATE) AS create_date,
       substr(image['create_time'], 12, 2) AS create_hour
FROM ({NEW_ORDERS_SQL}) WHERE {CREATE_TIME_OK}
"""

HOURLY_ORDER_TOTALS_SQL = f"""
SELECT create_date, create_hour, count(DISTINCT id) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(16,2)) AS order_amount
FROM ({DATED_ORDERS_SQL}) GROUP BY create_date, create_hour
"""

ORDER_STATUS_DAILY_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM order_changes
           WHERE database = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'order_info'),
r AS (SELECT entry_id, i - 1 AS row_index, op, rows[i] AS image
      FROM e, range(1, len(rows) + 1) t(i)),
k AS (SELECT *, row_number() OVER (PARTITION BY image['id'] ORDER BY entry_id DESC, row_index DESC) AS rn
      FROM r WHERE image['id'] IS NOT NULL)
SELECT CAST(substr(image['create_time'], 1, 10) AS DATE) AS create_date,
       image['order_status'] AS order_status, count(*) AS orders,
       CAST(sum(TRY_CAST(NULLIF(image['total_amount'], '') AS DECIMAL(16,2))) AS DECIMAL(16,2))
         AS order_amount
FROM k WHERE rn = 1 AND op IS DISTINCT FROM 'DELETE'
  AND regexp_full_match(image['create_time'], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""
