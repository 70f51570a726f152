"""Declared schemas of the project's tables and a typed Parquet reader.

Reading with a declared schema (instead of trusting the file) fixes the
column types every job relies on and lets the Parquet scan prune columns and
push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gannet.functions.calendar import parse_date, parse_timestamp
from gannet.functions.numeric import to_flag

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()

# Text that stands for a missing value in CSV files.
MISSING = ("", "NA", "NaN")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Retail: weekly sales per store and department, store attributes, store-week features.
    "stores": _schema(("Store", L), ("Type", S), ("Size", L)),
    "weekly_sales": _schema(("Store", L), ("Dept", L), ("Date", DATE), ("Weekly_Sales", D),
                            ("IsHoliday", B)),
    "store_features": _schema(("Store", L), ("Date", DATE), ("Temperature", D), ("Fuel_Price", D),
                              ("CPI", D), ("Unemployment", D), ("MarkDown1", D), ("MarkDown2", D),
                              ("MarkDown3", D), ("MarkDown4", D), ("MarkDown5", D), ("IsHoliday", B)),
    # Delivery: a marketplace's orders, items, reviews and parties.
    "shop_orders": _schema(("order_id", S), ("customer_id", S), ("order_status", S),
                           ("order_purchase_timestamp", TS), ("order_approved_at", TS),
                           ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
                           ("order_estimated_delivery_date", TS)),
    "order_items": _schema(("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
                           ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "order_reviews": _schema(("review_id", S), ("order_id", S), ("review_score", I),
                             ("review_comment_title", S), ("review_comment_message", S),
                             ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "customers": _schema(("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
                         ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S),
                       ("seller_state", S)),
    "products": _schema(("product_id", S), ("product_category_name", S), ("product_photos_qty", L),
                        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
                        ("product_width_cm", D)),
    "geolocation": _schema(("geolocation_zip_code_prefix", L), ("geolocation_lat", D),
                           ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
    # Attendance: registration submissions and the clock log.
    "user_signups": _schema(("signup_id", L), ("name", S), ("email", S), ("role", S),
                            ("submitted_at", TS)),
    "attendance_logs": _schema(("id", L), ("user_id", L), ("log_type", S), ("timestamp", TS)),
    # Game and chat: what players' browsers sent, and messages with the service's raw answers.
    "game_log": _schema(("event_id", L), ("sent_at", TS), ("client_id", L), ("action", S), ("name", S), ("room_id", L)),
    "chat_log": _schema(("message_id", L), ("chat_id", L), ("sent_at", TS), ("message", S), ("status", I), ("body", S)),
    # Shared tables used by the event, sample and text jobs.
    "events": _schema(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D),
                      ("props", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
    "benchmark": _schema(("item_id", L), ("text", S)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             name: str | None = None, line_sep: str | None = None) -> DataFrame:
    """Header CSV to a typed table.

    Fields may be quoted, with quotes inside them doubled, and then hold
    commas, quotes, backslashes and line breaks, which are returned as written.
    A record may thus span lines, so each file is read by one task: split a
    large export into many files.

    Header names are trimmed (and a leading byte-order mark dropped), then
    matched to the schema (``schema``, or the declared schema of table
    ``name``) by name; columns the schema lacks are dropped.  Empty fields,
    ``NA`` and ``NaN`` are missing values.  A time that can't be read becomes
    null and its row stays; text that is not a valid number or date is an error.
    ``line_sep`` reads files with unusual line ends (for example ``"\\r"``).
    """
    if schema is None and name is not None:
        schema = SCHEMAS[name]
    reader = (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
              .option("quote", '"').option("escape", '"'))
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.csv(path)
    raw = raw.toDF(*[c.replace("\ufeff", "").strip() for c in raw.columns])
    if schema is None:
        return raw
    return raw.select(*[_typed(c.name, c.dataType).alias(c.name) for c in schema.fields])


def _typed(name: str, dtype: T.DataType) -> Column:
    text = F.when(~F.col(name).isin(*MISSING), F.col(name))
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    if isinstance(dtype, T.BooleanType):
        return to_flag(text)
    return text.cast(dtype)


class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, root).weekly_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
