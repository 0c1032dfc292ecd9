"""Raw table schemas and a typed loader for the project's input tables.

Every table is read with its declared schema, so a file whose columns do not
match fails at the scan instead of flowing on with the wrong types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INQUIRIES = _schema(
    ("id_guest_anon", S), ("id_listing_anon", S), ("ts_interaction_first", TS),
    ("ts_reply_at_first", TS), ("ts_accepted_at_first", TS), ("ts_booking_at", TS),
    ("ds_checkin_first", DT), ("ds_checkout_first", DT), ("m_guests", D),
    ("m_interactions", L), ("m_first_message_length_in_characters", D),
    ("contact_channel_first", S), ("guest_user_stage_first", S),
)
LISTINGS = _schema(("id_listing_anon", S), ("room_type", S),
                   ("listing_neighborhood", S), ("total_reviews", D))
GUESTS = _schema(("id_guest_anon", S), ("country", S), ("words_profile", L))
RENTAL_HOURS = _schema(
    ("station_id", L), ("date", S), ("rented_bike_count", L), ("hour", L),
    ("temperature_c", D), ("humidity_pct", D), ("wind_speed_ms", D),
    ("visibility_10m", D), ("dew_point_temperature_c", D), ("solar_radiation_mj_m2", D),
    ("rainfall_mm", D), ("snowfall_cm", D), ("seasons", S), ("holiday", S),
    ("functioning_day", S),
)
ARTICLES = _schema(("article_id", L), ("text", S), ("category", S))
ELIGIBILITY = _schema(("person_id", S), ("sponsor_name", S), ("date", DT),
                      ("elig_end_date", DT))
SPECIMENS = _schema(
    ("specimen_id", L), ("species", S), ("island", S), ("sex", S),
    ("bill_length_mm", D), ("bill_depth_mm", D), ("flipper_length_mm", D),
    ("body_mass_g", D), ("observed_on", DT),
)

SCHEMAS: dict[str, T.StructType] = {
    "inquiries": INQUIRIES, "listings": LISTINGS, "guests": GUESTS,
    "rental_hours": RENTAL_HOURS, "articles": ARTICLES, "eligibility": ELIGIBILITY,
    "specimens": SPECIMENS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(data_dir: str, name: str) -> str:
    """The table's path as a pattern, which a stream can read whether it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
