"""Declared schemas of the raw input tables.

Jobs read with these schemas instead of inferring types, so a file that drifts from
the agreed layout fails at the scan rather than producing silently different columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FLIGHT_SURVEY = _schema(
    ("row_id", LongType()),
    ("satisfaction", DoubleType()),
    ("airline_status", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("price_sensitivity", IntegerType()),
    ("year_of_first_flight", IntegerType()),
    ("no_of_flights_pa", IntegerType()),
    ("type_of_travel", StringType()),
    ("travel_class", StringType()),
    ("shopping_amount_at_airport", DoubleType()),
    ("eating_and_drinking_at_airport", DoubleType()),
    ("airline_name", StringType()),
    ("day_of_month", IntegerType()),
    ("flight_date", DateType()),
    ("origin_city", StringType()),
    ("origin_state", StringType()),
    ("destination_city", StringType()),
    ("destination_state", StringType()),
    ("departure_delay_minutes", DoubleType()),
    ("arrival_delay_minutes", DoubleType()),
    ("flight_cancelled", StringType()),
    ("flight_time_minutes", DoubleType()),
    ("flight_distance", DoubleType()),
    ("arrival_delay_greater_5_mins", StringType()),
    ("comments", StringType()),
    ("received_at", TimestampType()),
)

COACH_PAY = _schema(
    ("school", StringType()),
    ("conference", StringType()),
    ("coach", StringType()),
    ("school_pay", StringType()),
    ("total_pay", StringType()),
    ("bonus", StringType()),
    ("bonus_paid", StringType()),
    ("assistant_pay", StringType()),
    ("buyout", StringType()),
    ("stadium_size", LongType()),
    ("guru_rank", IntegerType()),
    ("oppo_rank", IntegerType()),
    ("win_pct", DoubleType()),
    ("stud_ath", DoubleType()),
    ("grad_succ_rate", DoubleType()),
)

SPEECH_LABELS = [
    "party_num",
    "winner",
    "sentiment",
    "incumbent_candidate",
    "incumbent_party",
    "unemployment",
    "gdp",
    "inflation",
    "satisfaction",
    "real_income_growth",
    "pres_approval",
    "income_tax",
    "djia_volume",
    "cpi",
    "cci_index",
]

# The first eight labels are always present; the last seven may be missing.
COMPLETE_SPEECH_LABELS = SPEECH_LABELS[:8]

SPEECH_TEXT_PIECES = [f"text_{i:02d}" for i in range(1, 25)]

SPEECHES = _schema(
    ("id", LongType()),
    ("speaker", StringType()),
    ("speech_year", IntegerType()),
    *[(label, IntegerType()) for label in SPEECH_LABELS],
    ("title", StringType()),
    *[(piece, StringType()) for piece in SPEECH_TEXT_PIECES],
)

STATE_CODES = _schema(("code", StringType()), ("name", StringType()))

GEO_RESPONSES = _schema(("address", StringType()), ("body", StringType()))

STATE_OUTLINES = _schema(
    ("region", StringType()),
    ("vertex", IntegerType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
)

TABLES = {
    "flight_survey": FLIGHT_SURVEY,
    "coach_pay": COACH_PAY,
    "speeches": SPEECHES,
    "state_codes": STATE_CODES,
    "geo_responses": GEO_RESPONSES,
    "state_outlines": STATE_OUTLINES,
}
