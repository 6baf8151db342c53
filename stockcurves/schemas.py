"""Table schemas and data model constants.

A *curve* is one week of a time series, stored as an array of minutes ``x`` and an array of values
``y``. Each ``(x, y)`` pair is a *knot*. The *menu* maps each product at each location to its
inventory curve and the location's consumption curve (its demand *profile*).
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK
MINUTES_PER_DAY = MINUTES_PER_HOUR * HOURS_PER_DAY
MINUTES_PER_WEEK = MINUTES_PER_DAY * DAYS_PER_WEEK
LAST_MINUTE = MINUTES_PER_WEEK - 1

# The two curve_type values used in scoring.
INVENTORY = "inventory"
CONSUMPTION = "consumption_profile"

# Minimum availability ratio or score that counts as good service.
GOOD_SERVICE_THRESHOLD = 0.75

INVENTORY_ID = "inventory_curve_id"
PROFILE_ID = "consumption_profile_curve_id"

LOCATION_WEEK = ["location", "week_start"]
SHELF = ["location", "product"]
SHELF_WEEK = ["location", "product", "week_start"]
CURVE_KEY = ["curve_id", "curve_type"]
MENU_ENTRY = ["location", "product", INVENTORY_ID, PROFILE_ID]

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable ``columns``, appended to the fields of ``base`` if provided."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


MENU = build_schema(
    menu_date=STRING,
    location=STRING,
    product=STRING,
    inventory_curve_id=LONG,
    consumption_profile_curve_id=LONG,
)
CURVES = build_schema(
    curve_id=LONG,
    curve_type=STRING,
    week_start=DATE,
    x=ArrayType(INT),
    y=ArrayType(DOUBLE),
)
TEXT_CURVES = build_schema(
    curve_id=LONG, curve_type=STRING, week_start=STRING, x=STRING, y=STRING
)
DELIVERIES = build_schema(
    delivery_id=LONG,
    delivered_at=TIMESTAMP_NTZ,
    curve_id=LONG,
    curve_type=STRING,
    week_start=STRING,
    x=STRING,
    y=STRING,
)
READINGS = build_schema(
    reading_id=LONG,
    location=STRING,
    product=STRING,
    read_at=TIMESTAMP_NTZ,
    units=INT,
    received_at=TIMESTAMP_NTZ,
)
PURCHASES = build_schema(
    purchase_id=LONG,
    location=STRING,
    product=STRING,
    bought_at=TIMESTAMP_NTZ,
    quantity=INT,
    badge_id=LONG,
    received_at=TIMESTAMP_NTZ,
)
PRODUCTS = build_schema(product=STRING, category=STRING, price_cents=INT)
SITES = build_schema(location=STRING, region=STRING, site_kind=STRING, headcount=INT)
CAPACITIES = build_schema(location=STRING, product=STRING, capacity=INT)
SHELF_LIVES = build_schema(product=STRING, life_hours=INT)
RESTOCK_TERMS = build_schema(
    location=STRING, visit_cents=INT, unit_cents=INT, shelf_budget_cents=INT
)
ORDERS = build_schema(
    order_id=LONG,
    plan=STRING,
    location=STRING,
    product=STRING,
    week_start=DATE,
    minute=INT,
    quantity=INT,
)
MEMBER_VISITS = build_schema(
    visit_id=LONG,
    member_id=LONG,
    location=STRING,
    visited_at=TIMESTAMP_NTZ,
    product=STRING,
)
SCORES = build_schema(location=STRING, week_start=DATE, score=DOUBLE)
TEXT_SCORES = build_schema(location=STRING, week_start=STRING, score=DOUBLE)
SCORE_HISTORY = build_schema(
    location=STRING,
    week_start=DATE,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    score=DOUBLE,
)
