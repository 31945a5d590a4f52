"""Column names and schemas for the trip feed and its derived tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pu_location_id", "do_location_id")

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
WALL_TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_types(schema: StructType, **columns: DataType) -> StructType:
    return schema_of(**({field.name: field.dataType for field in schema} | columns))


# The raw trip table. It has no primary key, and all columns are nullable.
RAW_SCHEMA = schema_of(
    vendor_id=INT,
    tpep_pickup_datetime=WALL_TIME,
    tpep_dropoff_datetime=WALL_TIME,
    trip_period=TEXT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    rate_code_id=INT,
    store_and_fwd_flag=TEXT,
    pu_location_id=INT,
    do_location_id=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

# The staging table stores fares as integers, so scheduled loads lose the cents.
STAGING_SCHEMA = _with_types(RAW_SCHEMA, fare_amount=INT)

# SCD Type 2 history: one row per trip version, with the timestamps of the deliveries that added and removed it.
HISTORY_SCHEMA = _with_types(RAW_SCHEMA, valid_from=WALL_TIME, valid_to=WALL_TIME)

# The union of the monthly files, with the month of each row's source file.
SOURCE_SCHEMA = schema_of(
    vendorid=LONG,
    tpep_pickup_datetime=WALL_TIME,
    tpep_dropoff_datetime=WALL_TIME,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=TEXT,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    file_month=TEXT,
)
FILE_COLUMNS = tuple(name for name in SOURCE_SCHEMA.names if name != "file_month")

# Redeliveries of a month use different numeric types and include a delivery timestamp.
DELIVERY_SCHEMA = _with_types(
    SOURCE_SCHEMA,
    vendorid=INT,
    passenger_count=LONG,
    ratecodeid=LONG,
    payment_type=DOUBLE,
    delivered_at=WALL_TIME,
)

# The itemized charges that should add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def summary_schema(date_type: DataType, count_type: DataType = INT) -> StructType:
    """Build the schema for the daily and monthly summary tables, which differ only in the type of ``date``."""
    return schema_of(
        date=date_type,
        num_trips=count_type,
        total_duration=DOUBLE,
        avg_duration=DOUBLE,
        total_passenger=count_type,
        avg_passenger=DOUBLE,
        total_fares=DOUBLE,
        avg_fares=DOUBLE,
        count_tips=count_type,
        total_tips=DOUBLE,
        avg_tips=DOUBLE,
        total_surcharges=DOUBLE,
        most_payment_type=INT,
        count_to_airport=count_type,
        total_airport_fee=DOUBLE,
    )
