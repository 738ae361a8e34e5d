"""Declared schemas of the raw input tables.

Reading with these instead of inferring types keeps every job's column types
fixed whatever the file holds, and lets the Parquet reader prune columns.
"""

from pyspark.sql import types as T

SAMPLE_METADATA = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("sample_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("system_type", T.StringType()),
    T.StructField("location_lat", T.DoubleType()),
    T.StructField("location_lng", T.DoubleType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("yield_location", T.StringType()),
])

BACTERIA_COUNTS = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("n", T.LongType()),
])

COUNT_MATRICES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TRIP_COLUMNS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecode_id", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pu_location_id", T.IntegerType()),
    T.StructField("do_location_id", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
])

TRIP_FILES = T.StructType(TRIP_COLUMNS.fields + [
    T.StructField("file_name", T.StringType()),
    T.StructField("file_row", T.LongType()),
])

TRIP_STORE = T.StructType(TRIP_COLUMNS.fields + [
    T.StructField("batch_index", T.LongType()),
])

DURATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

RIDE_LOG = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("avg_duration_prev_7days", T.DoubleType()),
    T.StructField("HPCP", T.DoubleType()),
    T.StructField("dow", T.LongType()),
    T.StructField("is_registered", T.BooleanType()),
    T.StructField("has_trace", T.BooleanType()),
    T.StructField("duration", T.DoubleType()),
])

PEOPLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
])

SHOP_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("registration_date", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_amount", T.StringType()),
    T.StructField("status", T.StringType()),
])

SHOP_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.StringType()),
])

PLANT_YIELDS = T.StructType([
    T.StructField("plant_id", T.LongType()),
    T.StructField("sample_type", T.StringType()),
    T.StructField("system_type", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("yield", T.DoubleType()),
])

BY_TABLE = {
    "sample_metadata": SAMPLE_METADATA,
    "bacteria_counts": BACTERIA_COUNTS,
    "count_matrices": COUNT_MATRICES,
    "trip_files": TRIP_FILES,
    "trip_redeliveries": TRIP_FILES,
    "trip_store": TRIP_STORE,
    "plant_yields": PLANT_YIELDS,
    "duration_requests": DURATION_REQUESTS,
    "ride_log": RIDE_LOG,
    "people": PEOPLE,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_products": SHOP_PRODUCTS,
}
