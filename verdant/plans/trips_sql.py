"""The trip queries restated as DuckDB SQL over trip_files and trip_store."""

_COLS = ("trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
         "trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, "
         "payment_type, fare_amount, tip_amount, tolls_amount, total_amount, "
         "congestion_surcharge, airport_fee")

# File month from the name trips_YYYY-MM_NNN.parquet, and the months 1, 2, ... of
# 2023 that have files, up to the first month without one.
_FILES = """f AS (
  SELECT *, tpep_pickup_datetime AS p,
         CAST(regexp_extract(file_name, '^trips_([0-9]{4})-([0-9]{2})_', 1) AS INTEGER) AS fy,
         CAST(regexp_extract(file_name, '^trips_([0-9]{4})-([0-9]{2})_', 2) AS INTEGER) AS fm
  FROM trip_files),
gap AS (SELECT min(g) AS g FROM range(1, 14) t(g)
        WHERE g NOT IN (SELECT fm FROM f WHERE fy = 2023)),
loaded AS (SELECT t.g AS m FROM range(1, 13) t(g), gap WHERE t.g < gap.g),
inc AS (SELECT * FROM f WHERE fy = 2023 AND fm IN (SELECT m FROM loaded))"""

_IN_LOADED = "(p IS NOT NULL AND year(p) = 2023 AND month(p) IN (SELECT m FROM loaded))"

READ_TRIP_FILES = "SELECT * FROM trip_files"

FIRST_ROWS_PER_FILE = "SELECT * FROM trip_files WHERE file_row < 5"

PICKUP_YEAR_MONTH = """
SELECT file_name, file_row, trip_id, year(tpep_pickup_datetime) AS yy,
       month(tpep_pickup_datetime) AS mm
FROM trip_files"""

STRAY_TRIP_AUDIT = f"""
WITH {_FILES}
SELECT file_name, file_row, trip_id, tpep_pickup_datetime, fy AS file_yy, fm AS file_mm,
       CASE WHEN p IS NULL THEN 'null_pickup'
            WHEN year(p) * 12 + month(p) < fy * 12 + fm THEN 'before_file_month'
            ELSE 'after_file_month' END AS reason
FROM f WHERE p IS NULL OR year(p) * 12 + month(p) <> fy * 12 + fm"""

TRIP_BATCH_INDEX = f"""
WITH {_FILES}
SELECT file_name, file_row, trip_id, fy AS batch_yy, fm AS batch_mm,
       row_number() OVER (PARTITION BY fy, fm ORDER BY file_name, file_row) - 1 AS batch_index
FROM f"""

TRIPS_OF_YEAR = """
SELECT * FROM trip_store
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01'"""

MONTHLY_TRIP_COUNTS = f"""
SELECT year(tpep_pickup_datetime) AS yy, month(tpep_pickup_datetime) AS mm, count(*) AS records
FROM ({TRIPS_OF_YEAR}) GROUP BY 1, 2 ORDER BY 1, 2"""

SCAN_AVAILABLE_MONTHS = f"""
WITH {_FILES}
SELECT file_name, fy AS yy, fm AS mm, count(*) AS rows FROM inc GROUP BY 1, 2, 3"""

DELETE_TRIP_MONTH = """
SELECT * FROM trip_store
WHERE tpep_pickup_datetime IS NULL
   OR NOT (year(tpep_pickup_datetime) = 2023 AND month(tpep_pickup_datetime) = 3)"""

APPEND_TRIPS = f"""
SELECT {_COLS}, 'store' AS origin, batch_index FROM trip_store
UNION ALL
SELECT {_COLS}, 'file', NULL FROM trip_files WHERE file_name LIKE 'trips_2023-01_%'"""

LOAD_MONTH_SAMPLE = f"""
SELECT {_COLS} FROM trip_files
WHERE file_name LIKE 'trips_2023-08_%' AND file_row < 10
  AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01'"""

# keep mode: the store outside the loaded months, plus incoming lines, less
# those dated in a loaded month later than their own file's month.
_KEPT_ONCE = f"""
once AS (
  SELECT {_COLS}, tpep_pickup_datetime AS p FROM trip_store
  WHERE NOT {_IN_LOADED.replace('p ', 'tpep_pickup_datetime ').replace('(p)', '(tpep_pickup_datetime)')}
  UNION ALL
  SELECT {_COLS}, p FROM inc WHERE NOT ({_IN_LOADED} AND month(p) > fm))"""

_KEPT_TWICE = f"""
twice AS (
  SELECT * FROM once WHERE NOT {_IN_LOADED}
  UNION ALL
  SELECT {_COLS}, p FROM inc WHERE NOT ({_IN_LOADED} AND month(p) > fm))"""

_STRICT = f"""
strict AS (
  SELECT {_COLS}, tpep_pickup_datetime AS p FROM trip_store
  WHERE NOT {_IN_LOADED.replace('p ', 'tpep_pickup_datetime ').replace('(p)', '(tpep_pickup_datetime)')}
  UNION ALL
  SELECT {_COLS}, p FROM inc WHERE p IS NOT NULL AND year(p) = fy AND month(p) = fm)"""


def _counts(rel: str) -> str:
    return (f"SELECT year(p) AS yy, month(p) AS mm, count(*) AS records FROM {rel} "
            f"WHERE year(p) = 2023 GROUP BY 1, 2 ORDER BY 1, 2")


RELOAD_YEAR = f"WITH {_FILES}, {_KEPT_ONCE}\n{_counts('once')}"

RELOAD_YEAR_RERUN = f"WITH {_FILES}, {_KEPT_ONCE}, {_KEPT_TWICE}\n{_counts('twice')}"

RELOAD_YEAR_STRICT = f"WITH {_FILES}, {_STRICT}\n{_counts('strict')}"

RELOAD_YEAR_RESUME = f"WITH {_FILES}, {_STRICT}\nSELECT {_COLS} FROM strict"

RELOAD_YEAR_PREVIEW = f"""
WITH {_FILES}, {_KEPT_ONCE},
b AS (SELECT year(tpep_pickup_datetime) AS yy, month(tpep_pickup_datetime) AS mm, count(*) AS n
      FROM trip_store GROUP BY 1, 2),
a AS (SELECT year(p) AS yy, month(p) AS mm, count(*) AS n FROM once GROUP BY 1, 2)
SELECT coalesce(b.yy, a.yy) AS yy, coalesce(b.mm, a.mm) AS mm,
       coalesce(b.n, 0) AS records_before, coalesce(a.n, 0) AS records_after
FROM b FULL OUTER JOIN a ON b.yy IS NOT DISTINCT FROM a.yy AND b.mm IS NOT DISTINCT FROM a.mm
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)"""

_VALUES = "list_sort(list(DISTINCT {{'v': {c}}}) FILTER (side = '{side}'))"
_CHANGED = ", ".join(
    f"CASE WHEN {_VALUES.format(c=c, side='old')} IS DISTINCT FROM {_VALUES.format(c=c, side='new')} THEN '{c}' END"
    for c in _COLS.replace(" ", "").split(",") if c != "trip_id")

REDELIVERY_CHANGES = f"""
WITH v AS (
  SELECT 'old' AS side, file_name, {_COLS} FROM trip_files
  WHERE file_name IN (SELECT file_name FROM trip_redeliveries)
  UNION ALL SELECT 'new', file_name, {_COLS} FROM trip_redeliveries),
t AS (
  SELECT file_name, trip_id, count(*) FILTER (side = 'old') AS old_lines, count(*) FILTER (side = 'new') AS new_lines,
         list_sort(list(row({_COLS})) FILTER (side = 'old')) AS old_rows,
         list_sort(list(row({_COLS})) FILTER (side = 'new')) AS new_rows, [{_CHANGED}] AS changed
  FROM v GROUP BY file_name, trip_id)
SELECT file_name, trip_id,
       CASE WHEN old_lines = 0 THEN 'added' WHEN new_lines = 0 THEN 'withdrawn' ELSE 'changed' END AS change,
       old_lines, new_lines,
       CASE WHEN old_lines = 0 OR new_lines = 0 THEN [] ELSE list_filter(changed, lambda c: c IS NOT NULL) END AS changed_columns
FROM t WHERE old_rows IS DISTINCT FROM new_rows"""
