"""The labelling queries restated as DuckDB SQL over the raw tables.

They state what each labelling query returns in a second, independent
engine; the tests compare both. Views carry the raw table names.
"""

# The yield rule: separators ';' and '_' become ',', the text before the first
# ',' is trimmed of white space and read when it is a plain finite decimal.
_TOKEN = ("regexp_replace(split_part(translate(yield_location, ';_', ',,'), ',', 1), "
          "'^\\s+|\\s+$', '', 'g')")
YIELD = (f"CASE WHEN regexp_full_match({_TOKEN}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"AND isfinite(TRY_CAST({_TOKEN} AS DOUBLE)) THEN TRY_CAST({_TOKEN} AS DOUBLE) END")

_WITH_YIELD = f"WITH y AS (SELECT *, {YIELD} AS yield FROM sample_metadata)"

_GROUPS = """g AS (
  SELECT sample_type, system_type, customer_type, count(*) AS rows,
         CASE WHEN count(yield) = count(*) THEN quantile_cont(yield, 0.8) END AS thr
  FROM y
  WHERE sample_type IS NOT NULL AND system_type IS NOT NULL AND customer_type IS NOT NULL
  GROUP BY sample_type, system_type, customer_type)"""

_JOINED = """j AS (
  SELECT y.*, g.thr AS group_threshold
  FROM y LEFT JOIN g
    ON y.sample_type = g.sample_type AND y.system_type = g.system_type
   AND y.customer_type = g.customer_type),
o AS (SELECT quantile_cont(yield, 0.8) AS q FROM y)"""

READ_SAMPLE_METADATA = "SELECT * FROM sample_metadata"

METADATA_PROJECTION = """
SELECT sample_id, sample_type, system_type, customer_type, yield_location AS yield_text
FROM sample_metadata"""

NORMALIZE_YIELD_DELIMITERS = """
SELECT sample_id, translate(yield_location, ';_', ',,') AS yield_location FROM sample_metadata"""

PARSE_YIELD = f"""
{_WITH_YIELD}
SELECT sample_id, yield_location, yield, yield IS NOT NULL AS parsed FROM y"""

YIELD_GLOBAL_QUANTILES = f"""
{_WITH_YIELD}
SELECT quantile_cont(yield, 0.5) AS q50, quantile_cont(yield, 0.8) AS q80,
       quantile_cont(yield, 0.9) AS q90
FROM y"""

YIELD_GROUP_QUANTILES = f"""
{_WITH_YIELD}, {_GROUPS}
SELECT sample_type, system_type, customer_type, rows, thr AS yield_threshold FROM g"""

JOIN_GROUP_THRESHOLDS = f"""
{_WITH_YIELD}, {_GROUPS}, {_JOINED}
SELECT sample_id, sample_type, system_type, customer_type, yield, group_threshold FROM j"""

FILL_GROUP_THRESHOLDS = f"""
{_WITH_YIELD}, {_GROUPS}, {_JOINED}
SELECT sample_id, yield, group_threshold, coalesce(group_threshold, o.q) AS yield_threshold
FROM j, o"""

THRESHOLD_FLAGS = f"""
{_WITH_YIELD}, {_GROUPS}, {_JOINED}
SELECT sample_id, yield, coalesce(group_threshold, o.q) AS yield_threshold,
       CASE WHEN yield >= coalesce(group_threshold, o.q) THEN 1 ELSE 0 END AS yield_category
FROM j, o"""

LABEL_SAMPLES = f"""
{_WITH_YIELD}, {_GROUPS}, {_JOINED}
SELECT sample_id, sample_type, customer_id, system_type, location_lat, location_lng, customer_type,
       translate(yield_location, ';_', ',,') AS yield_location, yield,
       coalesce(group_threshold, o.q) AS yield_threshold,
       CASE WHEN yield >= coalesce(group_threshold, o.q) THEN 1 ELSE 0 END AS yield_category
FROM j, o"""

SAMPLE_KEY_VIOLATIONS = """
SELECT sample_id, sum(c) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS c FROM sample_metadata GROUP BY ALL)
GROUP BY sample_id HAVING sum(c) >= 2 OR sample_id IS NULL"""

EXACT_GROUP_QUANTILES_WIDE = """
SELECT sample_type, system_type, customer_type, count(*) AS rows,
       CASE WHEN count(*) = count(yield) FILTER (NOT isnan(yield))
            THEN quantile_cont(yield, 0.8) END AS yield_threshold
FROM plant_yields
WHERE sample_type IS NOT NULL AND system_type IS NOT NULL AND customer_type IS NOT NULL
GROUP BY ALL
"""
