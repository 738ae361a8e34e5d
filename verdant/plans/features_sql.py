"""The count-matrix and feature-table queries restated as DuckDB SQL."""

from verdant.plans.labelling_sql import LABEL_SAMPLES

BACTERIAL_FEATURES = "SELECT sample_id, feature, n FROM bacteria_counts WHERE starts_with(feature, 'BACT_')"

COUNT_CELL_VIOLATIONS = """
WITH p AS (SELECT sample_id, feature, count(*) AS cells, count(n) AS filled
           FROM bacteria_counts GROUP BY sample_id, feature)
SELECT sample_id, feature, 'null_count' AS problem, cells FROM p WHERE filled < cells
UNION ALL
SELECT sample_id, feature, 'repeated_pair', cells FROM p WHERE cells >= 2"""

PIVOT_COUNTS = """
WITH p AS (SELECT sample_id, feature,
                  CASE WHEN count(*) = 1 AND count(n) = 1 THEN max(n) END AS v
           FROM bacteria_counts GROUP BY sample_id, feature),
s AS (SELECT DISTINCT sample_id FROM bacteria_counts),
f AS (SELECT DISTINCT feature FROM bacteria_counts)
SELECT s.sample_id,
       map_from_entries(list(struct_pack(k := f.feature,
                                         v := CASE WHEN p.feature IS NULL THEN 0 ELSE p.v END)
                        ORDER BY f.feature)) AS counts
FROM s CROSS JOIN f
LEFT JOIN p ON p.sample_id = s.sample_id AND p.feature = f.feature
GROUP BY s.sample_id"""

_FEATURE_TABLE = f"""
lab AS ({LABEL_SAMPLES}),
ver AS (SELECT sample_id, count(*) AS versions FROM (SELECT DISTINCT * FROM sample_metadata)
        GROUP BY sample_id),
lab1 AS (SELECT sample_id, any_value(yield) AS yield, any_value(yield_category) AS yield_category
         FROM lab GROUP BY sample_id),
bact AS (SELECT * FROM bacteria_counts WHERE starts_with(feature, 'BACT_')),
pairs AS (SELECT sample_id, feature, count(*) AS cells, count(n) AS filled, max(n) AS v
          FROM bact GROUP BY sample_id, feature),
vocab AS (SELECT DISTINCT feature FROM bact),
keep AS (
  SELECT l.sample_id, l.yield, l.yield_category FROM lab1 l JOIN ver USING (sample_id)
  WHERE ver.versions = 1 AND l.yield IS NOT NULL
    AND l.sample_id IN (SELECT sample_id FROM bacteria_counts)
    AND l.sample_id NOT IN (SELECT sample_id FROM pairs WHERE cells > 1 OR filled < cells)),
ft AS (
  SELECT k.sample_id, k.yield, k.yield_category, f.feature, coalesce(p.v, 0) AS n
  FROM keep k CROSS JOIN vocab f
  LEFT JOIN pairs p ON p.sample_id = k.sample_id AND p.feature = f.feature),
split AS (
  SELECT DISTINCT sample_id,
         ('0x' || substr(md5('78239:' || sample_id), 1, 8))::UBIGINT < 1288490188.8 AS is_test
  FROM keep)"""

BUILD_FEATURE_TABLE = f"""
WITH {_FEATURE_TABLE}
SELECT sample_id, yield, yield_category,
       map_from_entries(list(struct_pack(k := feature, v := n) ORDER BY feature)) AS counts
FROM ft GROUP BY sample_id, yield, yield_category"""

TRAIN_TEST_ASSIGNMENT = f"""
WITH {_FEATURE_TABLE}
SELECT sample_id, is_test FROM split"""

STANDARDIZE_FEATURES = f"""
WITH {_FEATURE_TABLE},
stats AS (SELECT feature, avg(n) AS mean,
                 CASE WHEN stddev_pop(n) = 0 THEN 1.0 ELSE stddev_pop(n) END AS sd
          FROM ft JOIN split USING (sample_id) WHERE NOT is_test GROUP BY feature)
SELECT sample_id, feature, (n - mean) / sd AS z FROM ft JOIN stats USING (feature)"""

SPECIES_PAIR_YIELDS = f"""
WITH {_FEATURE_TABLE},
present AS (SELECT sample_id, feature, yield FROM ft WHERE n > 0),
one AS (SELECT feature, count(*) AS n, sum(yield) AS y FROM present GROUP BY feature),
two AS (SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, sum(a.yield) AS y
        FROM present a JOIN present b ON a.sample_id = b.sample_id AND a.feature < b.feature
        GROUP BY ALL)
SELECT feature_a, feature_b, two.n AS both_samples, a.n - two.n AS a_only_samples,
       b.n - two.n AS b_only_samples, two.y / two.n AS both_yield,
       CASE WHEN a.n > two.n THEN (a.y - two.y) / (a.n - two.n) END AS a_only_yield,
       CASE WHEN b.n > two.n THEN (b.y - two.y) / (b.n - two.n) END AS b_only_yield
FROM two JOIN one a ON a.feature = feature_a JOIN one b ON b.feature = feature_b"""
