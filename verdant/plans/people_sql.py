"""The people queries restated as DuckDB SQL."""

PEOPLE_NAMED = "SELECT id, name, age FROM people WHERE name = 'Alva'"

REPLACE_PEOPLE_TABLE = "SELECT id, name, age FROM people"

PEOPLE_LOAD_AND_QUERY = PEOPLE_NAMED

PEOPLE_AGE_RANK = """
SELECT id, name, age,
       row_number() OVER (PARTITION BY name ORDER BY age DESC NULLS FIRST, id) AS rno
FROM people"""

PEOPLE_TOP_RANKED = f"""
WITH r AS ({PEOPLE_AGE_RANK})
SELECT id, name, age, rno,
       CAST(row_number() OVER (ORDER BY rno, name NULLS LAST, id) AS INTEGER) AS order_pos
FROM r ORDER BY rno, name NULLS LAST, id LIMIT 50"""

PEOPLE_MEDIAN_AGE = "SELECT name, quantile_cont(age, 0.5) AS perc50_age FROM people GROUP BY name"
