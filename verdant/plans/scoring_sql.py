"""The request and ride encoding queries restated as DuckDB SQL (DuckDB's own JSON parser)."""

_BODY = """b AS (
  SELECT request_id, received_at, source,
         CASE WHEN json_valid(trim(body, ' ' || chr(9) || chr(10) || chr(13)))
               AND json_type(trim(body, ' ' || chr(9) || chr(10) || chr(13))) = 'OBJECT'
              THEN CAST(trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS JSON) END AS j
  FROM duration_requests)"""

_NUM = ("'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'")


def _number(f: str) -> str:
    t = f"json_type(j, '$.{f}')"
    s = f"trim(json_extract_string(j, '$.{f}'))"
    return (f"CASE WHEN {t} IN ({_NUM}) THEN CAST(json_extract(j, '$.{f}') AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _weekday() -> str:
    t = "json_type(j, '$.dow')"
    d = "CAST(json_extract(j, '$.dow') AS DOUBLE)"
    s = "json_extract_string(j, '$.dow')"
    return (f"CASE WHEN {t} IN ({_NUM}) AND {d} = floor({d}) THEN {d} "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS DOUBLE) END")


def _flag(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') = 'BOOLEAN' THEN CAST(json_extract(j, '$.{f}') AS BOOLEAN) END"


def _code(f: str, value: str, ok: str) -> str:
    t = f"json_type(j, '$.{f}')"
    return (f"CASE WHEN {t} IS NULL THEN '{f}:missing' WHEN {t} = 'NULL' THEN '{f}:null' "
            f"WHEN ({value}) IS NULL THEN '{f}:type' WHEN NOT ({ok}) THEN '{f}:range' END")


_V = {
    "avg_duration_prev_7days": (_number("avg_duration_prev_7days"), "v >= 0"),
    "HPCP": (_number("HPCP"), "v >= 0"),
    "dow": (_weekday(), "v BETWEEN 0 AND 6"),
    "is_registered": (_flag("is_registered"), "true"),
    "has_trace": (_flag("has_trace"), "true"),
}

_CODES = ", ".join(_code(f, v, ok.replace("v", f"({v})") if ok != "true" else ok)
                   for f, (v, ok) in _V.items())

_VALIDATED = f"""{_BODY},
v AS (
  SELECT request_id, received_at, j,
         CASE WHEN j IS NULL THEN ['body:malformed']
              ELSE list_filter([{_CODES}], lambda x: x IS NOT NULL) END AS errors
  FROM b),
s AS (
  SELECT *, CASE WHEN len(list_filter(errors, lambda x: NOT ends_with(x, ':missing'))) > 0 THEN 'invalid'
                 WHEN len(errors) > 0 THEN 'incomplete' ELSE 'valid' END AS status
  FROM v)"""

VALIDATE_REQUESTS = f"WITH {_VALIDATED}\nSELECT request_id, received_at, status, errors FROM s"

REJECTED_REQUEST_REASONS = f"""
WITH {_VALIDATED}
SELECT reason, count(*) AS rows FROM (SELECT unnest(errors) AS reason FROM s) GROUP BY reason"""


def _accepted(f: str) -> str:
    v, ok = _V[f]
    cond = ok.replace("v", f"({v})") if ok != "true" else "true"
    return f"CASE WHEN ({v}) IS NOT NULL AND {cond} THEN ({v}) END"


PARSE_REQUEST_JSON = f"""
WITH {_BODY}
SELECT request_id, received_at, j IS NOT NULL AS json_ok,
       {_accepted('avg_duration_prev_7days')} AS avg_duration_prev_7days,
       {_accepted('HPCP')} AS HPCP,
       CAST({_accepted('dow')} AS BIGINT) AS dow,
       {_accepted('is_registered')} AS is_registered,
       {_accepted('has_trace')} AS has_trace
FROM b"""

ENCODE_REQUESTS = f"""
WITH {_VALIDATED}
SELECT request_id, {_V['avg_duration_prev_7days'][0]} AS avg_duration_prev_7days,
       {_V['HPCP'][0]} AS HPCP,
       CAST({_V['is_registered'][0]} AS INTEGER) AS is_registered,
       CAST({_V['has_trace'][0]} AS INTEGER) AS has_trace,
       sin(2 * pi() * ({_V['dow'][0]}) / 7) AS dow_sin,
       cos(2 * pi() * ({_V['dow'][0]}) / 7) AS dow_cos
FROM s WHERE status = 'valid'"""

WEEKDAY_CYCLE_ENCODING = """
SELECT ride_id, sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos FROM ride_log"""

FLAG_TO_INT = """
SELECT ride_id, CAST(is_registered AS INTEGER) AS is_registered, CAST(has_trace AS INTEGER) AS has_trace
FROM ride_log"""

_FIELD_NAMES = ("avg_duration_prev_7days", "HPCP", "dow", "is_registered", "has_trace")


def _long(values: dict[str, str]) -> str:
    pairs = ", ".join(f"struct_pack(feature := '{f}', value := CAST({v} AS DOUBLE))" for f, v in values.items())
    return f"unnest([{pairs}], recursive := true)"


REQUEST_DRIFT_REPORT = f"""
WITH {_VALIDATED},
r AS (SELECT CAST(date_trunc('week', received_at) AS DATE) AS week_start,
             {_long({f: f"({_V[f][0]})" for f in _FIELD_NAMES})} FROM s WHERE status = 'valid'),
t AS (SELECT {_long({f: f for f in _FIELD_NAMES})} FROM ride_log
      WHERE {" AND ".join(f"{f} IS NOT NULL" for f in _FIELD_NAMES)}
        AND ('0x' || substr(md5('78239:' || ride_id), 1, 8))::UBIGINT >= 1288490188.8),
w AS (SELECT week_start, feature, count(*) AS requests, avg(value) AS request_mean FROM r GROUP BY ALL),
k AS (SELECT feature, count(*) AS rides, avg(value) AS training_mean FROM t GROUP BY ALL),
x AS (SELECT week_start, feature, value, 1 AS asked, 0 AS known FROM r
      UNION ALL SELECT week_start, feature, value, 0, 1 FROM w JOIN t USING (feature)),
c AS (SELECT week_start, feature, sum(sum(asked)) OVER upto AS asked, sum(sum(known)) OVER upto AS known
      FROM x GROUP BY week_start, feature, value
      WINDOW upto AS (PARTITION BY week_start, feature ORDER BY value))
SELECT week_start, feature, requests, request_mean, training_mean,
       max(abs(asked / requests - known / rides)) AS distance
FROM w LEFT JOIN k USING (feature) JOIN c USING (week_start, feature) GROUP BY ALL"""
