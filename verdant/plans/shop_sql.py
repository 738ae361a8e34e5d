"""The shop loading queries restated as DuckDB SQL over the raw shop tables."""


def _date_ok(c: str) -> str:
    return (f"({c} IS NULL OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL))")


def _ts_ok(c: str) -> str:
    return (f"({c} IS NULL OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL))")


def _dec_form(c: str) -> str:
    return f"regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')"


def _dec_value(c: str) -> str:
    return f"round(TRY_CAST(trim({c}) AS DECIMAL(38,6)), 2)"


def _dec_ok(c: str) -> str:
    return f"({c} IS NULL OR ({_dec_form(c)} AND abs({_dec_value(c)}) < 100000000))"


def _len_ok(c: str, n: int) -> str:
    return f"({c} IS NULL OR length({c}) <= {n})"


def _single_keys(table: str, key: str) -> str:
    return f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1)"


_CUSTOMERS_OK = " AND ".join([
    f"customer_id IN {_single_keys('shop_customers', 'customer_id')}",
    _len_ok("first_name", 100), _len_ok("last_name", 100), _len_ok("email", 100),
    _date_ok("date_of_birth"), _ts_ok("registration_date")])

TYPED_CUSTOMER_INSERT = f"""
SELECT customer_id, first_name, last_name, email,
       CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) AS date_of_birth,
       try_strptime(registration_date, '%Y-%m-%d %H:%M:%S') AS registration_date
FROM shop_customers WHERE {_CUSTOMERS_OK}"""

_ORDERS_OK = " AND ".join([
    f"order_id IN {_single_keys('shop_orders', 'order_id')}",
    _ts_ok("order_date"), _dec_ok("order_amount"), _len_ok("status", 50),
    f"(customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shop_customers WHERE {_CUSTOMERS_OK}))"])

TYPED_ORDER_INSERT = f"""
SELECT order_id, customer_id, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date,
       CAST({_dec_value('order_amount')} AS DECIMAL(10,2)) AS order_amount, status
FROM shop_orders WHERE {_ORDERS_OK}"""

_PRODUCTS_OK = " AND ".join([
    f"product_id IN {_single_keys('shop_products', 'product_id')}",
    _len_ok("product_name", 100), _len_ok("category", 100), _dec_ok("price")])

TYPED_PRODUCT_INSERT = f"""
SELECT product_id, product_name, category, CAST({_dec_value('price')} AS DECIMAL(10,2)) AS price
FROM shop_products WHERE {_PRODUCTS_OK}"""

LOAD_SHOP_TABLES = f"""
SELECT 'customers' AS table_name, count(*) FILTER (WHERE {_CUSTOMERS_OK}) AS accepted,
       count(*) FILTER (WHERE NOT coalesce({_CUSTOMERS_OK}, false)) AS rejected FROM shop_customers
UNION ALL
SELECT 'orders', count(*) FILTER (WHERE {_ORDERS_OK}),
       count(*) FILTER (WHERE NOT coalesce({_ORDERS_OK}, false)) FROM shop_orders
UNION ALL
SELECT 'products', count(*) FILTER (WHERE {_PRODUCTS_OK}),
       count(*) FILTER (WHERE NOT coalesce({_PRODUCTS_OK}, false)) FROM shop_products"""

SHOP_KEY_VIOLATIONS = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS rows FROM shop_customers
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'orders', order_id, count(*) FROM shop_orders
GROUP BY order_id HAVING order_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'products', product_id, count(*) FROM shop_products
GROUP BY product_id HAVING product_id IS NULL OR count(*) >= 2"""

ORDERS_UNKNOWN_CUSTOMER = """
SELECT * FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)"""


def _problems(table: str, raw: str, checks: list[tuple[str, str, str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{problem}' AS problem, "
             f"count(*) AS rows FROM {raw} WHERE {cond} HAVING count(*) > 0"
             for col, problem, cond in checks]
    return "\nUNION ALL\n".join(parts)


def _text(c: str, n: int) -> tuple[str, str, str]:
    return (c, "too_long", f"length({c}) > {n}")


def _bad_date(c: str) -> tuple[str, str, str]:
    return (c, "bad_date", f"NOT {_date_ok(c)}")


def _bad_ts(c: str) -> tuple[str, str, str]:
    return (c, "bad_timestamp", f"NOT {_ts_ok(c)}")


def _bad_dec(c: str) -> list[tuple[str, str, str]]:
    return [(c, "bad_decimal", f"{c} IS NOT NULL AND NOT {_dec_form(c)}"),
            (c, "decimal_overflow", f"{_dec_form(c)} AND coalesce(abs({_dec_value(c)}) >= 100000000, true)")]


DECLARED_TYPE_VIOLATIONS = "\nUNION ALL\n".join([
    _problems("customers", "shop_customers", [_text("first_name", 100), _text("last_name", 100),
                                               _text("email", 100), _bad_date("date_of_birth"),
                                               _bad_ts("registration_date")]),
    _problems("orders", "shop_orders", [_bad_ts("order_date"), *_bad_dec("order_amount"),
                                         _text("status", 50)]),
    _problems("products", "shop_products", [_text("product_name", 100), _text("category", 100),
                                             *_bad_dec("price")]),
])

CUSTOMER_ORDER_SUMMARY = f"""
WITH c AS ({TYPED_CUSTOMER_INSERT}), o AS ({TYPED_ORDER_INSERT})
SELECT c.customer_id, count(o.order_id) AS orders,
       coalesce(sum(o.order_amount), 0)::DECIMAL(20, 2) AS total_amount,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM c LEFT JOIN o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""

CUSTOMER_COHORT_ORDERS = f"""
WITH c AS ({TYPED_CUSTOMER_INSERT}), o AS ({TYPED_ORDER_INSERT}),
k AS (SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month
      FROM c WHERE registration_date IS NOT NULL),
j AS (SELECT k.cohort_month, datediff('month', k.cohort_month, o.order_date) AS months_since, o.*
      FROM k JOIN o ON o.customer_id = k.customer_id WHERE o.order_date >= k.cohort_month)
SELECT cohort_month, months_since, (SELECT count(*) FROM k WHERE k.cohort_month = j.cohort_month) AS customers,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
       coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS total_amount
FROM j GROUP BY cohort_month, months_since
"""
