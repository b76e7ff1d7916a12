"""SQL text for exact rounded ratios in DuckDB, used by the reports' DuckDB SQL.

DuckDB divides decimals as doubles, so ``ROUND(a * 100.0 / b, 2)`` can differ
from exact arithmetic.  This renders ``round(factor * n / d, digits)`` with halves
away from zero on HUGEINT values (inputs of scale <= 2), as DECIMAL(38,digits).
"""

from __future__ import annotations


def exact_round_ratio_sql(n: str, d: str, factor: int = 1, digits: int = 2) -> str:
    un = f"CAST(round(({n}) * 100) AS HUGEINT)"
    ud = f"CAST(round(({d}) * 100) AS HUGEINT)"
    scale = 10**digits
    unit = "1" if digits == 0 else "0." + "0" * (digits - 1) + "1"
    return (
        f"CASE WHEN ({d}) <> 0 THEN CAST(CAST(sign({un}) * sign({ud}) * "
        f"((CAST({2 * factor * scale} AS HUGEINT) * abs({un}) + abs({ud})) // (2 * abs({ud}))) "
        f"AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{digits})) END"
    )


def exact_percent_sql(n: str, d: str, digits: int = 2) -> str:
    return exact_round_ratio_sql(n, d, factor=100, digits=digits)


# Current version of each order (greatest updated_at, then status, region_id,
# customer_id, order_date; NULL smallest), as a DuckDB subquery.
CURRENT_ORDERS_SQL = """
(SELECT order_id, customer_id, region_id, order_date, status, updated_at FROM (
   SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
          status DESC NULLS LAST, region_id DESC NULLS LAST, customer_id DESC NULLS LAST,
          order_date DESC NULLS LAST) AS rn
   FROM customer_orders) WHERE rn = 1)
"""

# The wide line fact over current orders, as a DuckDB subquery.
ORDER_LINES_ENRICHED_SQL = f"""
(SELECT oi.order_id, oi.line_number, oi.product_id, oi.quantity, oi.unit_price,
        oi.unit_price * oi.quantity AS line_amount, o.customer_id, o.region_id,
        r.code_name AS region_name, o.order_date, o.status, p.category_id,
        c.code_name AS category_name
 FROM order_items oi
 JOIN {CURRENT_ORDERS_SQL} o ON oi.order_id = o.order_id
 LEFT JOIN (SELECT * FROM lookup_codes WHERE code_kind = 'region') r ON o.region_id = r.code_id
 LEFT JOIN products p ON oi.product_id = p.product_id
 LEFT JOIN (SELECT * FROM lookup_codes WHERE code_kind = 'category') c ON p.category_id = c.code_id)
"""
