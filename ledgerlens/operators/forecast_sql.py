"""DuckDB SQL that states what the relational forecast stages return.

Series selection, the zero-filled history, the horizon and the trailing
average are exact relational computations, restated here independently of
the Spark plan.  The ARIMA fit, and so the routing that depends on whether a
fit succeeds, has no SQL statement.
"""

from __future__ import annotations

from ledgerlens.operators.clean_sql import FACT_SALES_CTE

_SERIES = f"""
{FACT_SALES_CTE},
monthly AS (
  SELECT company, product_line, month, CAST(coalesce(sum(total_idr), 0) AS DECIMAL(38,4)) AS revenue_idr,
    CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,4)) AS quantity
  FROM fact_sales WHERE month IS NOT NULL GROUP BY ALL
),
totals AS (
  SELECT company, product_line, CAST(sum(revenue_idr) AS DECIMAL(38,4)) AS revenue_idr,
    CAST(sum(quantity) AS DECIMAL(38,4)) AS quantity_sold
  FROM monthly GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY revenue_idr DESC, product_line) AS r_rev,
    row_number() OVER (PARTITION BY company ORDER BY quantity_sold DESC, product_line) AS r_qty
  FROM totals
),
selection AS (
  SELECT company, product_line, revenue_idr, quantity_sold, r_rev <= 5 AS by_revenue, r_qty <= 5 AS by_quantity
  FROM ranked WHERE r_rev <= 5 OR r_qty <= 5
),
last_month AS (SELECT max(month) AS last_month FROM monthly),
firsts AS (
  SELECT m.company, m.product_line, min(m.month) AS first_month FROM monthly m
  JOIN selection s ON m.company IS NOT DISTINCT FROM s.company AND m.product_line = s.product_line
  GROUP BY ALL
),
history AS (
  SELECT f.company, f.product_line, CAST(g.month AS DATE) AS month,
    CAST(datediff('month', f.first_month, CAST(g.month AS DATE)) + 1 AS INTEGER) AS month_index,
    CAST(coalesce(m.quantity, 0) AS DECIMAL(38,4)) AS quantity
  FROM firsts f CROSS JOIN last_month l
  CROSS JOIN LATERAL generate_series(f.first_month, l.last_month, INTERVAL 1 MONTH) AS g(month)
  LEFT JOIN monthly m ON m.company IS NOT DISTINCT FROM f.company AND m.product_line = f.product_line
    AND m.month = CAST(g.month AS DATE)
),
horizon AS (
  SELECT CAST(r.step AS INTEGER) AS step, CAST(l.last_month + to_months(CAST(r.step AS INTEGER)) AS DATE) AS forecast_month
  FROM range(1, 4) AS r(step), last_month l WHERE l.last_month IS NOT NULL
)
"""

FORECAST_SERIES_SELECTION_SQL = f"WITH {_SERIES} SELECT * FROM selection"

DEMAND_HISTORY_FILL_SQL = f"WITH {_SERIES} SELECT * FROM history ORDER BY company NULLS LAST, product_line, month"

FORECAST_HORIZON_SQL = f"WITH {_SERIES} SELECT * FROM horizon ORDER BY step"

TRAILING_AVERAGE_FORECAST_SQL = f"""
WITH {_SERIES},
stats AS (SELECT company, product_line, CAST(count(*) AS INTEGER) AS training_months FROM history GROUP BY ALL),
tail AS (
  SELECT s.company, s.product_line, s.training_months, avg(CAST(h.quantity AS DOUBLE)) AS m,
    coalesce(stddev_pop(CAST(h.quantity AS DOUBLE)), 0.0) AS sd
  FROM history h JOIN stats s ON h.company IS NOT DISTINCT FROM s.company AND h.product_line = s.product_line
  WHERE h.month_index > s.training_months - 3
  GROUP BY ALL
)
SELECT company, product_line, forecast_month, greatest(m, 0.0) AS forecast_quantity,
  greatest(greatest(m, 0.0) - 1.96 * sd, 0.0) AS lower_bound, greatest(m, 0.0) + 1.96 * sd AS upper_bound,
  training_months
FROM tail CROSS JOIN horizon
ORDER BY company NULLS LAST, product_line, forecast_month
"""
