"""DuckDB SQL equivalent of the revenue forecast, fitted on the gap-filled monthly series."""

from lakemart.queries.dashboards_sql import gap_filled_months

CLIENT_REVENUE_FORECAST = f"""
    SELECT client_id, count(*) AS month_count, regr_slope(y, x) AS monthly_slope,
           regr_intercept(y, x) + regr_slope(y, x) * count(*) AS forecast_revenue
    FROM (SELECT client_id, coalesce(revenue, 0)::DOUBLE AS y,
                 row_number() OVER (PARTITION BY client_id ORDER BY month_start) - 1 AS x
          FROM {gap_filled_months("DATE '2024-11-01'")})
    GROUP BY client_id HAVING count(*) >= 3"""
