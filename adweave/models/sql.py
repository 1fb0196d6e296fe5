"""The results of the exactly defined models, stated in DuckDB SQL. The tests compare the two."""

from adweave.plans.sql import CAMPAIGN_CURRENT

SPEND_RESPONSE_CURVES = f"""
SELECT brand, store, currency_code, campaign_id, count(*) AS day_count, avg(cost) AS mean_cost,
       regr_slope(ln(clicks), ln(cost)) AS elasticity, regr_intercept(ln(clicks), ln(cost)) AS intercept,
       regr_r2(ln(clicks), ln(cost)) AS r_squared
FROM (SELECT *, cost_micros / 1e6 AS cost FROM ({CAMPAIGN_CURRENT}))
WHERE clicks > 0 AND cost > 0 AND currency_code IS NOT NULL
GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT cost) > 1 AND count(DISTINCT clicks) > 1
"""

_BUDGET_AT_MIDPOINT = """
least(2 * mean_cost, greatest(0.5 * mean_cost,
      exp(least((intercept + ln(elasticity) - (low + high) / 2) / (1 - elasticity), 700))))
"""

BUDGET_REALLOCATION = f"""
WITH RECURSIVE curves AS MATERIALIZED (FROM ({SPEND_RESPONSE_CURVES}) WHERE elasticity > 0.01 AND elasticity < 0.99),
bisection(brand, store, currency_code, step, low, high) AS (
    SELECT DISTINCT brand, store, currency_code, 0, -100::DOUBLE, 100::DOUBLE FROM curves
    UNION ALL
    SELECT brand, store, currency_code, step + 1,
           CASE WHEN overspent THEN (low + high) / 2 ELSE low END,
           CASE WHEN overspent THEN high ELSE (low + high) / 2 END
    FROM (
        SELECT brand, store, currency_code, step, low, high, sum({_BUDGET_AT_MIDPOINT}) > sum(mean_cost) AS overspent
        FROM bisection JOIN curves USING (brand, store, currency_code) WHERE step < 64 GROUP BY ALL))
SELECT brand, store, currency_code, campaign_id, mean_cost, {_BUDGET_AT_MIDPOINT} AS budget,
       exp(intercept) * pow(budget, elasticity) AS expected_clicks
FROM curves JOIN bisection USING (brand, store, currency_code) WHERE step = 64
"""

_ITERATION_CTES = ",".join(f"""
    levels_{n} AS MATERIALIZED (
        SELECT brand, campaign_id, sum(clicks) / sum(index) AS level
        FROM clicked JOIN indexes_{n - 1} USING (brand, date) GROUP BY ALL),
    indexes_{n} AS MATERIALIZED (
        SELECT brand, date, sum(clicks) / sum(level) AS index
        FROM clicked JOIN levels_{n} USING (brand, campaign_id) GROUP BY ALL)
    """ for n in range(1, 11))

DAILY_DEMAND_INDEX = f"""
WITH clicked AS MATERIALIZED (FROM ({CAMPAIGN_CURRENT}) WHERE clicks > 0),
indexes_0 AS (SELECT DISTINCT brand, date, 1::DOUBLE AS index FROM clicked),
{_ITERATION_CTES}
SELECT brand, date, campaign_count, clicks, index / avg(index) OVER (PARTITION BY brand) AS demand_index
FROM (SELECT brand, date, count(*) AS campaign_count, sum(clicks)::BIGINT AS clicks FROM clicked GROUP BY ALL)
JOIN indexes_10 USING (brand, date)
"""
