"""The results of the currency queries, stated in DuckDB SQL. The tests compare the two."""

from adweave.plans.sql import CAMPAIGN_CURRENT

USD_RATES = """
SELECT date, to_currency_code AS currency_code, max(value) AS rate
FROM exchange_rates
WHERE from_currency_code = 'USD' AND value > 0 AND isfinite(value) AND date IS NOT NULL
GROUP BY ALL
"""

_DAILY_SPEND = f"""
SELECT date, currency_code, count(*) AS campaign_count, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
FROM ({CAMPAIGN_CURRENT}) WHERE currency_code IS NOT NULL GROUP BY ALL
"""

RATE_COVERAGE = f"""
SELECT s.date, currency_code,
       CASE WHEN count(x.date) > 1 THEN 'ambiguous'
            WHEN count(x.date) = 0 AND currency_code = 'USD' THEN 'base'
            WHEN count(x.date) = 0 THEN 'missing'
            WHEN count(from_currency_code) FILTER (value > 0 AND isfinite(value)) = 0 THEN 'unusable'
            ELSE 'ok' END AS status,
       count(x.date) AS rate_rows, campaign_count, cost_micros
FROM ({_DAILY_SPEND}) s LEFT JOIN exchange_rates x ON x.date = s.date AND x.to_currency_code = s.currency_code
GROUP BY s.date, currency_code, campaign_count, cost_micros
"""

RATE_CARRY_FORWARD = f"""
SELECT * EXCLUDE (conversions_value), cost_micros / 1e6 / rate AS cost_usd, conversions_value / rate AS value_usd
FROM (
    SELECT c.date, campaign_id, brand, store, c.currency_code,
           CASE WHEN c.currency_code = 'USD' THEN c.date ELSE r.date END AS rate_date,
           CASE WHEN c.currency_code = 'USD' THEN 1 ELSE r.rate END AS rate, cost_micros, conversions_value
    FROM ({CAMPAIGN_CURRENT}) c
    ASOF LEFT JOIN ({USD_RATES}) r ON r.currency_code = c.currency_code AND r.date <= c.date)
"""

CONSTANT_CURRENCY_SPEND = f"""
WITH months AS (
    SELECT brand, store, currency_code, date_trunc('month', date)::DATE AS month,
           sum(cost_micros)::BIGINT AS cost_micros, sum(cost_usd) AS cost_usd
    FROM ({RATE_CARRY_FORWARD}) WHERE cost_usd IS NOT NULL GROUP BY ALL),
rated AS (
    SELECT *, CASE WHEN currency_code = 'USD' THEN 1 ELSE (
                  SELECT avg(rate) FROM ({USD_RATES}) r
                  WHERE r.currency_code = m.currency_code AND last_day(r.date) + 1 = m.month) END AS previous_rate
    FROM months m)
SELECT *, cost_micros / 1e6 / previous_rate AS constant_cost_usd FROM rated
"""

RATE_TRIANGULATION = f"""
WITH RECURSIVE spend AS ({_DAILY_SPEND}),
quotes AS (
    SELECT date, from_currency_code AS a, to_currency_code AS b, max(value) AS value
    FROM exchange_rates WHERE a <> b AND value > 0 AND isfinite(value) GROUP BY ALL),
steps AS (
    FROM quotes
    UNION ALL
    SELECT date, b, a, 1 / value FROM quotes q ANTI JOIN quotes r ON r.date = q.date AND r.a = q.b AND r.b = q.a),
chains(date, path, rate) AS (
    SELECT DISTINCT date, ['EUR'], 1::DOUBLE FROM spend
    UNION ALL
    SELECT c.date, path || [b], rate * value
    FROM chains c JOIN steps s ON s.date = c.date AND s.a = path[-1] WHERE NOT list_contains(path, b)),
best AS (
    SELECT date, path[-1] AS currency_code, (len(path) - 1)::INT AS hops, rate FROM chains
    QUALIFY row_number() OVER (PARTITION BY date, path[-1] ORDER BY len(path), path) = 1)
SELECT date, currency_code, cost_micros, hops, rate, cost_micros / 1e6 / rate AS cost_eur
FROM spend LEFT JOIN best USING (date, currency_code)
"""
