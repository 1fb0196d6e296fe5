"""Exchange rate triangulation for currencies that have no direct quote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    nullif,
    size,
    struct,
    when,
)

from adweave.currency.daily import CURRENCY_DAY_KEY
from adweave.functions.numbers import from_micros, is_positive, totals
from adweave.storage import materialize


def triangulate_rates(rates: DataFrame, base: str) -> DataFrame:
    """Return the `hops` and `rate` from `base` to every other currency reachable through each day's quotes.

    Uses the shortest path, breaking ties by the lexicographically smallest sequence of currency codes.
    Runs a breadth-first search over all dates at once, with one join per hop of the longest path.
    """
    edges = materialize(_build_rate_edges(rates).filter(col("target") != base))
    frontier = edges.filter(col("origin") == base).select(
        "date",
        col("target").alias("currency_code"),
        array("target").alias("path"),
        col("value").alias("rate"),
    )
    visited = frontier
    while not frontier.isEmpty():
        frontier = materialize(
            _expand_frontier(frontier, edges).join(visited, CURRENCY_DAY_KEY, "anti")
        )
        visited = visited.unionByName(frontier)
    return visited.select(*CURRENCY_DAY_KEY, size("path").alias("hops"), "rate")


def convert_daily_spend(campaigns: DataFrame, rates: DataFrame, base: str) -> DataFrame:
    """Convert daily spend per currency to `base` using `triangulate_rates`. `cost` is null if no path exists."""
    spend = (
        campaigns.dropna(subset="currency_code")
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(*totals("cost_micros"))
    )
    is_base = col("currency_code") == base
    exprs = {
        "hops": when(is_base, 0).otherwise(col("hops")),
        "rate": when(is_base, 1.0).otherwise(col("rate")),
    }
    with_rates = spend.join(
        triangulate_rates(rates, base), CURRENCY_DAY_KEY, "left"
    ).withColumns(exprs)
    return with_rates.withColumn(
        "cost", from_micros(col("cost_micros")) / nullif("rate", lit(0.0))
    )


def _build_rate_edges(rates: DataFrame) -> DataFrame:
    """Build daily `origin` to `target` edges. `value` is the max direct quote, else 1 / the max reverse quote."""
    quotes = rates.filter(
        (col("from_currency_code") != col("to_currency_code"))
        & is_positive(col("value"))
    )

    def build_edge(origin: str, target: str, is_quoted: bool) -> Column:
        return struct(
            col(origin).alias("origin"),
            col(target).alias("target"),
            lit(is_quoted).alias("quoted"),
        )

    forward = build_edge("from_currency_code", "to_currency_code", is_quoted=True)
    reverse = build_edge("to_currency_code", "from_currency_code", is_quoted=False)
    edges = quotes.dropna(subset="date").select(
        "date", "value", inline(array(forward, reverse))
    )
    rate = coalesce(F.max(when(col("quoted"), col("value"))), 1 / F.max("value"))
    return edges.groupBy("date", "origin", "target").agg(rate.alias("value"))


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the frontier by one hop, keeping the lexicographically smallest path per date and currency."""
    joined = frontier.withColumnRenamed("currency_code", "origin").join(
        edges, ["date", "origin"]
    )
    path = concat("path", array("target"))
    rate = col("rate") * col("value")
    min_path = F.min(struct(path.alias("path"), rate.alias("rate"))).alias("chain")
    return (
        joined.groupBy("date", col("target").alias("currency_code"))
        .agg(min_path)
        .select(*CURRENCY_DAY_KEY, "chain.*")
    )
