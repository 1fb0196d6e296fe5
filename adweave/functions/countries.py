"""Country name lookup for store codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

# Maps marketplace, currency and country codes to country names.
COUNTRIES = {
    "Amazon.co.mx": "Mexico",
    "Amazon.ca": "Canada",
    "CAD": "Canada",
    "Amazon.co.uk": "United Kingdom",
    "UK": "United Kingdom",
    "Amazon.com": "United States",
    "USD": "United States",
    "US": "United States",
    "INR": "India",
}


def country_name(code: Column) -> Column:
    """Look up the country name for `code` by exact match. Unmatched values are returned unchanged."""
    countries = map_from_arrays(lit(list(COUNTRIES)), lit(list(COUNTRIES.values())))
    return coalesce(try_element_at(countries, code), code)
