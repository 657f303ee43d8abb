"""Resolve coordinates for the sites that the weather poller queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of candidates requested from the geocoder per city name.
MAX_GEOCODER_RESULTS = 5
# Cities in this country are disambiguated by state. Also the default for sites with no country.
HOME_COUNTRY = "US"


def resolve_cities(sites: DataFrame) -> DataFrame:
    """Return each site's first geocoder candidate in its state or country, or nulls if none."""
    is_domestic = F.coalesce("country", F.lit(HOME_COUNTRY)) == HOME_COUNTRY

    def matches_region(candidate: Column) -> Column:
        in_state = candidate["state"] == F.col("state")
        return F.when(is_domestic, in_state).otherwise(
            candidate["country"] == F.col("country")
        )

    match_flags = F.transform(
        F.slice("candidates", 1, MAX_GEOCODER_RESULTS), matches_region
    )
    rank = F.nullif(F.array_position(match_flags, True), F.lit(0)).cast("int")
    match = F.try_element_at("candidates", "candidate_rank")
    return sites.withColumn("candidate_rank", rank).select(
        "site_id",
        "city",
        "candidate_rank",
        match["lat"].alias("city_lat"),
        match["lon"].alias("city_lon"),
    )
