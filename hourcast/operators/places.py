"""Resolving requested city names against the gazetteer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, count

from hourcast.functions.text import normalize_name, trim_name
from hourcast.functions.values import nan_to_null
from hourcast.operators.grouping import keep_last_per_key
from hourcast.operators.joins import LookupTable


def place_priority() -> list[Column]:
    """Return sort keys that put the preferred place last: highest importance (unrated is lowest), then lowest ID."""
    return [nan_to_null("importance"), bitwise_not("place_id")]


def build_gazetteer(places: DataFrame) -> DataFrame:
    """Deduplicate places by normalized `name`, keeping the highest-priority place."""
    normalized_places = places.withColumn("name", normalize_name("city")).filter(
        "name IS NOT NULL"
    )
    return keep_last_per_key(normalized_places, ["name"], place_priority())


def resolve_requests(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Add each request's trimmed `city`, plus the place ID and coordinates, which are null for unmatched names."""
    place_lookup = LookupTable(
        build_gazetteer(places).select("name", "place_id", "latitude", "longitude"),
        ["name"],
    )
    normalized_requests = requests.withColumns(
        {"city": trim_name("city_text"), "name": normalize_name("city_text")}
    )
    return place_lookup.attach(normalized_requests).drop("name")


def summarize_unresolved_names(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Return requested names that match no place, with request counts and first and last request times."""
    request_stats = requests.groupBy(normalize_name("city_text").alias("name")).agg(
        count("*").alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    place_names = places.select(normalize_name("city").alias("name")).distinct()
    return request_stats.filter("name IS NOT NULL").join(
        place_names, "name", "left_anti"
    )
