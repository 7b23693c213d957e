"""Zip-prefix reference, city standardisation and geographic enrichment.

The zip reference has one row per (zip prefix, state). It is built with one
aggregation whose partial (map-side) step collapses the coordinate samples of
a very frequent zip prefix before the shuffle. Customers and sellers are
matched to it with a left join on (zip prefix, state); the zip reference is small
after aggregation, so adaptive execution broadcasts it once its measured size
is below the broadcast threshold, and falls back to a sort-merge join when it
is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expr import flag, percent_of

GEO_FIELDS = ("avg_latitude", "avg_longitude", "geo_coordinate_samples", "geo_data_quality", "lat_spread_km", "lon_spread_km")
SELLER_FLAGS = (
    "anomaly_numeric_city",
    "anomaly_contains_slashes",
    "anomaly_contains_commas",
    "anomaly_contains_brasil",
    "anomaly_too_short",
    "anomaly_extra_spaces",
    "has_canonical_mismatch",
)
KM_PER_DEGREE = 111


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs too, unlike ``trim``)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def zip_reference(geolocation: DataFrame, high: int = 50, medium: int = 10) -> DataFrame:
    """Per (zip prefix, state): canonical city, coordinate statistics, spreads in km and a quality tier.

    Rows without zip prefix, state or coordinates are dropped; repeats and
    outliers count. The canonical city is the most frequent exact string, ties
    to the smallest.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    g = geolocation.filter(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & F.col("geolocation_state").isNotNull()
        & lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
    )
    n = F.count(F.lit(1))
    place = [F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_state").alias("state")]
    # City names are counted apart, so that no task collects the names of a zip prefix.
    names = g.where(F.col("geolocation_city").isNotNull()).groupBy(*place, F.col("geolocation_city").alias("_city")).agg(n.alias("_n"))
    cities = names.groupBy("zip_code_prefix", "state").agg(
        F.min(F.struct(-F.col("_n"), "_city"))["_city"].alias("canonical_city_name"), n.alias("city_name_variations"))
    coordinates = g.groupBy(*place).agg(
        F.avg(lat).alias("avg_latitude"),
        F.min(lat).alias("min_latitude"),
        F.max(lat).alias("max_latitude"),
        F.avg(lng).alias("avg_longitude"),
        F.min(lng).alias("min_longitude"),
        F.max(lng).alias("max_longitude"),
        F.when(n > 1, F.stddev_samp(lat)).otherwise(F.lit(0.0)).alias("latitude_stddev"),
        F.when(n > 1, F.stddev_samp(lng)).otherwise(F.lit(0.0)).alias("longitude_stddev"),
        n.alias("coordinate_samples"),
    )
    measured = [c for c in coordinates.columns if c not in ("zip_code_prefix", "state")]
    ref = coordinates.join(cities, ["zip_code_prefix", "state"], "left").select(
        "zip_code_prefix", "state", "canonical_city_name", *measured, F.coalesce("city_name_variations", F.lit(0).cast("long")).alias("city_name_variations"))
    lat_km = F.round((F.col("max_latitude") - F.col("min_latitude")) * KM_PER_DEGREE, 2)
    lon_km = F.round(
        (F.col("max_longitude") - F.col("min_longitude")) * KM_PER_DEGREE * F.cos(F.radians("avg_latitude")), 2
    )
    tier = (
        F.when(F.col("coordinate_samples") >= high, "High")
        .when(F.col("coordinate_samples") >= medium, "Medium")
        .otherwise("Low")
    )
    return ref.withColumns({"lat_spread_km": lat_km, "lon_spread_km": lon_km, "data_quality": tier})


def zip_reference_report(zip_ref: DataFrame) -> DataFrame:
    """Entries, distinct prefixes and states, and the count and share of each quality tier."""
    q = F.col("data_quality")
    out = zip_ref.agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.count_distinct("zip_code_prefix").alias("distinct_zip_prefixes"),
        F.count_distinct("state").alias("distinct_states"),
        F.count_if(q == "High").cast("long").alias("high_count"),
        F.count_if(q == "Medium").cast("long").alias("medium_count"),
        F.count_if(q == "Low").cast("long").alias("low_count"),
    )
    return out.select(
        "*",
        *[percent_of(f"{t}_count", "total_entries").alias(f"{t}_percent") for t in ("high", "medium", "low")],
    )


def _reference_fields(zip_ref: DataFrame, *fields: str) -> DataFrame:
    return zip_ref.select(F.col("zip_code_prefix").alias("_zip"), F.col("state").alias("_state"), *fields)


def _match(df: DataFrame, zip_col: str, state_col: str, ref: DataFrame) -> DataFrame:
    cond = (df[zip_col] == ref["_zip"]) & (df[state_col] == ref["_state"])
    return df.join(ref, cond, "left").drop("_zip", "_state")


def customer_city_standardize(customers: DataFrame, zip_ref: DataFrame) -> DataFrame:
    """Each customer row with the canonical city of its (zip prefix, state) where there is one."""
    ref = _reference_fields(zip_ref, "canonical_city_name")
    m = _match(customers, "customer_zip_code_prefix", "customer_state", ref)
    std = F.when(F.col("canonical_city_name").isNotNull(), F.col("canonical_city_name")).otherwise(F.col("customer_city"))
    return m.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_state",
        F.col("customer_city").alias("original_city_name"),
        std.alias("standardized_city_name"),
        (~std.eqNullSafe(F.col("customer_city"))).alias("city_name_standardized"),
    )


def _geo_select():
    return [
        "avg_latitude",
        "avg_longitude",
        F.col("coordinate_samples").alias("geo_coordinate_samples"),
        F.col("data_quality").alias("geo_data_quality"),
        "lat_spread_km",
        "lon_spread_km",
    ]


def customers_geo_enrich(customers: DataFrame, zip_ref: DataFrame) -> DataFrame:
    """Standardised customers with the coordinates, samples, tier and spreads of their zip prefix and state."""
    ref = _reference_fields(
        zip_ref, "canonical_city_name", "avg_latitude", "avg_longitude", "coordinate_samples", "data_quality",
        "lat_spread_km", "lon_spread_km",
    )
    m = _match(customers, "customer_zip_code_prefix", "customer_state", ref)
    std = F.when(F.col("canonical_city_name").isNotNull(), F.col("canonical_city_name")).otherwise(F.col("customer_city"))
    return m.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_state",
        F.col("customer_city").alias("original_city_name"),
        std.alias("standardized_city_name"),
        (~std.eqNullSafe(F.col("customer_city"))).alias("city_name_standardized"),
        *_geo_select(),
    )


def seller_city_flags(city: Column, canonical: Column) -> dict[str, Column]:
    """The seven city-name flags; none is null, and a null city raises only the mismatch flag."""
    stripped = strip_ws(city)
    return {
        "anomaly_numeric_city": flag(stripped.rlike("^[0-9]+$")),
        "anomaly_contains_slashes": flag(city.contains("/") | city.contains("\\")),
        "anomaly_contains_commas": flag(city.contains(",")),
        "anomaly_contains_brasil": flag(F.lower(city).contains("brasil")),
        "anomaly_too_short": flag(F.length(stripped) < 3),
        "anomaly_extra_spaces": flag(city.contains("  ") | city.contains(" / ")),
        "has_canonical_mismatch": flag(canonical.isNotNull() & ~canonical.eqNullSafe(city)),
    }


def _seller_with_reference(sellers: DataFrame, zip_ref: DataFrame, *extra: str) -> DataFrame:
    ref = _reference_fields(zip_ref, "canonical_city_name", *extra)
    return _match(sellers, "seller_zip_code_prefix", "seller_state", ref)


def seller_city_anomalies(sellers: DataFrame, zip_ref: DataFrame) -> DataFrame:
    """Each seller with its canonical city, seven malformed-name flags and their sum."""
    m = _seller_with_reference(sellers, zip_ref)
    flags = seller_city_flags(F.col("seller_city"), F.col("canonical_city_name"))
    total = sum(c.cast("int") for c in flags.values())
    return m.select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "canonical_city_name",
        *[c.alias(n) for n, c in flags.items()],
        total.cast("int").alias("total_anomaly_flags"),
    )


def standardized_seller_city(city: Column, canonical: Column, numeric: Column, mismatch: Column) -> tuple[Column, Column]:
    """First rule wins: numeric takes the canonical city; '/' and ',' cut at the first mark; else canonical."""
    slash = flag(city.contains("/"))
    comma = flag(city.contains(","))
    canonical_or_original = F.when(canonical.isNotNull(), canonical).otherwise(city)
    value = (
        F.when(numeric, canonical_or_original)
        .when(slash, strip_ws(F.substring_index(city, "/", 1)))
        .when(comma, strip_ws(F.substring_index(city, ",", 1)))
        .otherwise(canonical_or_original)
    )
    return value, numeric | slash | comma | mismatch


def seller_city_standardize(sellers: DataFrame, zip_ref: DataFrame) -> DataFrame:
    """Repaired seller city names and whether the seller changed."""
    a = seller_city_anomalies(sellers, zip_ref)
    value, changed = standardized_seller_city(
        F.col("seller_city"), F.col("canonical_city_name"), F.col("anomaly_numeric_city"), F.col("has_canonical_mismatch")
    )
    return a.select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_state",
        F.col("seller_city").alias("original_city_name"),
        value.alias("standardized_city_name"),
        changed.alias("was_standardized"),
    )


def sellers_geo_enrich(sellers: DataFrame, zip_ref: DataFrame) -> DataFrame:
    """Standardised sellers, five anomaly flags and the geographic fields of their zip prefix and state."""
    m = _seller_with_reference(
        sellers, zip_ref, "avg_latitude", "avg_longitude", "coordinate_samples", "data_quality", "lat_spread_km", "lon_spread_km"
    )
    flags = seller_city_flags(F.col("seller_city"), F.col("canonical_city_name"))
    value, changed = standardized_seller_city(
        F.col("seller_city"), F.col("canonical_city_name"), flags["anomaly_numeric_city"], flags["has_canonical_mismatch"]
    )
    keep = ("anomaly_numeric_city", "anomaly_contains_slashes", "anomaly_contains_commas", "anomaly_contains_brasil", "anomaly_too_short")
    return m.select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_state",
        F.col("seller_city").alias("original_city_name"),
        value.alias("standardized_city_name"),
        changed.alias("was_standardized"),
        *[flags[k].alias(k) for k in keep],
        *_geo_select(),
    )


def standardization_report(customers_std: DataFrame, sellers_std: DataFrame) -> DataFrame:
    """Rows changed by city standardisation and distinct cities before and after, per entity."""

    def one(df: DataFrame, entity: str, changed: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col(changed)).cast("long").alias("changed"),
            F.count_distinct("original_city_name").alias("cities_before"),
            F.count_distinct("standardized_city_name").alias("cities_after"),
        ).select(
            F.lit(entity).alias("entity"),
            "total_rows",
            "changed",
            percent_of("changed", "total_rows").alias("percent_changed"),
            "cities_before",
            "cities_after",
        )

    return one(customers_std, "customers", "city_name_standardized").unionByName(one(sellers_std, "sellers", "was_standardized"))


def seller_anomaly_report(anomalies: DataFrame) -> DataFrame:
    """Per flag (and 'any'): sellers with it and their share; the mean number of flags per seller."""
    names = [*SELLER_FLAGS, "any"]
    counts = [F.count_if(F.col(f)).cast("long").alias(f) for f in SELLER_FLAGS]
    wide = anomalies.agg(
        *counts,
        F.count_if(F.col("total_anomaly_flags") > 0).cast("long").alias("any"),
        F.count(F.lit(1)).alias("_total"),
        F.avg(F.col("total_anomaly_flags").cast("double")).alias("mean_flags_per_seller"),
    )
    long = wide.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).alias("sellers")) for n in names])),
        "_total",
        "mean_flags_per_seller",
    )
    return long.select("flag", "sellers", percent_of("sellers", "_total").alias("percent"), "mean_flags_per_seller")


def geo_coverage_report(customers_geo: DataFrame, sellers_geo: DataFrame) -> DataFrame:
    """Rows that received coordinates, their mean sample count and the spread over quality tiers."""

    def one(df: DataFrame, entity: str) -> DataFrame:
        q = F.col("geo_data_quality")
        located = F.col("avg_latitude").isNotNull()
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(located).cast("long").alias("geolocated"),
            F.avg(F.when(located, F.col("geo_coordinate_samples").cast("double"))).alias("mean_samples"),
            F.count_if(q == "High").cast("long").alias("high"),
            F.count_if(q == "Medium").cast("long").alias("medium"),
            F.count_if(q == "Low").cast("long").alias("low"),
        ).select(
            F.lit(entity).alias("entity"),
            "total_rows",
            "geolocated",
            percent_of("geolocated", "total_rows").alias("geolocated_percent"),
            "mean_samples",
            "high",
            "medium",
            "low",
        )

    return one(customers_geo, "customers").unionByName(one(sellers_geo, "sellers"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

ZIP_REFERENCE_SQL = """
WITH g AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s, geolocation_city AS city,
                  geolocation_lat AS lat, geolocation_lng AS lng
           FROM shop_geolocation
           WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_state IS NOT NULL
             AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
             AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)),
cc AS (SELECT z, s, city, COUNT(*) AS n FROM g WHERE city IS NOT NULL GROUP BY 1, 2, 3),
canon AS (SELECT z, s, city FROM cc QUALIFY ROW_NUMBER() OVER (PARTITION BY z, s ORDER BY n DESC, city) = 1),
a AS (SELECT z, s, AVG(lat) AS avg_latitude, MIN(lat) AS min_latitude, MAX(lat) AS max_latitude,
             AVG(lng) AS avg_longitude, MIN(lng) AS min_longitude, MAX(lng) AS max_longitude,
             CASE WHEN COUNT(*) > 1 THEN STDDEV_SAMP(lat) ELSE 0 END AS latitude_stddev,
             CASE WHEN COUNT(*) > 1 THEN STDDEV_SAMP(lng) ELSE 0 END AS longitude_stddev,
             COUNT(*) AS coordinate_samples, COUNT(DISTINCT city) AS city_name_variations
      FROM g GROUP BY 1, 2)
SELECT a.z AS zip_code_prefix, a.s AS state, canon.city AS canonical_city_name, avg_latitude, min_latitude, max_latitude,
       avg_longitude, min_longitude, max_longitude, latitude_stddev, longitude_stddev, coordinate_samples, city_name_variations,
       ROUND((max_latitude - min_latitude) * 111, 2) AS lat_spread_km,
       ROUND((max_longitude - min_longitude) * 111 * COS(RADIANS(avg_latitude)), 2) AS lon_spread_km,
       CASE WHEN coordinate_samples >= 50 THEN 'High' WHEN coordinate_samples >= 10 THEN 'Medium' ELSE 'Low' END AS data_quality
FROM a LEFT JOIN canon ON canon.z = a.z AND canon.s = a.s
"""

ZIP_REFERENCE_REPORT_SQL = f"""
WITH r AS ({ZIP_REFERENCE_SQL}),
c AS (SELECT COUNT(*) AS total_entries, COUNT(DISTINCT zip_code_prefix) AS distinct_zip_prefixes,
             COUNT(DISTINCT state) AS distinct_states,
             COUNT(*) FILTER (WHERE data_quality = 'High') AS high_count,
             COUNT(*) FILTER (WHERE data_quality = 'Medium') AS medium_count,
             COUNT(*) FILTER (WHERE data_quality = 'Low') AS low_count FROM r)
SELECT *, CASE WHEN total_entries = 0 THEN NULL ELSE ROUND(CAST(high_count AS DECIMAL(38,10)) * 100 / total_entries, 2)::DOUBLE END AS high_percent,
       CASE WHEN total_entries = 0 THEN NULL ELSE ROUND(CAST(medium_count AS DECIMAL(38,10)) * 100 / total_entries, 2)::DOUBLE END AS medium_percent,
       CASE WHEN total_entries = 0 THEN NULL ELSE ROUND(CAST(low_count AS DECIMAL(38,10)) * 100 / total_entries, 2)::DOUBLE END AS low_percent
FROM c
"""

CUSTOMER_CITY_STANDARDIZE_SQL = f"""
WITH r AS ({ZIP_REFERENCE_SQL})
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_state,
       c.customer_city AS original_city_name,
       CASE WHEN r.canonical_city_name IS NOT NULL THEN r.canonical_city_name ELSE c.customer_city END AS standardized_city_name,
       (CASE WHEN r.canonical_city_name IS NOT NULL THEN r.canonical_city_name ELSE c.customer_city END) IS DISTINCT FROM c.customer_city
         AS city_name_standardized
FROM shop_customers c LEFT JOIN r ON r.zip_code_prefix = c.customer_zip_code_prefix AND r.state = c.customer_state
"""

CUSTOMERS_GEO_ENRICH_SQL = f"""
WITH r AS ({ZIP_REFERENCE_SQL})
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_state,
       c.customer_city AS original_city_name,
       CASE WHEN r.canonical_city_name IS NOT NULL THEN r.canonical_city_name ELSE c.customer_city END AS standardized_city_name,
       (CASE WHEN r.canonical_city_name IS NOT NULL THEN r.canonical_city_name ELSE c.customer_city END) IS DISTINCT FROM c.customer_city
         AS city_name_standardized,
       r.avg_latitude, r.avg_longitude, r.coordinate_samples AS geo_coordinate_samples, r.data_quality AS geo_data_quality,
       r.lat_spread_km, r.lon_spread_km
FROM shop_customers c LEFT JOIN r ON r.zip_code_prefix = c.customer_zip_code_prefix AND r.state = c.customer_state
"""

_SELLER_FLAGS_SQL = f"""
r AS ({ZIP_REFERENCE_SQL}),
s AS (SELECT sl.*, r.canonical_city_name, r.avg_latitude, r.avg_longitude, r.coordinate_samples, r.data_quality,
             r.lat_spread_km, r.lon_spread_km
      FROM shop_sellers sl LEFT JOIN r ON r.zip_code_prefix = sl.seller_zip_code_prefix AND r.state = sl.seller_state),
f AS (SELECT *,
             COALESCE(regexp_full_match(regexp_replace(seller_city, '^\\s+|\\s+$', '', 'g'), '[0-9]+'), FALSE) AS anomaly_numeric_city,
             COALESCE(contains(seller_city, '/') OR contains(seller_city, '\\'), FALSE) AS anomaly_contains_slashes,
             COALESCE(contains(seller_city, ','), FALSE) AS anomaly_contains_commas,
             COALESCE(contains(lower(seller_city), 'brasil'), FALSE) AS anomaly_contains_brasil,
             COALESCE(length(regexp_replace(seller_city, '^\\s+|\\s+$', '', 'g')) < 3, FALSE) AS anomaly_too_short,
             COALESCE(contains(seller_city, '  ') OR contains(seller_city, ' / '), FALSE) AS anomaly_extra_spaces,
             COALESCE(canonical_city_name IS NOT NULL AND canonical_city_name IS DISTINCT FROM seller_city, FALSE)
               AS has_canonical_mismatch
      FROM s),
st AS (SELECT *,
              CASE WHEN anomaly_numeric_city THEN COALESCE(canonical_city_name, seller_city)
                   WHEN COALESCE(contains(seller_city, '/'), FALSE)
                     THEN regexp_replace(split_part(seller_city, '/', 1), '^\\s+|\\s+$', '', 'g')
                   WHEN COALESCE(contains(seller_city, ','), FALSE)
                     THEN regexp_replace(split_part(seller_city, ',', 1), '^\\s+|\\s+$', '', 'g')
                   ELSE COALESCE(canonical_city_name, seller_city) END AS standardized_city_name,
              anomaly_numeric_city OR COALESCE(contains(seller_city, '/'), FALSE) OR anomaly_contains_commas
                OR has_canonical_mismatch AS was_standardized
       FROM f)
"""

SELLER_CITY_ANOMALIES_SQL = f"""
WITH {_SELLER_FLAGS_SQL}
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, canonical_city_name, anomaly_numeric_city,
       anomaly_contains_slashes, anomaly_contains_commas, anomaly_contains_brasil, anomaly_too_short, anomaly_extra_spaces,
       has_canonical_mismatch,
       CAST(anomaly_numeric_city::INT + anomaly_contains_slashes::INT + anomaly_contains_commas::INT + anomaly_contains_brasil::INT
            + anomaly_too_short::INT + anomaly_extra_spaces::INT + has_canonical_mismatch::INT AS INTEGER) AS total_anomaly_flags
FROM f
"""

SELLER_CITY_STANDARDIZE_SQL = f"""
WITH {_SELLER_FLAGS_SQL}
SELECT seller_id, seller_zip_code_prefix, seller_state, seller_city AS original_city_name, standardized_city_name, was_standardized
FROM st
"""

SELLERS_GEO_ENRICH_SQL = f"""
WITH {_SELLER_FLAGS_SQL}
SELECT seller_id, seller_zip_code_prefix, seller_state, seller_city AS original_city_name, standardized_city_name, was_standardized,
       anomaly_numeric_city, anomaly_contains_slashes, anomaly_contains_commas, anomaly_contains_brasil, anomaly_too_short,
       avg_latitude, avg_longitude, coordinate_samples AS geo_coordinate_samples, data_quality AS geo_data_quality,
       lat_spread_km, lon_spread_km
FROM st
"""

STANDARDIZATION_REPORT_SQL = f"""
WITH c AS ({CUSTOMER_CITY_STANDARDIZE_SQL}), s AS ({SELLER_CITY_STANDARDIZE_SQL})
SELECT 'customers' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE city_name_standardized) AS changed,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE ROUND(CAST(COUNT(*) FILTER (WHERE city_name_standardized) AS DECIMAL(38,10)) * 100 / COUNT(*), 2)::DOUBLE END
         AS percent_changed,
       COUNT(DISTINCT original_city_name) AS cities_before, COUNT(DISTINCT standardized_city_name) AS cities_after
FROM c
UNION ALL
SELECT 'sellers', COUNT(*), COUNT(*) FILTER (WHERE was_standardized),
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE ROUND(CAST(COUNT(*) FILTER (WHERE was_standardized) AS DECIMAL(38,10)) * 100 / COUNT(*), 2)::DOUBLE END,
       COUNT(DISTINCT original_city_name), COUNT(DISTINCT standardized_city_name)
FROM s
"""

SELLER_ANOMALY_REPORT_SQL = f"""
WITH a AS ({SELLER_CITY_ANOMALIES_SQL}),
t AS (SELECT COUNT(*) AS n, AVG(CAST(total_anomaly_flags AS DOUBLE)) AS m FROM a),
l AS ({" UNION ALL ".join(f"SELECT '{f}' AS flag, COUNT(*) FILTER (WHERE {f}) AS sellers FROM a" for f in SELLER_FLAGS)}
      UNION ALL SELECT 'any', COUNT(*) FILTER (WHERE total_anomaly_flags > 0) FROM a)
SELECT flag, sellers,
       CASE WHEN n = 0 THEN NULL ELSE ROUND(CAST(sellers AS DECIMAL(38,10)) * 100 / n, 2)::DOUBLE END AS percent,
       m AS mean_flags_per_seller
FROM l, t
"""

GEO_COVERAGE_REPORT_SQL = f"""
WITH c AS ({CUSTOMERS_GEO_ENRICH_SQL}), s AS ({SELLERS_GEO_ENRICH_SQL}),
u AS (SELECT 'customers' AS entity, avg_latitude, geo_coordinate_samples, geo_data_quality FROM c
      UNION ALL SELECT 'sellers', avg_latitude, geo_coordinate_samples, geo_data_quality FROM s)
SELECT entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE avg_latitude IS NOT NULL) AS geolocated,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE ROUND(CAST(COUNT(*) FILTER (WHERE avg_latitude IS NOT NULL) AS DECIMAL(38,10)) * 100 / COUNT(*), 2)::DOUBLE END
         AS geolocated_percent,
       AVG(CAST(geo_coordinate_samples AS DOUBLE)) FILTER (WHERE avg_latitude IS NOT NULL) AS mean_samples,
       COUNT(*) FILTER (WHERE geo_data_quality = 'High') AS high,
       COUNT(*) FILTER (WHERE geo_data_quality = 'Medium') AS medium,
       COUNT(*) FILTER (WHERE geo_data_quality = 'Low') AS low
FROM u GROUP BY entity
"""
