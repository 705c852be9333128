"""Member geography, households and behaviour segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.functions.geodesy import vincenty_distance
from panier.functions.text import collapse_spaces, empty_to_null, trim_unicode
from panier.operators.graph import connected_components
from panier.plans.sales import HISTORY_LAST_DAY, member_purchase_summary
from panier.sources.raw import RawTables

STORE_LATITUDE = 43.502103
STORE_LONGITUDE = -1.468321
STORE_NAME = "Magasin"


def member_distances(members: DataFrame, store_lat: float = STORE_LATITUDE,
                     store_lon: float = STORE_LONGITUDE) -> DataFrame:
    """Geodesic metres from each member's point to the store (NULL when not located)."""
    d = vincenty_distance(F.col("latitude"), F.col("longitude"), F.lit(store_lat), F.lit(store_lon))
    return members.select("id", "latitude", "longitude", d.alias("distance_m")).withColumn(
        "distance_whole_m", F.col("distance_m").cast("long"))


def member_map_points(spark: SparkSession, members: DataFrame, store_name: str = STORE_NAME,
                      store_lon: float = STORE_LONGITUDE, store_lat: float = STORE_LATITUDE) -> DataFrame:
    """The named store plus one unnamed point per located member, longitude first."""
    store = spark.createDataFrame([(None, store_name, float(store_lon), float(store_lat))],
                                  "member_id bigint, name string, longitude double, latitude double")
    located = members.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("member_id"), F.lit(None).cast("string").alias("name"), "longitude", "latitude")
    return store.unionByName(located)


def address_key(street, zip_code, city):
    """Lookup key ``'street zip city'`` of an address ; NULL without a street or city."""
    return F.when(street.isNotNull() & city.isNotNull(), F.concat_ws(" ", street, zip_code, city))


def geocode_members(members: DataFrame, addresses: DataFrame) -> DataFrame:
    """Fill missing member coordinates from an address table keyed by ``address``.

    ``addresses`` has unique ``address`` keys with ``latitude`` and
    ``longitude``. Members already located keep their point; members whose
    address is not found stay NULL.
    """
    key = address_key(F.col("street"), F.col("zip"), F.col("city"))
    look = addresses.select("address", F.col("latitude").alias("g_lat"), F.col("longitude").alias("g_lon"))
    j = members.withColumn("address", key).join(look, "address", "left")
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return j.select("id", "address",
                    F.when(known, F.col("latitude")).otherwise(F.col("g_lat")).alias("latitude"),
                    F.when(known, F.col("longitude")).otherwise(F.col("g_lon")).alias("longitude"),
                    (~known & F.col("g_lat").isNotNull()).alias("geocoded"))


def _norm(c):
    return F.lower(collapse_spaces(trim_unicode(c)))


def household_groups(members: DataFrame) -> DataFrame:
    """Households: members linked, transitively, by a shared normalised address or e-mail.

    Each shared value links its members to the smallest id holding it (a
    star), never all pairs of the group, so a value shared by a third of the
    members still yields one edge per member.
    """
    addr = F.when(F.col("street").isNotNull() & F.col("city").isNotNull(),
                  F.concat_ws("|", _norm(F.col("street")), F.regexp_replace(_norm(F.col("zip")), " ", ""),
                              _norm(F.col("city"))))
    email = empty_to_null(F.lower(trim_unicode(F.col("email"))))
    keyed = members.select("id", addr.alias("addr"), email.alias("email"))
    edges = None
    for k in ("addr", "email"):
        pairs = keyed.where(F.col(k).isNotNull()).select("id", F.col(k).alias("k"))
        hub = pairs.groupBy("k").agg(F.min("id").alias("hub"))
        e = pairs.join(hub, "k").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
        edges = e if edges is None else edges.unionByName(e)
    labels = connected_components(edges, members.select("id"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("household_id"), "household_size")


def member_segments(orders: DataFrame, members: DataFrame, as_of_day=HISTORY_LAST_DAY, k: int = 4,
                    seed: int = 7) -> DataFrame:
    """K-means segments of buying members on recency, frequency, spend and distance to the store.

    Features are standardised; members not located get the median distance
    (imputed) so they are still segmented by their buying behaviour.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    rfm = member_purchase_summary(orders, members, as_of_day)
    dist = member_distances(members).select(F.col("id").alias("member_id"), "distance_m")
    feats = rfm.join(dist, "member_id", "left").withColumn("distance_km", F.col("distance_m") / 1000)
    cols = ["days_since_last", "orders", "revenue", "distance_km"]
    assembled = feats.select("member_id", *[F.col(c).cast("double").alias(c) for c in cols])
    pipe = Pipeline(stages=[Imputer(inputCols=["distance_km"], outputCols=["distance_km"], strategy="median"),
                            VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    model = pipe.fit(assembled)
    return model.transform(assembled).select("member_id", F.col("segment").cast("int").alias("segment"), *cols)


# --- registered runs -----------------------------------------------------------------------------

def run_member_distances(spark: SparkSession, root: str) -> DataFrame:
    return member_distances(RawTables(spark, root).raw("members"))


def run_member_map_points(spark: SparkSession, root: str) -> DataFrame:
    return member_map_points(spark, RawTables(spark, root).raw("members"))


def run_household_groups(spark: SparkSession, root: str) -> DataFrame:
    return household_groups(RawTables(spark, root).raw("members"))


def run_member_segments(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return member_segments(t.raw("till_orders"), t.raw("members"))


MEMBER_MAP_POINTS_SQL = """
SELECT CAST(NULL AS BIGINT) AS member_id, 'Magasin' AS name, -1.468321 AS longitude, 43.502103 AS latitude
UNION ALL
SELECT id, NULL, longitude, latitude FROM members WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

_NWS = r"[\s\x{00A0}\x{202F}\x{2000}-\x{200A}\x{3000}]"

HOUSEHOLD_GROUPS_SQL = f"""
WITH RECURSIVE k AS (
  SELECT id,
    CASE WHEN street IS NOT NULL AND city IS NOT NULL THEN
      lower(regexp_replace(regexp_replace(street, '^{_NWS}+|{_NWS}+$', '', 'g'), '{_NWS}+', ' ', 'g')) || '|' ||
      coalesce(replace(lower(regexp_replace(regexp_replace(zip, '^{_NWS}+|{_NWS}+$', '', 'g'), '{_NWS}+', ' ', 'g')), ' ', ''), '') || '|' ||
      lower(regexp_replace(regexp_replace(city, '^{_NWS}+|{_NWS}+$', '', 'g'), '{_NWS}+', ' ', 'g')) END AS addr,
    NULLIF(lower(regexp_replace(email, '^{_NWS}+|{_NWS}+$', '', 'g')), '') AS email
  FROM members),
e AS (SELECT a.id AS src, b.id AS dst FROM k a JOIN k b ON (a.addr = b.addr OR a.email = b.email) AND a.id <> b.id),
r(id, reach) AS (SELECT id, id FROM members UNION SELECT r.id, e.dst FROM r JOIN e ON e.src = r.reach),
h AS (SELECT id, min(reach) AS household_id FROM r GROUP BY 1)
SELECT id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size FROM h
"""
