"""Customer entity resolution: duplicate detection, identity clusters and golden records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from smeltery.functions.codes import UNKNOWN
from smeltery.functions.dates import MIN_BIRTHDATE
from smeltery.functions.keys import normalize_key
from smeltery.functions.text import ascii_upper
from smeltery.operators.components import connected_components
from smeltery.operators.joins import left_join, lookup
from smeltery.operators.near_matches import find_fuzzy_pairs
from smeltery.operators.versions import get_top_n_per_key
from smeltery.plans.gold import build_customer_dimension
from smeltery.plans.layers import Layers
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from smeltery.scratch import checkpoint
from smeltery.session import run_concurrently


def _get_mode_per_customer(erp_df: DataFrame, column: str) -> DataFrame:
    """Return the most frequent non-null value per ``cid``, breaking ties by the smallest value."""
    counts = erp_df.select("cid", column).dropna().groupBy("cid", column).count()
    return get_top_n_per_key(
        counts, ["cid"], [desc("count"), column], 1, "rank"
    ).select("cid", column)


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension's attributes with exactly one row per customer.

    Duplicate ERP IDs fan out customers in the dimension and their sales in the fact table.
    Golden records avoid this by taking the most frequent known value of each ERP attribute.
    """
    layers = Layers(spark, data_dir)
    erp_demographics = layers.silver(DEMOGRAPHICS)
    erp_locations = layers.silver(LOCATIONS)
    genders = _get_mode_per_customer(
        erp_demographics.filter(col("gen") != UNKNOWN), "gen"
    )
    demographics = _get_mode_per_customer(erp_demographics, "bdate").join(
        genders, "cid", "full"
    )
    locations = _get_mode_per_customer(
        erp_locations.filter(col("cntry") != UNKNOWN), "cntry"
    )
    deduplicated_dfs = run_concurrently(
        spark, [partial(checkpoint, df) for df in (demographics, locations)]
    )
    return build_customer_dimension(layers.silver(CUSTOMERS), *deduplicated_dfs)


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with the same plausible birthdate and edit distance <= 1 per name."""
    layers = Layers(spark, data_dir)
    named_customers = layers.silver(CUSTOMERS).filter(
        "cst_firstname != '' AND cst_lastname != ''"
    )
    normalized_df = named_customers.select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("cid"),
        ascii_upper(col("cst_firstname")).alias("first_name"),
        ascii_upper(col("cst_lastname")).alias("last_name"),
    )
    valid_demographics = layers.silver(DEMOGRAPHICS).filter(
        col("bdate") >= MIN_BIRTHDATE
    )
    birthdates = lookup(
        checkpoint(valid_demographics.select("cid", "bdate").distinct()), "cid"
    )
    candidates = left_join(normalized_df, birthdates).filter("bdate IS NOT NULL")
    id_columns = ["customer_id_a", "customer_id_b"]
    distance_columns = ["first_name_edits", "last_name_edits"]
    return (
        find_fuzzy_pairs(
            candidates, "customer_id", "bdate", ["first_name", "last_name"]
        )
        .groupBy(*id_columns, *distance_columns)
        .agg(F.min("bdate").alias("birthdate"))
        .select(*id_columns, "birthdate", *distance_columns)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer ID to a cluster of IDs transitively linked by shared customer numbers.

    Superseded records are included because they link a reopened account to its predecessor.
    """
    customers = Layers(spark, data_dir).bronze(CUSTOMERS).filter("cst_id IS NOT NULL")
    customer_numbers = customers.select(
        "cst_id", normalize_key(col("cst_key")).alias("number")
    ).filter("number != ''")
    # Linking each ID to the minimum ID for its number gives the same components as all pairs.
    id_ranges = customer_numbers.groupBy("number").agg(
        F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id")
    )
    shared_numbers = lookup(
        checkpoint(id_ranges.filter("first_id < last_id").drop("last_id")), "number"
    )
    edges = (
        left_join(customer_numbers, shared_numbers)
        .filter("cst_id > first_id")
        .select("cst_id", "first_id")
    )

    members = connected_components(edges.distinct()).toDF("customer_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("customer_id", col("cluster_id"))
    clustered_df = left_join(members, lookup(cluster_sizes, "cluster_id")).unionByName(
        roots
    )
    customer_ids = customers.selectExpr("cst_id AS customer_id").distinct()
    return customer_ids.join(clustered_df, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
