"""Near-duplicate customers: the same company under different ids.

Two customer records match when their normalised names, regions and segments
are equal.  Normalising: case-folded, accents kept, characters other than
letters, accent marks, digits and spaces removed, legal-form words dropped, spaces
collapsed.  Because the match is an equality on a blocking key, it is
transitive: the connected components of the pair graph are exactly the groups
of equal keys, so clusters are one aggregate -- no iterative graph search and
no pair generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legal-form words ignored when comparing company names.
LEGAL_FORMS = ("inc", "incorporated", "llc", "ltd", "co", "corp", "gmbh", "sa")


def normalised_name(name) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    cleaned = F.regexp_replace(F.replace(F.lower(c), F.lit("ß"), F.lit("ss")), r"[^\p{L}\p{M}\p{Nd} ]", "")
    words = F.filter(F.split(cleaned, " "), lambda w: (w != F.lit("")) & ~w.isin(*LEGAL_FORMS))
    return F.array_join(words, " ")


def matchable_customers(stg_customers: DataFrame) -> DataFrame:
    """First occurrence of each staged customer with a name, with its blocking key."""
    return (stg_customers.where((F.col("source_row_number") == 1) & F.col("customer_name").isNotNull())
            .select("customer_id", "region", "segment",
                    normalised_name("customer_name").alias("norm_name")))


def near_duplicate_pairs(stg_customers: DataFrame) -> DataFrame:
    """Every pair (a < b) with equal normalised name, region and segment (NULLs never equal).

    The result is pairwise by definition; the equi-join on the blocking key only
    compares records inside one block.
    """
    c = matchable_customers(stg_customers)
    a = c.select(F.col("customer_id").alias("customer_id_a"), "norm_name", "region", "segment")
    b = c.select(F.col("customer_id").alias("customer_id_b"), "norm_name", "region", "segment")
    return (a.join(b, ["norm_name", "region", "segment"])
            .where(F.col("customer_id_a") < F.col("customer_id_b"))
            .select("customer_id_a", "customer_id_b", "norm_name"))


def duplicate_clusters(stg_customers: DataFrame) -> DataFrame:
    """Customers in a group of two or more equal keys, named by the group's smallest id."""
    c = matchable_customers(stg_customers).where(
        F.col("region").isNotNull() & F.col("segment").isNotNull() & F.col("norm_name").isNotNull())
    key = ["norm_name", "region", "segment"]
    groups = (c.groupBy(*key).agg(F.min("customer_id").alias("cluster_id"),
                                  F.count_distinct("customer_id").alias("cluster_size"))
              .where(F.col("cluster_size") >= 2))
    return c.join(groups, key).select("customer_id", "cluster_id", F.col("cluster_size").cast("bigint"))
