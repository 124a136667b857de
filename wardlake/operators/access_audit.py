"""Use of data products that no approved access covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Looking at a catalog page (VIEW) needs no access.
USES = ["DOWNLOAD", "QUERY", "API_ACCESS"]


def unapproved_data_use(entries: DataFrame) -> DataFrame:
    """Users and products with at least one use that wasn't covered at that time.

    ``entries`` is the export of the catalog. Owners and stewards may always use their
    product. Others need a request that was granted at or before the use and ends after it;
    an approved request without an end never ends, an expired one without it covers nothing.

    What a user may do with a product is gathered into one row of distinct periods before
    it meets the uses, so requests never multiply uses and a popular product can be
    split over many tasks.
    """
    def kind(name: str) -> DataFrame:
        return entries.where(F.col("entry_type") == name)

    always = F.lit(None).cast("timestamp")
    people = kind("data_products").select(F.explode(F.array("owner_id", "steward_id")).alias("user_id"), F.col("entry_id").alias("product_id"),
                                          always.alias("begins"), always.alias("ends"))
    requests = kind("access_requests").where(
        "granted_at IS NOT NULL AND (status = 'APPROVED' OR (status = 'EXPIRED' AND expires_at IS NOT NULL))"
    ).select(F.col("requester_id").alias("user_id"), "product_id", F.col("granted_at").alias("begins"), F.col("expires_at").alias("ends"))
    allowed = people.unionByName(requests).groupBy("user_id", "product_id").agg(F.collect_set(F.struct("begins", "ends")).alias("periods"))
    uses = kind("usage_metrics").where(
        F.col("action").isin(USES) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select("user_id", "product_id", "timestamp")
    at = F.col("timestamp")
    covered = F.exists("periods", lambda p: (p["begins"].isNull() | (p["begins"] <= at)) & (p["ends"].isNull() | (p["ends"] > at)))
    open_use = F.when(~F.coalesce(covered, F.lit(False)), at)
    return uses.join(allowed, ["user_id", "product_id"], "left").select("user_id", "product_id", open_use.alias("open_use")).groupBy(
        "user_id", "product_id").agg(
        F.count("open_use").alias("uncovered_uses"), F.min("open_use").alias("first_use"), F.max("open_use").alias("last_use"),
        F.count(F.lit(1)).alias("total_uses")).where("uncovered_uses > 0")
