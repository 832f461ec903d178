"""Recommend products from what users clicked, by factorising the matrix of users and products.

Each user and each product gets a short vector, learned so that their product is near 1 where the user
clicked the product, the surer the more often, and near 0 elsewhere. The best products of each user are
found block by block of users and products, so no table of all pairs is made.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ranking import top_k_per_group
from shopflow.operators.relational import index_by_order

FACTORS = 8
ITERATIONS = 8
PENALTY = 0.1
POPULARITY = 0.3
"""Weight of the share of users who clicked a product, beside the interest of the user alone."""


def recommended_products(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products each user will most likely click: ``user_id``, ``rank``, ``product_id``, ``score``.

    ``clicks`` has a row with ``user_id`` and ``product_id`` for each click. Every user in it gets ``n``
    different products, or all where there are fewer. Those of most interest to the user compete with those
    most users clicked, so a user with a single click gets a sensible list too. ``score`` is the predicted
    interest plus the share of users who clicked the product. Ties go to the smaller product_id.
    """
    counts = clicks.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("clicks"))
    # Factorisation needs ids that fit into 32 bits.
    users = index_by_order(counts.select("user_id").distinct(), ["user_id"], "user").withColumn("user", F.col("user").cast("int"))
    readers = counts.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))
    products = index_by_order(readers, ["product_id"], "product").withColumn("product", F.col("product").cast("int"))
    ratings = counts.join(users, "user_id").join(products, "product_id") \
        .select("user", "product", F.log1p("clicks").cast("float").alias("rating"))
    if users.isEmpty():
        return clicks.select("user_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score")).limit(0)
    model = ALS(userCol="user", itemCol="product", ratingCol="rating", implicitPrefs=True, rank=FACTORS,
                maxIter=ITERATIONS, regParam=PENALTY, seed=1, coldStartStrategy="nan").fit(ratings)
    own = model.recommendForAllUsers(int(n)).select("user", F.explode("recommendations.product").alias("product"))
    popular = [row["product"] for row in products.orderBy(F.desc("users"), "product_id").limit(int(n)).collect()]
    candidates = own.union(users.select("user", F.explode(F.lit(popular)))).distinct()
    share = F.col("users") / F.lit(users.count())
    scored = model.transform(candidates).join(products, "product").join(users, "user") \
        .select("user_id", "product_id", (F.col("prediction").cast("double") + POPULARITY * share).alias("score"))
    return top_k_per_group(scored, ["user_id"], int(n), [F.desc("score"), F.asc("product_id")]) \
        .select("user_id", F.col("rank").cast("int"), "product_id", "score")
