"""Personal offers from what customers of similar taste bought.

Customers are clustered by their purchases, each cluster ranks its own products and the overall
leaders, and a customer gets the best products of that ranking which they have not bought. No
customer or cluster is ever scored against every product: the work grows with the purchases.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_all
from tillbook.operators.joins import Lookup
from tillbook.operators.ranking import top_n_per_group, with_position
from tillbook.scratch import materialize, measured, stage

# With this many features per product, few products are hashed to the same one.
_FEATURES_PER_PRODUCT = 4

# Centres are dense, and every step collects and broadcasts them. This many weights take 16 MB.
_MODEL_WEIGHTS = 2**21

# A cluster's ranking is blended with the overall one, as if it had this many average members more.
_PRIOR_CUSTOMERS = 30

_RANKS_PER_ROW = 1024


def get_distinct_purchases(sales: DataFrame) -> DataFrame:
    """Who bought what: distinct ``(customer_id, description)`` with a positive quantity."""
    bought = sales.filter(F.col("description").isNotNull() & (F.col("quantity") > 0))
    return bought.select("customer_id", "description").distinct()


def choose_feature_count(products: int, clusters: int = 1) -> int:
    """Enough features for a catalogue of this size, as far as a model of ``clusters`` has room."""
    enough = 2 ** (_FEATURES_PER_PRODUCT * products - 1).bit_length()
    return min(enough, max(_MODEL_WEIGHTS // clusters, 1))


def _taste_clusters(
    bought: DataFrame, clusters: int, features: int, seed: int
) -> DataFrame:
    """Each customer's number of ``products`` and ``cluster``, by k-means on TF-IDF vectors."""
    # HashingTF hashes as SQL does. One product per feature bounds even the largest account's list.
    profiles, size = measured(
        bought.groupBy("customer_id", F.pmod(F.hash("popularity"), F.lit(features)))
        .agg(F.min("popularity").alias("token"), F.count("*").alias("products"))
        .groupBy("customer_id")
        .agg(
            F.collect_list("token").alias("tokens"), F.sum("products").alias("products")
        ),
        customers=F.count("*"),
    )
    if not size["customers"] or clusters == 1:
        return profiles.withColumn("cluster", F.lit(0))
    # The block solver fails when equal profiles leave fewer centres than were asked for.
    means = KMeans(k=clusters, seed=seed, initMode="random", maxIter=10, solver="row")
    steps = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=features),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        means.setPredictionCol("cluster"),
    ]
    return Pipeline(stages=steps).fit(profiles).transform(profiles)


def _rank_products_by_cluster(
    bought: DataFrame, catalogue: DataFrame, members: Lookup, n: int
) -> DataFrame:
    """Each cluster's products, ranked by buyers there and overall as deep as its members need.

    A product that no member bought ranks by its overall buyers alone, so only the overall leaders
    down to that depth can make the list.
    """
    depths = members.table.groupBy("cluster").agg(F.max("products").alias("products"))
    leaders = _explode_candidate_ranks(depths, n).select(
        "cluster", F.col("rank").alias("popularity")
    )
    candidates = materialize(
        union_all([bought.select("cluster", "popularity", "customer_id"), leaders])
        .groupBy("cluster", "popularity")
        .agg(F.count("customer_id").alias("inside"))
    )
    prior = F.col("buyers") * _PRIOR_CUSTOMERS / max(members.metrics["customers"], 1)
    scored = candidates.join(catalogue, "popularity")
    return (
        with_position(
            scored, [(F.col("inside") + prior).desc(), "description"], by=["cluster"]
        )
        .join(F.broadcast(depths), "cluster")
        .filter(F.col("position") <= F.col("products") + n)
        .select("cluster", "popularity", "description", F.col("position").alias("rank"))
    )


def _explode_candidate_ranks(members: DataFrame, n: int) -> DataFrame:
    """Ranks 1 to ``products + n`` for each row, of which at least ``n`` are not bought."""
    depth = F.col("products") + n
    start = F.col("start")
    starts = F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_ROW))
    ranks = F.sequence(start, F.least(start + _RANKS_PER_ROW - 1, depth))
    return members.withColumn("start", F.explode(starts)).select(
        *members.drop("products").columns, F.explode(ranks).alias("rank")
    )


def recommend(
    sales: DataFrame,
    n: int = 10,
    clusters: int = 32,
    features: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """For every buyer, ``n`` products that others bought and they did not, best first.

    By default the number of ``features`` follows the catalogue until the model takes 16 MB. Beyond
    that more products share a feature; every purchase still counts, and any product can be offered.
    """
    bought = stage(get_distinct_purchases(sales))
    buyers = bought.groupBy("description").agg(F.count("*").alias("buyers"))
    ranked = with_position(buyers, [F.desc("buyers"), "description"])
    catalogue = Lookup(
        ranked.withColumnRenamed("position", "popularity"), products=F.count("*")
    )
    features = features or choose_feature_count(catalogue.metrics["products"], clusters)
    # Each join is stored, so that its table is broadcast once and not together with the others.
    bought = catalogue.join_to(
        bought, ["description"], columns=["description", "popularity"]
    )
    bought = stage(bought.drop("description"))
    tastes = _taste_clusters(bought, clusters, features, seed)
    members = Lookup(
        tastes.select("customer_id", "cluster", "products"), customers=F.count("*")
    )
    bought = stage(members.join_to(bought, ["customer_id"]))
    rankings = Lookup(_rank_products_by_cluster(bought, catalogue.table, members, n))
    product = ["cluster", "popularity"]
    taken = rankings.join_to(bought, product, columns=[*product, "rank"])
    taken = taken.filter(F.col("rank") <= F.col("products") + n).select(
        "customer_id", "rank"
    )
    free = _explode_candidate_ranks(members.table, n).join(
        taken, ["customer_id", "rank"], "left_anti"
    )
    offers = materialize(top_n_per_group(free, ["customer_id"], ["rank"], n))
    return rankings.join_to(offers, ["cluster", "rank"]).select(
        "customer_id", "position", "description"
    )


def with_hits(offers: DataFrame, later_sales: DataFrame) -> DataFrame:
    """Add ``hit``: whether the customer went on to buy the offered product."""
    hits = get_distinct_purchases(later_sales).withColumn("hit", F.lit(True))
    marked = offers.join(hits, ["customer_id", "description"], "left").fillna(
        False, "hit"
    )
    return marked.select(*offers.columns, "hit")
