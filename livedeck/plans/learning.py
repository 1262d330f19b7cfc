"""Graph and model jobs: card centrality, viewer-card pick affinity, round outcome prediction."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck.functions.text import card_id_list
from livedeck.operators import rounds as rounds_ops
from livedeck.operators.graph import weighted_pagerank
from livedeck.plans.reports import card_pair_cooccurrence
from livedeck.runtime import Scratch
from livedeck.sources.tables import events, read_table

# ALS settings: factor rank, regularisation, iterations and the implicit-feedback weight.
AFFINITY_RANK = 8
AFFINITY_REG = 0.1
AFFINITY_ITERATIONS = 10
AFFINITY_ALPHA = 10.0
# Share of rounds held out to measure the outcome classifier.
HOLDOUT_FRACTION = 0.2
CARD_FEATURES = 1 << 12


def card_cooccurrence_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of regular cards in the graph of cards dealt together, weighted by shared deals."""
    nodes = (
        read_table(spark, root, "card_hands")
        .filter(F.col("match_end_card") == F.lit(False))
        .select(F.col("card_id").alias("node"))
        .distinct()
    )
    edges = card_pair_cooccurrence(spark, root).select(
        F.col("card_a").alias("a"), F.col("card_b").alias("b"), F.col("deals").cast("double").alias("w")
    )
    return weighted_pagerank(nodes, edges).select(F.col("node").alias("card_id"), "score")


def pick_counts(ev: DataFrame) -> DataFrame:
    """(user_id, card_id, picks) over distinct pick events with a viewer and a card."""
    return (
        ev.filter((F.col("message_type_id") == rounds_ops.PICK) & F.col("user_id").isNotNull()
                  & F.col("selected_card_id").isNotNull())
        .select("event_id", "user_id", "selected_card_id")
        .dropDuplicates()
        .groupBy("user_id", F.col("selected_card_id").cast("int").alias("card_id"))
        .agg(F.count(F.lit(1)).cast("float").alias("picks"))
    )


def fit_pick_affinity(picks: DataFrame, rank: int = AFFINITY_RANK, seed: int = 7):
    """Implicit-feedback ALS on pick counts; viewer ids must fit 32 bits (checked)."""
    too_big = picks.filter((F.col("user_id") > 2**31 - 1) | (F.col("user_id") < -(2**31))).limit(1).count()
    if too_big:
        raise ValueError("viewer ids beyond 32 bits need an id mapping before ALS")
    als = ALS(rank=rank, regParam=AFFINITY_REG, maxIter=AFFINITY_ITERATIONS, implicitPrefs=True, alpha=AFFINITY_ALPHA,
              userCol="user", itemCol="card_id", ratingCol="picks", coldStartStrategy="drop", seed=seed)
    return als.fit(picks.withColumn("user", F.col("user_id").cast("int")))


def number_viewers(picks: DataFrame, scratch: Scratch) -> DataFrame:
    """``(user_id, viewer)``: the viewers of ``picks``, numbered from 0 without gaps.

    Each task numbers its own viewers; the sizes of earlier tasks' shares are added.
    """
    laid = scratch.store(picks.select("user_id").distinct().withColumn("at", F.monotonically_increasing_id()))
    laid = laid.withColumn("share", F.shiftright("at", 33))
    before = F.sum("count").over(Window.orderBy("share")) - F.col("count") - F.shiftleft("share", 33)
    return laid.join(laid.groupBy("share").count().select("share", before.alias("shift")), "share").select(
        "user_id", (F.col("at") + F.col("shift")).alias("viewer"))


def pick_affinity_factors(picks: DataFrame) -> DataFrame:
    """Latent factors of the viewers and cards of ``picks``: kind, id, factors; none without picks.

    The model takes ids of 32 bits only, so it sees the viewers' numbers.
    """
    spark = picks.sparkSession
    if picks.isEmpty():
        return spark.createDataFrame([], "kind string, id bigint, factors array<float>")
    with Scratch(spark, "pick-affinity") as scratch:
        numbers = scratch.store(number_viewers(picks, scratch))
        model = fit_pick_affinity(picks.join(numbers, "user_id").drop("user_id").withColumnRenamed("viewer", "user_id"))
        viewers = model.userFactors.join(numbers, F.col("id") == F.col("viewer")).select(
            F.lit("viewer").alias("kind"), F.col("user_id").alias("id"), F.col("features").alias("factors"))
        cards = model.itemFactors.select(
            F.lit("card").alias("kind"), F.col("id").cast("long").alias("id"), F.col("features").alias("factors"))
        return scratch.keep(viewers.unionByName(cards))


def viewer_pick_affinity_factors(spark: SparkSession, root: str) -> DataFrame:
    """Latent factors of viewers and cards learned from picks: kind, id, factors.

    The score of viewer u for card c is the dot product of their factors; higher means the
    viewer is more likely to pick the card.
    """
    return pick_affinity_factors(pick_counts(events(spark, root)))


def round_features(ev: DataFrame) -> DataFrame:
    """One row per finished round: end id, game, hand and pick features, and the outcome type."""
    rows = rounds_ops.rounds(ev)
    per_round = rows.groupBy("end_event_id").agg(
        F.first("game_id").alias("game_id"),
        F.first("reshuffle_count").cast("double").alias("reshuffles"),
        F.first("final_hand").alias("final_hand"),
        F.first("final_special_hand").alias("final_special_hand"),
        F.count("picked_card_id").cast("double").alias("picks"),
        F.collect_set("picked_card_id").alias("_picked"),
    )
    ends = ev.filter(F.col("message_type_id").between(2, 6)).select(
        F.col("event_id").alias("end_event_id"), F.col("message_type_id").cast("double").alias("label")
    ).dropDuplicates()
    hand = card_id_list(F.col("final_hand"))
    special = card_id_list(F.col("final_special_hand"))
    return per_round.join(ends, "end_event_id").select(
        "end_event_id", "label", F.col("game_id").cast("double").alias("game"), "reshuffles", "picks",
        F.size(hand).cast("double").alias("hand_size"),
        F.concat(
            F.transform(hand, lambda c: F.concat(F.lit("h"), c.cast("string"))),
            F.transform(special, lambda c: F.concat(F.lit("m"), c.cast("string"))),
            F.transform(F.col("_picked"), lambda c: F.concat(F.lit("p"), c.cast("string"))),
        ).alias("tokens"),
    ).na.fill({"game": -1.0})


def outcome_pipeline() -> Pipeline:
    encode = OneHotEncoder(inputCols=["game_index"], outputCols=["game_vec"], handleInvalid="keep")
    cards = HashingTF(inputCol="tokens", outputCol="card_vec", numFeatures=CARD_FEATURES)
    assemble = VectorAssembler(inputCols=["game_vec", "card_vec", "reshuffles", "picks", "hand_size"], outputCol="features")
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encode, cards, assemble, model])


def round_outcome_classifier(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Train on completed rounds and predict the outcome of held-out rounds.

    Returns end_event_id, label (the true outcome type), prediction and the probability of
    the predicted outcome for every held-out round.
    """
    data = round_features(events(spark, root)).withColumn("game_index", F.col("game") + 1.0)
    train, test = data.randomSplit([1.0 - HOLDOUT_FRACTION, HOLDOUT_FRACTION], seed=seed)
    model = outcome_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select(
        "end_event_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )
