"""What authors do to ratings: groups that post each other's texts, and stars freed from harshness.

Each function takes (spark, tables_dir).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.text import clean_text, split_on_space
from reviewlab.operators.components import connected_components
from reviewlab.plans.recipes import materialize
from reviewlab.sources import reviews as rv
from reviewlab.sources import tables as tb

EFFECT_PENALTY = 5.0
#: How far the squared residual falls, relative to its start, before effects count as solved.
SOLVED = 1e-22


def text_fingerprint(text: str, min_tokens: int = 10) -> Column:
    """A digest of the words without digits, null for texts of fewer than ``min_tokens`` such words."""
    words = F.filter(split_on_space(clean_text(text)), lambda t: (t != "") & ~t.rlike("[0-9]"))
    return F.when(F.size(words) >= min_tokens, F.sha2(F.array_join(words, " "), 256))


def review_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that post each other's texts, over both feeds.

    Each author of a shared text is linked to the text's first author only,
    so a text that very many accounts post adds one link for each of them.
    """
    columns = ["user_id", "text"]
    rows = tb.rated_reviews(spark, tables_dir).select(columns).unionByName(tb.unrated_reviews(spark, tables_dir).select(columns))
    texts = materialize(rows.where("user_id is not null").select("user_id", text_fingerprint("text").alias("print"))
                        .where("print is not null").distinct())
    shared = texts.groupBy("print").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    posted = materialize(texts.join(shared, "print").select("user_id", "first"))
    rings = materialize(connected_components(posted.select(F.col("user_id").alias("a"), F.col("first").alias("b"))))
    sizes = rings.groupBy("root").agg(F.count("*").alias("n_authors"))
    n_texts = posted.groupBy("user_id").agg(F.count("*").alias("n_texts"))
    return rings.join(sizes, "root").join(n_texts, F.col("node") == F.col("user_id")).select(
        "user_id", F.col("root").alias("ring_id"), "n_authors", "n_texts")


def restaurant_effects(cells: DataFrame, mean: float, penalty: float = EFFECT_PENALTY) -> DataFrame:
    """(restaurant_id, effect) that explain the stars best together with one effect for each author.

    ``cells`` (restaurant_id, user_id, n, stars) holds the number and sum of
    stars for each pair. The squared error plus ``penalty`` times all squared
    effects is least. Author effects follow from those of restaurants, which
    leaves one linear system in the latter; it is solved by conjugate
    gradients, each step two joins with ``cells``.
    """
    known = cells.where("user_id is not null")
    weights = known.groupBy("user_id").agg((F.sum("n") + penalty).alias("weight"), F.sum(F.col("stars") - mean * F.col("n")).alias("excess"))
    weights = materialize(weights)

    def through_authors(of_author: DataFrame) -> DataFrame:
        """What author effects (user_id, effect) add up to for each restaurant."""
        return known.join(of_author, "user_id").groupBy("restaurant_id").agg(F.sum(F.col("n") * F.col("effect")).alias("through"))

    def dot(state: DataFrame, a: str, b: str) -> float:
        return state.agg(F.sum(F.col(a) * F.col(b))).first()[0] or 0.0

    own = cells.groupBy("restaurant_id").agg((F.sum("n") + penalty).alias("size"), F.sum(F.col("stars") - mean * F.col("n")).alias("excess"))
    start = own.join(through_authors(weights.select("user_id", (F.col("excess") / F.col("weight")).alias("effect"))), "restaurant_id", "left")
    rest = F.col("excess") - F.coalesce("through", F.lit(0.0))
    state = materialize(start.select("restaurant_id", "size", F.lit(0.0).alias("effect"), rest.alias("rest"),
                                     (rest / F.col("size")).alias("scaled"), (rest / F.col("size")).alias("step")))
    error = first_error = dot(state, "rest", "scaled")
    while error > SOLVED * first_error:
        moved = known.join(state.select("restaurant_id", "step"), "restaurant_id").groupBy("user_id").agg(
            F.sum(F.col("n") * F.col("step")).alias("moved")).join(weights, "user_id").select(
            "user_id", (F.col("moved") / F.col("weight")).alias("effect"))
        state = materialize(state.join(through_authors(moved), "restaurant_id", "left").withColumn(
            "image", F.col("size") * F.col("step") - F.coalesce("through", F.lit(0.0))).drop("through"))
        length = error / dot(state, "step", "image")
        rest = F.col("rest") - length * F.col("image")
        state = state.select("restaurant_id", "size", (F.col("effect") + length * F.col("step")).alias("effect"),
                             rest.alias("rest"), (rest / F.col("size")).alias("scaled"), "step")
        before, error = error, dot(state, "rest", "scaled")
        state = state.withColumn("step", F.col("scaled") + error / before * F.col("step"))
    return state.select("restaurant_id", "effect")


def fair_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star averages freed from their authors' harshness or leniency, and cautious where reviews are few."""
    reviews = rv.training_reviews(tb.rated_reviews(spark, tables_dir), ["review_id", "restaurant_id", "user_id", "rating"])
    cells = materialize(reviews.where("restaurant_id is not null").groupBy("restaurant_id", "user_id").agg(
        F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("stars")))
    mean = cells.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    given = cells.groupBy("restaurant_id").agg(F.sum("n").alias("n_reviews"), (F.sum("stars") / F.sum("n")).alias("given_stars"))
    return given.join(restaurant_effects(cells, mean), "restaurant_id").select(
        "restaurant_id", "n_reviews", "given_stars", (F.col("effect") + mean).alias("fair_stars"))
