"""Jobs over the shop's Parquet exports, each a function of (spark, folder).

``folder`` holds one Parquet table per name: ``products``, ``order_lines``,
``ratings``, ``audience``, ``shop_feed`` and ``rating_feed``. Every job reads
whole tables; Catalyst prunes the columns each one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators import baskets, cooccurrence as co, estimates, popular_pairs, rater_sketches, ratings as rt, scoring
from cobuy.operators.factorization import factorization_recommend
from cobuy.session import materialize, scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rt.latest_ratings(table(spark, folder, "ratings"))


def cooc(spark: SparkSession, folder: str) -> DataFrame:
    return co.cooccurrence(current_ratings(spark, folder))


def top10(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.recommend(current_ratings(spark, folder), n=10)


# -- order enrichment ------------------------------------------------------------------------------


# -- shop feed -----------------------------------------------------------------------------------


# -- rating feed ---------------------------------------------------------------------------------


# -- ratings ---------------------------------------------------------------------------------------

def dedupe_ratings(spark, folder):
    """Greatest counting rating per (user, item)."""
    return rt.dedupe_ratings(table(spark, folder, "ratings"))


def latest_ratings(spark, folder):
    """Current rating per (user, item): latest rated_at, ties to the greater rating."""
    return current_ratings(spark, folder)


def user_vectors(spark, folder):
    """One sparse rating vector per user."""
    return rt.user_vectors(current_ratings(spark, folder))


def ratings_by_item(spark, folder):
    """User vectors unnested into (item, user, rating) rows."""
    return rt.ratings_by_item(rt.user_vectors(current_ratings(spark, folder)))


def item_rater_counts(spark, folder):
    """Per item: raters, rating sum and mean."""
    return rt.item_rater_counts(current_ratings(spark, folder))


def user_pair_load(spark, folder):
    """Per user: items, self-join pairs and their share."""
    return rt.user_pair_load(current_ratings(spark, folder))


# -- co-occurrence -------------------------------------------------------------------------------

def item_pairs(spark, folder):
    """Every ordered pair of one user's items."""
    return co.item_pairs(current_ratings(spark, folder))


def cooccurrence(spark, folder):
    """The co-occurrence matrix in long form."""
    return cooc(spark, folder)


def cooccurrence_vectors(spark, folder):
    """One sparse co-occurrence row per item."""
    return co.cooccurrence_vectors(cooc(spark, folder))


def item_profiles(spark, folder):
    """Each item's raters beside its co-occurrence row."""
    current = current_ratings(spark, folder)
    return co.item_profiles(current, co.cooccurrence_vectors(co.cooccurrence(current)))


def item_scoring_load(spark, folder):
    """Per item: raters x neighbors partial products."""
    return co.item_scoring_load(cooc(spark, folder))


def similar_items_top10(spark, folder):
    """Per item, the ten other items most often rated by the same users."""
    return co.similar_items(cooc(spark, folder), 10)


def top_cooccurring_pairs(spark, folder):
    """The hundred most co-rated pairs of distinct items."""
    return co.top_pairs(cooc(spark, folder), 100)


def popular_items_top100(spark, folder):
    """The hundred items with the most raters."""
    return co.popular_items(current_ratings(spark, folder), 100)


# -- scoring ---------------------------------------------------------------------------------------

def partial_scores(spark, folder):
    """Rating x co-occurrence partial products."""
    current = current_ratings(spark, folder)
    return scoring.partial_scores(current, co.cooccurrence(current))


def score_items(spark, folder):
    """Score of every candidate item for every user."""
    current = materialize(current_ratings(spark, folder))
    return scoring.scores(current, scoring.stored_matrix(current))


def top_n_per_user(spark, folder):
    """Each user's ten best scored items."""
    return top10(spark, folder)


def recommend_top10(spark, folder):
    """Ratings in, each user's ten best items out."""
    return top10(spark, folder)


def recommend_exclude_rated(spark, folder):
    """Each user's ten best items among those not yet rated."""
    return scoring.recommend(current_ratings(spark, folder), n=10, exclude_rated=True)


def recommend_for_audience(spark, folder):
    """Ten best items for the users on the audience lists, matrix over all users."""
    return scoring.recommend(current_ratings(spark, folder), n=10, users=table(spark, folder, "audience"))


def exact_top10_pruned(spark, folder):
    """Each user's ten best items, without scoring those that can't be among them."""
    return scoring.recommend(current_ratings(spark, folder), n=10, prune=True)


def recommend_top10_min_support(spark, folder):
    """Ten best per user from the pairs of items that at least two users share."""
    return scoring.recommend_min_support(current_ratings(spark, folder), least=2, n=10)


def scores_for_items(spark, folder):
    """Every user's score of the items that campaigns push."""
    return scoring.scores_for_items(current_ratings(spark, folder), table(spark, folder, "campaign_items"))


def explain_recommendations(spark, folder):
    """Ten best unrated items per user, each with the rated item that speaks most for it."""
    return scoring.explain_recommendations(current_ratings(spark, folder), n=10)


def already_rated_share(spark, folder):
    """How much of the top-ten output repeats already rated items."""
    current = current_ratings(spark, folder)
    return scoring.already_rated_share(scoring.recommend(current, n=10), current)


def item_recommendation_counts(spark, folder):
    """Per recommended item: users, already-rated users and best rank."""
    current = current_ratings(spark, folder)
    return scoring.item_recommendation_counts(scoring.recommend(current, n=10), current)


def matrix_factorization_recommend(spark, folder):
    """Ten best per user by ALS predicted rating."""
    return factorization_recommend(spark, current_ratings(spark, folder), n=10)


# -- estimates -------------------------------------------------------------------------------------

def approx_item_rater_counts(spark, folder):
    """Estimated distinct raters per item."""
    return estimates.approx_item_rater_counts(table(spark, folder, "ratings"))


def approx_distinct_counts(spark, folder):
    """Estimated distinct users, items and current ratings."""
    return estimates.approx_distinct_counts(table(spark, folder, "ratings"))


def approx_items_per_user_quantiles(spark, folder):
    """Approximate quantiles of current items per user."""
    return estimates.approx_items_per_user_quantiles(current_ratings(spark, folder))


def approx_top_cooccurring_pairs(spark, folder):
    """The most co-rated pairs, without counting items that are rated too rarely to be in one."""
    return estimates.approx_top_pairs(current_ratings(spark, folder), 100)


def approx_similar_items(spark, folder):
    """Pairs of items with similar raters, whatever their popularity."""
    return popular_pairs.similar_items_estimate(current_ratings(spark, folder))


def approx_campaign_overlap(spark, folder):
    """Per pair of campaigns: users who know titles of either, and of both."""
    sketches = materialize(rater_sketches.item_raters(current_ratings(spark, folder)))
    return rater_sketches.campaign_overlap(sketches, table(spark, folder, "campaign_items"))


def popular_cooccurrence(spark, folder, items: int = 1000):
    """Exact co-occurrence counts among the most rated items."""
    current = materialize(current_ratings(spark, folder))
    return popular_pairs.popular_cooccurrence(current, co.popular_items(current, items))
