"""Reports on rating changes across versions and on predictive accuracy.

Windows partitioned by player are safe from skew: the history has one row per player and version.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rungboard.config import UPDATE_RULE, RatingRule
from rungboard.functions.dates import month_start
from rungboard.functions.rating import expected_score
from rungboard.functions.text import normalize_team
from rungboard.ladder.history import rating_history, filter_valid_ratings, get_snapshot
from rungboard.ladder.rating import with_favourite_perspective
from rungboard.ladder.records import register, build_store_directory
from rungboard.operators.calendar import distinct_dates
from rungboard.operators.joins import lookup
from rungboard.operators.ranking import top_per_group, with_rank
from rungboard.operators.sides import exclude_byes
from rungboard.sources.schemas import ENTRY_KEY


def _player_history_window() -> WindowSpec:
    return Window.partitionBy("player").orderBy("version")


def _with_previous_value(
    history: DataFrame, column: str, versions: DataFrame
) -> DataFrame:
    """Add `previous`: the player's value in the immediately preceding version in `versions`."""
    indexed = lookup(history, distinct_dates(versions, "version"), "version")
    is_consecutive = (
        F.lag("date_index").over(_player_history_window()) == F.col("date_index") - 1
    )
    previous = F.when(is_consecutive, F.lag(column).over(_player_history_window()))
    return indexed.select(*history.columns, previous.alias("previous"))


def rating_intervals(ratings: DataFrame) -> DataFrame:
    """Collapse consecutive equal ratings into SCD Type 2 intervals, `[valid_from, valid_to)`."""
    previous_rating = F.lag("rating").over(_player_history_window())
    flagged = rating_history(ratings).select(
        "*",
        F.row_number().over(_player_history_window()).alias("place"),
        F.count("*").over(Window.partitionBy("player")).alias("places"),
        F.col("rating").eqNullSafe(previous_rating).alias("unchanged"),
    )
    next_start = F.coalesce(
        F.lead("place").over(_player_history_window()), F.col("places") + 1
    )
    return flagged.where("place = 1 OR NOT unchanged").select(
        "player",
        F.col("version").alias("valid_from"),
        F.lead("version").over(_player_history_window()).alias("valid_to"),
        "rating",
        (next_start - F.col("place")).alias("versions"),
    )


def rank_history(ratings: DataFrame) -> DataFrame:
    """Rank players in each version and compute the places gained since the previous version."""
    ranked = with_rank(rating_history(ratings), F.col("rating"), ["version"])
    return _with_previous_value(ranked, "rank", ratings).selectExpr(
        "version", "player", "rating", "rank", "previous - rank AS places_gained"
    )


def rating_movers(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the players with the largest rating gains and losses in each version."""
    history = _with_previous_value(
        rating_history(exclude_byes(ratings)), "rating", ratings
    )
    changes = history.withColumn("delta", F.expr("rating - previous")).where(
        "delta <> 0"
    )
    changes = changes.withColumn("direction", F.expr("IF(delta > 0, 'up', 'down')"))
    window = Window.partitionBy("version", "direction").orderBy(
        F.abs("delta").desc(), "player"
    )
    movers = top_per_group(changes, F.row_number().over(window), "position", top_n)
    return movers.select(
        "version", "direction", "position", "player", "rating", "delta"
    )


def rating_drift(ratings: DataFrame) -> DataFrame:
    """Summarize the rating distribution and count new and changed ratings in each version."""
    history = filter_valid_ratings(ratings)
    return (
        _with_previous_value(history, "rating", history)
        .groupBy("version")
        .agg(
            F.count("*").alias("players"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_pop("rating").alias("stddev_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.count_if(F.isnull("previous")).alias("newcomers"),
            F.count_if(F.expr("previous <> rating")).alias("moved"),
        )
    )


def city_leaderboards(
    ratings: DataFrame, entries: DataFrame, stores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top-rated players per city, assigning each to the city where they entered most."""
    store_entries = (
        exclude_byes(entries)
        .where("store IS NOT NULL")
        .select(*ENTRY_KEY, "store")
        .distinct()
    )
    city_entries = lookup(
        store_entries,
        build_store_directory(stores).where("city IS NOT NULL"),
        "store",
        "inner",
    )
    entry_counts = city_entries.groupBy("player", "city").count()
    home_cities = entry_counts.groupBy("player").agg(
        F.expr("min_by(city, struct(-count, city)) AS city")
    )
    city_ratings = (
        get_snapshot(ratings).where("rating IS NOT NULL").join(home_cities, "player")
    )
    rank = F.rank().over(Window.partitionBy("city").orderBy(F.desc("rating")))
    return top_per_group(city_ratings, rank, "rank", top_n).select(
        "city", "rank", "player", "rating"
    )


def team_standings(players: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank teams by their members' mean current rating, compared to six decimal places."""
    members = register(players).select("player", normalize_team("team").alias("team"))
    rated_members = members.join(get_snapshot(ratings), "player").dropna()
    teams = rated_members.groupBy("team").agg(
        F.count("*").alias("members"),
        F.avg("rating").alias("mean_rating"),
        F.expr("min_by(player, struct(-rating, player)) AS best_player"),
    )
    return with_rank(teams, F.round("mean_rating", 6))


def rating_calibration(
    matches: DataFrame, rule: RatingRule = UPDATE_RULE, bin_width: int = 50
) -> DataFrame:
    """Compare the favourite's expected and actual scores, binned by rating gap."""
    expected = expected_score(F.col("gap"), F.lit(0.0), rule.scale)
    return (
        with_favourite_perspective(matches)
        .withColumn("expected", expected)
        .groupBy((bin_width * F.floor(F.col("gap") / bin_width)).alias("gap_from"))
        .agg(
            F.count("*").alias("matches"),
            F.avg("expected").alias("mean_expected"),
            F.avg("actual").alias("mean_actual"),
            F.expr("avg(pow(actual - expected, 2)) AS mean_squared_error"),
        )
    )


def biggest_upsets(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top wins by lower-rated players, ranked by rating gap."""
    upsets = (
        with_favourite_perspective(matches)
        .where("gap > 0 AND actual = 0")
        .withColumn("month_start", month_start("event_date"))
    )
    rank = F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("gap")))
    return top_per_group(upsets, rank, "rank", top_n).selectExpr(
        "month_start",
        "rank",
        "tournament_id",
        "round_no",
        "IF(score_a > score_b, player_a, player_b) AS winner",
        "IF(score_a > score_b, player_b, player_a) AS loser",
        "gap",
    )
