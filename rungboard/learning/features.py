"""Feature engineering for league matches: factions, as-of ratings and store location."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungboard.config import LEAGUE_PATTERN, OPENING_DATE
from rungboard.functions.dates import date_literal
from rungboard.functions.rating import outcome_label
from rungboard.ladder.history import (
    with_rating_before_week,
    rating_history,
    rating_timeline,
)
from rungboard.ladder.lineups import with_entries
from rungboard.ladder.records import attach_store
from rungboard.operators.hot_keys import HotKeys, hot_keys, is_in_keys
from rungboard.operators.sides import (
    SIDES,
    filter_contested,
    hot_players,
    drop_score_and_opponent_columns,
    unpivot_sides,
)
from rungboard.session import run_in_parallel
from rungboard.sources.schemas import RESULT_COLUMNS

EVENT_CONTEXT_COLUMNS = ["event_date", "store", "status", "region", "city"]
SIDE_COLUMNS = ["faction_a", "faction_b", "rating_a", "rating_b"]
FEATURE_COLUMNS = [*RESULT_COLUMNS, *SIDE_COLUMNS, *EVENT_CONTEXT_COLUMNS]
TRAINING_COLUMNS = [
    "tournament_id",
    "round_no",
    "player",
    "faction",
    "rating",
    *EVENT_CONTEXT_COLUMNS,
    "target",
]


def filter_league(df: DataFrame, pattern: str = LEAGUE_PATTERN) -> DataFrame:
    """Keep rows whose `game` matches a case-sensitive regular expression."""
    return df.where(F.col("game").rlike(pattern))


def league_matches(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Return deduplicated league results with both factions, date, store and status.

    Match-level columns come from side b's entry, so matches without one are dropped. `copies_a`
    and `copies_b` count the source rows for each side's entry.
    """
    match_columns = "event_date", "store", "status", "game"
    matches = with_entries(results, entries, "faction", *match_columns).selectExpr(
        *RESULT_COLUMNS,
        *(f"entry_{side}.faction AS faction_{side}" for side in SIDES),
        *(f"entry_b.{name}" for name in match_columns),
        *(f"copies_{side}" for side in SIDES),
    )
    return filter_league(matches).drop("game")


def filter_reliable_ratings(ratings: DataFrame, since: date | None = None) -> DataFrame:
    """Keep versions on or after `since` or, if it is omitted, in August to December of any year."""
    if since is None:
        return ratings.where(F.month("version") >= OPENING_DATE.month)
    return ratings.where(F.col("version") >= date_literal(since))


def traced_match_features(
    results: DataFrame, entries: DataFrame, ratings: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build `FEATURE_COLUMNS` for league matches, listing duplicate lookup keys in `conflicts`.

    Each side gets its latest reliable rating on or before the event date, falling back to the
    earliest on or after it. Either may leak the match outcome; use `pre_match_features` to
    avoid target leakage.
    """
    matches, timeline, hot, hot_stores = _prepare_lookups(results, entries, ratings)
    for side in SIDES:
        player_col = f"player_{side}"
        event_date = F.col("event_date")
        joined = timeline.with_fallback(
            matches, player_col, event_date, "found", "rating", hot
        )
        matches = joined.selectExpr(
            "* EXCEPT (found)",
            f"found.rating AS rating_{side}",
            _conflict_keys_sql(player_col, f"copies_{side}") + f" AS conflicts_{side}",
        )
    conflicts_sql = "array_compact(concat(conflicts_a, conflicts_b)) AS conflicts"
    return attach_store(matches, stores, hot_stores).selectExpr(
        *FEATURE_COLUMNS, conflicts_sql
    )


def traced_training_rows(
    results: DataFrame, entries: DataFrame, ratings: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the `training_rows` of `traced_match_features`, with per-side `conflicts`.

    Each row needs only its own rating, so unpivoting first takes one rating lookup instead of two.
    """
    matches, timeline, hot, hot_stores = _prepare_lookups(results, entries, ratings)
    # Rows are still clustered by tournament here, so this shuffle compresses well.
    matches = attach_store(matches, stores, hot_stores)
    # Rows from different matches can be identical, so salt hot players with a hash of the match.
    sides = _to_labelled_sides(matches.withColumn("row_seq", F.hash(*RESULT_COLUMNS)))
    sides = sides.withColumn(
        "row_seq", F.when(is_in_keys("player", hot), F.col("row_seq"))
    )
    joined = timeline.with_fallback(
        sides, "player", F.col("event_date"), "found", "rating", hot
    )
    conflicts_sql = (
        f"array_compact({_conflict_keys_sql('player', 'copies')}) AS conflicts"
    )
    return joined.selectExpr("*", "found.rating").selectExpr(
        *TRAINING_COLUMNS, conflicts_sql
    )


def _prepare_lookups(
    results: DataFrame, entries: DataFrame, ratings: DataFrame
) -> list:
    """Build league matches, the reliable rating timeline, hot players and hot stores in parallel."""
    history = (
        filter_reliable_ratings(ratings)
        .groupBy("player", "version")
        .agg(
            F.min_by("rating", "row_seq").alias("rating"), F.count("*").alias("copies")
        )
    )
    tasks = (
        partial(league_matches, results, entries),
        partial(rating_timeline, history),
        partial(hot_players, results),
        partial(hot_keys, entries, "store"),
    )
    return run_in_parallel(results.sparkSession, tasks)


def _conflict_keys_sql(player_col: str, entry_copies_col: str) -> str:
    """Build a SQL array of a side's three lookup keys, each null unless it matched several rows."""
    lookups = [("entry", "tournament_id", "date(NULL)", entry_copies_col)] + [
        (
            "rating",
            "string(NULL)",
            f"found.{direction}.version",
            f"found.{direction}.copies",
        )
        for direction in ("backward", "forward")
    ]
    key_exprs = (
        f"""IF({copies} > 1, struct('{kind}' AS lookup, {tournament} AS tournament_id,
               {player_col} AS player, {version} AS version, {copies} AS copies), NULL)"""
        for kind, tournament, version, copies in lookups
    )
    return f"array({', '.join(key_exprs)})"


def lookup_conflicts(traced_features: DataFrame) -> DataFrame:
    """Return the entry and rating keys that matched multiple rows in `traced_match_features`."""
    return traced_features.select(F.inline("conflicts")).distinct()


def with_pre_match_ratings(
    matches: DataFrame,
    ratings: DataFrame,
    since: date = OPENING_DATE,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add both sides' ratings from before the week of the match, avoiding target leakage."""
    timeline = rating_timeline(rating_history(filter_reliable_ratings(ratings, since)))
    for side in SIDES:
        matches = with_rating_before_week(
            matches, timeline, f"player_{side}", f"rating_{side}", hot
        )
    return matches


def pre_match_features(
    results: DataFrame, entries: DataFrame, ratings: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build `FEATURE_COLUMNS` for league matches, using only ratings known before each match."""
    matches = league_matches(results, entries)
    rated = with_pre_match_ratings(matches, ratings, hot=hot_players(results))
    return attach_store(rated, stores, hot_keys(entries, "store")).select(
        FEATURE_COLUMNS
    )


def forecastable_matches(
    results: DataFrame, entries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return contested league matches in which both sides have a pre-match rating."""
    matches = league_matches(filter_contested(results), entries)
    rated = with_pre_match_ratings(
        matches, ratings, hot=hot_players(filter_contested(results))
    )
    return rated.dropna(subset=["rating_a", "rating_b"])


def training_rows(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per match side with its features, outcome (`target`) and `extra_columns`."""
    sides = _to_labelled_sides(features.select(*FEATURE_COLUMNS, *extra_columns))
    return sides.select(*TRAINING_COLUMNS, *extra_columns)


def _to_labelled_sides(matches: DataFrame) -> DataFrame:
    target = outcome_label(F.col("score"), F.col("opponent_score"))
    return drop_score_and_opponent_columns(
        unpivot_sides(matches).withColumn("target", target)
    )
