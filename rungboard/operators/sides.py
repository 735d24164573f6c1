"""Transformations for matches, whose per-player columns come in `_a` and `_b` pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungboard.config import BYE
from rungboard.operators.hot_keys import HotKeys, hot_keys, skew_aware_lookup

SIDES = ("a", "b")


def _split_columns(matches: DataFrame) -> tuple[list[str], list[str]]:
    """Return the match-level columns and the base names of the `_a`/`_b` column pairs."""
    columns = matches.columns
    base_names = [
        name[:-2]
        for name in columns
        if name.endswith("_a") and f"{name[:-2]}_b" in columns
    ]
    paired_columns = {f"{base}_{side}" for base in base_names for side in SIDES}
    return [name for name in columns if name not in paired_columns], base_names


def unpivot_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into two rows, one per side.

    Each column pair, such as `score_a` and `score_b`, becomes `score` and `opponent_score`; the
    other player's id is named `opponent`. `side` is 'a' or 'b'.
    """
    match_columns, base_names = _split_columns(matches)
    side_exprs = []
    for base in base_names:
        opponent_column = "opponent" if base == "player" else f"opponent_{base}"
        side_exprs.append(f"IF(_is_a, {base}_a, {base}_b) AS {base}")
        side_exprs.append(f"IF(_is_a, {base}_b, {base}_a) AS {opponent_column}")
    # Explode a flag rather than structs so that unused column pairs are pruned from the scan.
    exploded = matches.selectExpr("*", "explode(array(true, false)) AS _is_a")
    return exploded.selectExpr(
        *match_columns, "IF(_is_a, 'a', 'b') AS side", *side_exprs
    )


def player_perspective(matches: DataFrame) -> DataFrame:
    """Unpivot to one row per match and player, keeping only side 'a' of a self-match."""
    return unpivot_sides(matches).where("side = 'a' OR player <> opponent")


def mirror_matches(matches: DataFrame) -> DataFrame:
    """Return each match twice: once unchanged and once with its sides swapped."""
    match_columns, base_names = _split_columns(matches)
    swap_exprs = [
        f"IF(_swapped, {base}_{other_side}, {base}_{side}) AS {base}_{side}"
        for base in base_names
        for side, other_side in (SIDES, SIDES[::-1])
    ]
    exploded = matches.selectExpr("*", "explode(array(false, true)) AS _swapped")
    return exploded.selectExpr(*match_columns, *swap_exprs)


def drop_score_and_opponent_columns(sides: DataFrame) -> DataFrame:
    """Drop `side`, `score` and all opponent columns from unpivoted matches."""
    opponent_columns = [name for name in sides.columns if name.startswith("opponent")]
    return sides.drop("side", "score", *opponent_columns)


def alias_for_side(lookup_df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Add a side suffix to `columns` of a per-player table so it can be joined to matches."""
    return lookup_df.withColumnsRenamed({name: f"{name}_{side}" for name in columns})


def hot_players(matches: DataFrame) -> HotKeys:
    """Find player ids, such as the bye, with too many matches for one task; see `hot_keys`."""
    return hot_keys(matches, "player_a", "player_b")


def join_player_columns(
    matches: DataFrame,
    lookup_df: DataFrame,
    extra_keys: Sequence[str] = (),
    hot: HotKeys | None = None,
    nulls_match: bool = True,
) -> DataFrame:
    """Join a table with one row per player to both sides, suffixing its columns `_a` and `_b`.

    Both joins use `skew_aware_lookup`. If `hot` is omitted, it is computed with `hot_players`.
    """
    hot = hot_players(matches) if hot is None else hot
    columns = [name for name in lookup_df.columns if name not in extra_keys]
    for side in SIDES:
        side_lookup = alias_for_side(lookup_df, side, *columns)
        join_keys = [f"player_{side}", *extra_keys]
        matches = skew_aware_lookup(
            matches, side_lookup, join_keys, hot, nulls_match=nulls_match
        )
    return matches


def distinct_players(matches: DataFrame, *by: str) -> DataFrame:
    """Return the distinct players from both sides, optionally per group of `by` columns."""
    return matches.selectExpr(
        *by, "explode(array(player_a, player_b)) AS player"
    ).distinct()


def exclude_byes(df: DataFrame, column: str = "player") -> DataFrame:
    """Filter out rows where `column` is the bye placeholder."""
    return df.where(F.col(column) != BYE)


def is_contested() -> Column:
    """Return a predicate for matches between two different players, neither of them the bye."""
    player_a = F.col("player_a")
    player_b = F.col("player_b")
    return (player_a != player_b) & (player_a != BYE) & (player_b != BYE)


def filter_contested(matches: DataFrame) -> DataFrame:
    """Filter out byes and self-matches."""
    return matches.where(is_contested())
