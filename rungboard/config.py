"""Ladder constants and the configuration classes that jobs accept to override them."""

from dataclasses import dataclass, replace
from datetime import date

# Literal values used in exports from the organisers' system.
BYE = "bye"
FINAL_STATUS = "Reportado"
PENDING_STATUS = "Pendiente"
LAUNCH_GAME = "Lanzamiento"
LEAGUE_PATTERN = "Liga"

# Maximum days without a match for a player to remain active (about three months).
MAX_IDLE_DAYS = 91

# Launch date of the ladder. Ratings before this date had not yet stabilised.
OPENING_DATE = date(2024, 8, 1)

# Date of the backfill that is the baseline for incremental updates.
BACKFILL_DATE = date(2024, 9, 24)


@dataclass(frozen=True)
class RatingRule:
    """Elo rating parameters.

    Attributes:
        initial: Starting rating for an unrated player.
        scale: Rating difference at which the odds are ten to one. The default gives a 200-point
            lead an expected score of 0.6.
        k_factor: Maximum rating change per match for a provisional player.
        seasoned_k_factor: Maximum rating change per match once a player has `seasoned_games` games.
        seasoned_games: Number of games in prior periods at which a player stops being provisional.
        close_margin: Weight of a match decided by one game in which both sides scored.
    """

    initial: float = 1400.0
    scale: float = 1135.77
    k_factor: int = 40
    seasoned_k_factor: int = 20
    seasoned_games: int = 40
    close_margin: float = 0.75

    def __post_init__(self):
        if self.scale <= 0:
            raise ValueError(f"scale must be positive, not {self.scale}")

    @property
    def uses_experience(self) -> bool:
        return self.k_factor != self.seasoned_k_factor

    def with_fixed_k(self) -> "RatingRule":
        """Return a copy of this rule that uses `k_factor` for all players."""
        return replace(self, seasoned_k_factor=self.k_factor)


@dataclass(frozen=True)
class Eligibility:
    """Filter criteria that determine which export rows are rated."""

    final_status: str = FINAL_STATUS
    excluded_games: tuple[str, ...] = (LAUNCH_GAME,)


UPDATE_RULE = RatingRule()
FIXED_K_RULE = UPDATE_RULE.with_fixed_k()
DEFAULT_ELIGIBILITY = Eligibility()
