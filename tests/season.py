"""Test data for a 13-match season, with hand-calculated expected ratings."""

from tests.support import day

_COLUMNS = (
    "tournament_id store status game round_no player_a player_b faction_a faction_b score_a score_b"
).split()

_MATCHES = [
    ("T20240731-1", "s1", "Reportado", "Liga Local", 1, "p1", "p2", "f1", "f2", 2, 0),
    ("T20240731-1", "s1", "Reportado", "Liga Local", 1, "p3", "p4", "f3", "f1", 2, 1),
    ("T20240731-1", "s1", "Reportado", "Liga Local", 2, "p3", "p1", "f3", "f2", 1, 1),
    ("T20240804-2", "s2", "Reportado", "Casual", 1, "p2", "p4", "f2", "f1", 1, 0),
    ("T20240805-2", "s2", "Reportado", "Liga Local", 1, "p2", "p1", "f2", "f1", 2, 1),
    ("T20240805-2", "s2", "Reportado", "Liga Local", 1, "p3", "p4", "f1", "f1", 0, 0),
    ("T20240805-2", "s2", "Reportado", "Liga Local", 2, "p1", None, "f1", None, 2, 0),
    ("T20240812-1", "s1", "Pendiente", "Liga Local", 1, "p1", "p2", "f1", "f2", 2, 0),
    ("T20240813-2", "s2", "Reportado", "Lanzamiento", 1, "p3", "p4", "f3", "f1", 2, 0),
    ("T20240820-1", "s1", "Reportado", "Liga Local", 1, "p5", "p1", "f2", "f1", 0, 2),
    ("T20240819-1", "s1", "Reportado", "Liga Local", 1, "p4", "p2", "f1", "f2", 1, 2),
    ("T20241105-2", "s2", "Reportado", "Liga Local", 1, "p2", "p1", "f2", "f1", 2, 0),
    ("T20241118-1", "s1", "Reportado", "Liga Local", 1, "p1", "p6", "f1", "f3", 2, 1),
]

RUN_DATE = day("2024-11-19")


def match(
    tournament_id: str, a: str, b: str, score_a: int = 2, score_b: int = 0, **overrides
) -> dict:
    """Build a valid `raw_matches` row for players `a` and `b`."""
    players = {
        "player_a": a,
        "player_b": b,
        "name_a": f"name {a}",
        "name_b": f"name {b}",
    }
    defaults = {
        "export_date": RUN_DATE,
        "status": "Reportado",
        "game": "Liga Local",
        "round_no": 1,
    }
    scores = {"score_a": score_a, "score_b": score_b}
    return {
        "tournament_id": tournament_id,
        **players,
        **defaults,
        **scores,
        **overrides,
    }


SEASON = [match(row[0], row[5], row[6]) | dict(zip(_COLUMNS, row)) for row in _MATCHES]

# The matches before November.
SUMMER_MATCHES = SEASON[:11]

STORES = [
    {"store": "s1", "region": "north", "city": "c1"},
    {"store": "s1", "region": "south", "city": "c9"},
]

_WEEKLY_RATINGS = {
    "2024-07-22": (1400, 1400, 1400, 1400, 1400, 1400),
    "2024-07-29": (1420, 1400, 1415, 1365, 1400, 1400),
    "2024-08-05": (1404.695942, 1415.304058, 1413.987200, 1366.012800, 1400, 1400),
    "2024-08-19": (
        1424.600740,
        1429.555208,
        1413.987200,
        1351.761651,
        1380.095202,
        1400,
    ),
    "2024-11-04": (
        1404.701183,
        1449.454765,
        1413.987200,
        1351.761651,
        1380.095202,
        1400,
    ),
    "2024-11-18": (
        1419.629702,
        1449.454765,
        1413.987200,
        1351.761651,
        1380.095202,
        1385.071481,
    ),
}

# Expected (version, player, rating) rows after replaying the full season with K = 40.
HISTORY = [
    (day(version), f"p{number}", float(rating))
    for version, ratings in _WEEKLY_RATINGS.items()
    for number, rating in enumerate(ratings, 1)
]

# Expected ratings after a summer backfill and one November update, with K reduced at nine games.
UPDATED_RATINGS = [
    ("p2", 1439.504986),
    ("p1", 1421.963973),
    ("p3", 1413.987200),
    ("p6", 1385.373977),
    ("p5", 1380.095202),
    ("p4", 1351.761651),
]
