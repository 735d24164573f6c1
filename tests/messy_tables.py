"""Generate small random tables with every data quality issue that the declared schemas allow.

All names and corrupted lines are synthetic test data. Values have low cardinality, so nulls, ties
and duplicate keys are common. The data is also skewed: one player and one tournament account for
about a third of the rows.
"""

import random
from datetime import timedelta

from rungboard.sources.schemas import MATCH_FIELDS, RESULT_COLUMNS
from tests.support import day

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["bye", "bye", "BYE", "007", "7", " 7", "", "NA", "é", "😀", "ｚ"]
PLAYERS = [*EDGE_CASE_IDS, *(f"p{i}" for i in range(12)), *["hot"] * 8]
NAMES = [
    None,
    "",
    "  ",
    "ana-maría D'ARO",
    "Ana-Maria d'aro",
    "ANA-MARÍA  D'ARO ",
    "иван\tпетров",
    "Иван Петров",
    'Ñu "el, ñu"',
    "line\nbreak",
]
TEAMS = [None, None, "", " ", "Clan Uno", " clan uno ", "CLAN ÚNO", "orden"]
FACTIONS = [None, "Sol", "Sol", "Sol", "sol", "Luna", "Luna", "Ñandú", "it's"]
STORES = [None, "Bazar", "Bazar", "Bazar", "bazar", "Club", "Torre", "Unlisted"]
GAMES = [
    None,
    "Liga Local",
    "Liga Local",
    "Liga Local",
    "Gran Liga",
    "liga escolar",
    "Lanzamiento",
]
STATUSES = [*["Reportado"] * 9, "Pendiente", "reportado", None]
SCORES = [*[0, 1, 2] * 8, 3, -1, 20, 2**31 - 1, -(2**31)]
RATINGS = [
    None,
    1400.0,
    1400.0,
    1400.0,
    1400.25,
    1450.75,
    1600.0,
    1200.0,
    1512.3456,
    -458.0,
    1e6,
]

STORED_IDS = [
    *["T20240731-1"] * 3,
    "TR240804-2",
    "T20250115-3",
    "T20250116-4",
    "undated",
    None,
]
EXPORTED_IDS = [
    *["T20250202-5"] * 6,
    "T20250115-3",
    "T20250115-3",
    "TR250203-6",
    "20250204_7",
    "T20240801-8",
    "T20250231-9",
    "T2-20250203",
    "T202502031",
    "T00000101",
    "T٢٠٢٥-20250209",
    "",
    None,
]
PLAY_DAYS = [
    None,
    "2024-07-31",
    "2024-08-04",
    "2024-08-05",
    "2024-08-12",
    "2024-10-21",
    "2024-10-22",
    "2024-11-04",
    "2024-11-05",
    "2024-12-01",
    "2025-01-15",
    "2025-02-04",
]
VERSIONS = [
    "2024-07-29",
    "2024-08-05",
    "2024-08-11",
    "2024-11-04",
    "2025-01-07",
    "2025-01-21",
]
EXPORT_DAYS = ["2025-01-21", "2025-02-18", "2025-03-04"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return random rows keyed by table name, for use with `write_tables`."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_match(tournament_ids: list, nullable: bool) -> dict:
        nulls = [None] if nullable else []
        new_players = ["new1", "new2"] if nullable else []
        row = {
            "tournament_id": pick(tournament_ids),
            "tournament_name": pick(NAMES),
            "store": pick(STORES),
            "status": pick(STATUSES),
            "game": pick(GAMES),
            "format": pick([None, "Abierto", "Abierto", "abierto"]),
            "round_no": pick([None, 1, 1, 2, 3]),
        }
        for side in "ab":
            row[f"player_{side}"] = pick(PLAYERS + new_players + nulls)
            row[f"name_{side}"] = pick(NAMES)
            row[f"faction_{side}"] = pick(FACTIONS)
            row[f"score_{side}"] = pick(SCORES + nulls)
        return row

    def make_entry(tournament_id: str | None, player: str) -> dict:
        event_date = (date_str := pick(PLAY_DAYS)) and day(date_str)
        base_row = {
            **make_match([tournament_id], False),
            "player": player,
            "faction": pick(FACTIONS),
        }
        week = event_date and pick([None, event_date - timedelta(event_date.weekday())])
        return {**base_row, "event_date": event_date, "week": week}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        """Duplicate some rows and assign non-contiguous `row_seq` values out of file order."""
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        row_seqs = rng.sample(range(-5, 10 * len(rows)), len(rows))
        return [{**row, "row_seq": row_seq} for row, row_seq in zip(rows, row_seqs)]

    results = [make_match([*STORED_IDS, "T20240801-8"], False) for _ in range(300)]
    resubmitted = [
        {**row, "score_a": pick([row["score_a"], 1])} for row in rng.sample(results, 40)
    ]
    exported = [make_match(EXPORTED_IDS, True) for _ in range(400)] + resubmitted
    entry_keys = {(row["tournament_id"], pick(PLAYERS)): None for row in results}
    ratings = [
        {
            "version": day(pick(VERSIONS)),
            "player": pick(PLAYERS[1:-9]),
            "rating": pick(RATINGS),
        }
        for _ in range(150)
    ]
    return {
        "raw_matches": [
            {**row, "export_date": day(pick(EXPORT_DAYS))}
            for row in add_duplicates(exported)
        ],
        "export_lines": _export_lines(rng, exported),
        "players": add_duplicates(
            [
                {"player": pick(PLAYERS), "name": pick(NAMES), "team": pick(TEAMS)}
                for _ in range(40)
            ]
        ),
        "entries": add_duplicates(
            [make_entry(*key) for key in entry_keys if key[0] != "T20240801-8"]
        ),
        "results": add_duplicates(
            [{name: row[name] for name in RESULT_COLUMNS} for row in results]
        ),
        "ratings": add_duplicates(
            ratings + [{**row, "player": "hot"} for row in ratings[:50]]
        ),
        "ledger": add_duplicates(
            [
                {"tournament_id": tournament_id, "computed_on": day(pick(VERSIONS))}
                for tournament_id in (
                    "TR240804-2",
                    "T20250115-3",
                    "gone",
                    pick([None, "undated"]),
                )
            ]
        ),
        "stores": add_duplicates(
            [
                {
                    "store": store,
                    "region": pick([None, *"NS"]),
                    "city": pick([None, *"xyy"]),
                }
                for store in STORES[:-1]
            ]
        ),
    }


def _export_lines(rng: random.Random, matches: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        text = (
            rng.choice(["", "NA", " NA "])
            if value is None
            else str(value).replace("\n", " ")
        )
        if isinstance(value, int) and rng.random() < 0.1:
            text = rng.choice(["+1", "02", "1.0", "dos", "2147483648", "٢", "1 1", "-"])
        text = rng.choice([text, text, f" {text}\t"])
        should_quote = any(char in text for char in '",') or rng.random() < 0.1
        return '"{}"'.format(text.replace('"', '""')) if should_quote else text

    def maybe_corrupt(line: str) -> str:
        return rng.choice(
            [*[line] * 25, "", f"{line},", f'{line}"', f' "a"{line}', line[:20]]
        )

    columns = list(MATCH_FIELDS)
    headers = {
        "plain.csv": columns,
        "shuffled.csv": [*rng.sample(columns, len(columns)), "table_no", "score_a"],
        "partial.csv": [name for name in columns if name not in ("format", "name_b")],
        "empty_header.csv": [""],
        "broken_header.csv": [*columns[:-1], 'score_"b'],
    }
    lines = []
    for file_index, (file_name, header) in enumerate(headers.items()):
        rows = rng.sample(matches, 100)
        header_line = ",".join(
            map(format_field, header) if file_name == "shuffled.csv" else header
        )
        data_lines = [
            maybe_corrupt(",".join(format_field(row.get(name)) for name in header))
            for row in rows
        ]
        export_date = day("2025-02-10") + timedelta(file_index)
        for line in header_line, *data_lines:
            lines.append(
                {"export_date": export_date, "file_name": file_name, "line": line}
            )
    return lines
