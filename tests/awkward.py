"""Small edge-case input tables: nulls, duplicates, ties, boundary values, and a hot key with a third of the rows.

All text, including misspelled and corrupted values, is synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from deskmart import vocabulary
from deskmart.sources.schemas import TICKET_COLUMNS
from tests.support import change, csv_line, make_delete_change, make_ticket

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " padded ",
    "N/A",
    'said "no", twice',
    "two\nlines",
    "carriage\r\nreturn",
    "C:\\temp\\",
    "#comment",
    "lone\rreturn\r",
    '"',
    '""',
    "\0 nul\t",
    "\ufeffbom\u2028",
    "Süd 東京 🙂",
    "it's ${HOME}",
    "log line; " * 400,
)
INVALID_TIMESTAMPS = (
    "2023-02-30 10:00:00",
    "2023-05-01 24:00:00",
    "2023-05-01 23:59:60",
    "2023-5-1 10:00:00",
    " 2023-05-01 10:00:00",
    "45000.5",
)

_BOUNDARY_HOURS = (0, 1, 4, 24, 72, 168, 720)
_RESOLUTION_HOURS = (
    None,
    None,
    -3,
    0.25,
    1500,
    *_BOUNDARY_HOURS,
    *(boundary + 1 / 3600 for boundary in _BOUNDARY_HOURS),
)
_DAYS = [datetime.fromisoformat(day) for day in """
        0001-01-02 1582-10-10 1969-12-31 2021-01-01 2023-01-31 2023-03-12 2023-11-05 2023-11-08 2023-11-09
        2023-12-31 2024-01-01 2024-01-02 2024-01-13 2024-01-24 2024-01-24 2024-01-24 2024-01-31 2024-01-31
        2024-02-01 2024-02-03 9999-06-01
    """.split()]
_MINUTES_OF_DAY = (
    0,
    150,
    359,
    360,
    539,
    540,
    570,
    600,
    601,
    630,
    779,
    780,
    1020,
    1079,
    1080,
    1140,
    1439,
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    change_ids = rng.sample(range(-70, 900), 500)
    return {
        "raw_tickets": _add_duplicates(
            [_generate_ticket(rng) for _ in range(900)], rng
        ),
        "ticket_changes": _add_duplicates(
            [_generate_change(change_id, rng) for change_id in change_ids], rng
        ),
        "sheet_rows": [_generate_sheet_row(row_id, rng) for row_id in range(250)],
        "csv_records": _generate_csv_records(rng),
        "sla_policies": [
            {"policy_name": name, "inc_priority": priority, "target_hours": hours}
            for name, targets in {
                "current": {"1 - Critical": 4, "2 - High": 1, "5 - Planning": 720},
                "strict": {"1 - Critical": 0, "4 - Low": 24, "": -3},
            }.items()
            for priority, hours in targets.items()
        ],
        "dashboard_views": [_generate_view(view_id, rng) for view_id in range(40)],
        "column_rules": [_generate_rule(rule_id, rng) for rule_id in range(40)],
    }


def _add_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 3) + rows[:1] * 40
    return rng.sample(with_duplicates, len(with_duplicates))


def _name(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    """Generate a skewed name: a third are the hot key, and a few are null, empty or sort differently in UTF-16."""
    regular = f"{prefix}{rng.randrange(cardinality)}"
    edge_case = rng.choice([None, "", "\uff21", "\U0001f642"])
    return rng.choices([f"{prefix}-hot", regular, edge_case], [4, 7, 1])[0]


def _generate_ticket(rng: random.Random) -> dict:
    created_at = rng.choice(_DAYS) + timedelta(
        minutes=rng.choice(_MINUTES_OF_DAY), seconds=rng.choice([0, 0, 1])
    )
    return make_ticket(
        _name(rng, "INC", 400),
        created_at if rng.random() > 0.03 else None,
        rng.choice(_RESOLUTION_HOURS),
        business_service=_name(rng, "service", 2),
        category=rng.choice(
            [*vocabulary.CATEGORIES, *["Software"] * 6, "software", "", None]
        ),
        priority=rng.choice(
            [*vocabulary.PRIORITY_CODES * 3, "5 - Planning", "2 - High ", "", None]
        ),
        state=rng.choice(
            [*vocabulary.STATES, *["Closed"] * 6, "CLOSED", "Closed ", "closed\n", None]
        ),
        sla_due=rng.choice([None, "soon"]),
        assigned_to=_name(rng, "agent", 3),
        assignment_group=_name(rng, "group", 90),
        cmdb_ci=_name(rng, "item", 60),
        caller_id=_name(rng, "caller", 60),
        short_description=rng.choice(EDGE_CASE_STRINGS),
        close_code=rng.choice(
            [*vocabulary.MAIN_CLOSE_CODES.values(), "Rebooted", "", None]
        ),
        close_notes=rng.choice(EDGE_CASE_STRINGS),
    )


def _generate_change(change_id: int, rng: random.Random) -> dict:
    day = datetime(2024, 2, 1) + timedelta(
        days=rng.choice([0, 1, 2, 7, 38, 38, 59, 60, 61])
    )
    updated_at = day + timedelta(
        minutes=rng.choice([0, 0, 150, 240]), microseconds=rng.choice([0, 0, 1])
    )
    ticket_number = _name(rng, "INC", 70)
    days_late = rng.choice([0, 0, 0, 1, 9])
    if rng.random() < 0.1:
        return make_delete_change(change_id, updated_at, ticket_number, days_late)
    overrides = {
        "inc_number": ticket_number,
        "inc_assignment_group": _name(rng, "group", 4),
    }
    if rng.random() < 0.6:
        overrides |= {
            "inc_state": "On Hold",
            "inc_priority": "1 - Critical",
            "inc_sys_created_on": day,
        }
    return change(change_id, updated_at, _generate_ticket(rng) | overrides, days_late)


def _generate_cells(rng: random.Random) -> dict:
    cells = {
        name: None if value is None else str(value)
        for name, value in _generate_ticket(rng).items()
    }
    cells["inc_business_service"] = rng.choice(EDGE_CASE_STRINGS)
    if rng.random() < 0.15:
        cells[rng.choice(["inc_sys_created_on", "inc_resolved_at"])] = rng.choice(
            [*INVALID_TIMESTAMPS, "NULL", ""]
        )
    return cells


def _generate_sheet_row(row_id: int, rng: random.Random) -> dict:
    cells = rng.choices(
        [_generate_cells(rng), {}, dict(zip(TICKET_COLUMNS, TICKET_COLUMNS))],
        [20, 1, 1],
    )[0]
    sheet = rng.choices(["Raw Data", "raw data"], [9, 1])[0]
    return cells | {
        "row_id": row_id,
        "workbook": f"book{row_id % 2}.xlsx",
        "sheet_name": sheet,
    }


def _generate_csv_records(rng: random.Random) -> list[dict]:
    header = ",".join(TICKET_COLUMNS)
    edge_case_lines = [
        "",
        header,
        "," * 14,
        '"",' * 14 + '""',
        "too,few",
        "," * 15,
        "a," * 20,
        "# no comment",
        " ",
        '""',
    ]
    files = {
        name: [
            header,
            *edge_case_lines,
            *(csv_line(_generate_cells(rng)) for _ in range(40)),
        ]
        for name in ("plain.csv", "with space+plus%20.csv", "_dir/ü=1:*.csv", "")
    } | {"only header.csv": [header], "all bad.csv": [header, "too,few"]}
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return [
        {"record_id": record_id, "file_name": name, "record_text": line}
        for record_id, (name, line) in enumerate(lines)
    ]


def _generate_view(view_id: int, rng: random.Random) -> dict:
    dates = [
        None,
        date(2023, 11, 9),
        date(2024, 1, 1),
        date(2024, 1, 24),
        date(2024, 2, 1),
        date(2030, 1, 1),
    ]
    return {
        "view_id": view_id,
        "start_date": rng.choice(dates),
        "end_date": rng.choice(dates),
        "priority_levels": rng.choice(
            [None, [], [None], ["High", "High", None], ["Unknown", "Low"]]
        ),
        "categories": rng.choice(
            [None, [], ["Software", None], ["", "Network"], ["Gardening"]]
        ),
    }


def _generate_rule(rule_id: int, rng: random.Random) -> dict:
    return {
        "rule_id": rule_id,
        "column_name": rng.choice(
            ["inc_state", "inc_close_notes", "inc_resolved_at", "INC_STATE"]
        ),
        "test_name": rng.choice(
            ["not_null", "unique", "accepted_values", "accepted_values", "Unique"]
        ),
        "accepted": rng.choice(
            [None, [], [None], ["Closed", "Closed", None], list(EDGE_CASE_STRINGS[5:])]
        ),
    }
