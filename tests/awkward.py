"""Small edge-case tables. All IDs and corrupted text are synthetic test data."""

import random
from datetime import date, datetime, time, timedelta

from tests.workbook_files import make_feed_workbook, make_upload_rows

SKEWED_ID = "8900000000000000007"
_DIRTY_IDS = [
    None,
    None,
    "",
    " ",
    "'000",
    "0",
    "7",
    "78",
    "789",
    "TBD",
    "LÖSCHEN",
    "89-01",
    "８９",
    "😀9",
    "😀",
    'a,"b',
    "89\u200b",
    "8.9E+18",
    "9" * 20,
    SKEWED_ID + " see note" * 150,
]
_COUNTRIES = [
    None,
    "",
    " ",
    "Unknown",
    "unknown",
    "Peru",
    "Peru",
    "Peru",
    " Peru\t",
    "PERU",
    "Ghana",
    "Ghanna",
    "Ghannah",
    "\xa0Ghana",
    "Chile",
    "Korea, Rep.",
    "Côte d'Ivoire",
    "Cote d'Ivoire",
    "St. Lucia",
    "`x`",
    'two\n"lines"',
    "ไทย",
    "😀",
    "\uffee",
    "row no",
]
_GROUPS = [
    None,
    "",
    "Retail",
    "re-tail",
    "TLS_VCAS",
    "tls\xa0- vcas\t",
    "TLS.VCAS",
    "TLS_VCAS_2",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "45717",
    "2025-02-30",
    "13/1/2025",
    " 2025-03-01",
    "2025-03-01\n",
    "2025-03-01 24:00:00",
    "2025-3-1",
    "01.03.2025",
    "2025-03-01T10:00:00",
    "0025-03-01",
]


def generate_edge_case_tables(seed=0):
    """Generate tables with nulls, duplicates, dirty IDs and a hot key in a third of the rows."""
    rng = random.Random(seed)
    id_prefixes = [str(890000000000099990 + offset) for offset in range(24)]

    def random_id():
        draw = rng.random()
        if draw < 0.33:
            return SKEWED_ID
        if draw < 0.48:
            return rng.choice(_DIRTY_IDS)
        sim_no = rng.choice(id_prefixes) + rng.choice(
            ["", "1", "1", "1", "2", "1F", "1F/2"]
        )
        return rng.choice(["{}", "{}", "'{}", '"00{}"', " {}\r\n", "0 0{}\x1f"]).format(
            sim_no
        )

    def random_booking_date():
        if rng.random() < 0.06:
            return rng.choice([None, date(1970, 1, 1), date(2024, 2, 29)])
        start = rng.choice([date(2024, 2, 20), date(2025, 2, 18), date(2024, 12, 31)])
        return start + timedelta(
            days=rng.choice([0, 7, 14, 14, 14, 21, rng.randrange(22)])
        )

    def random_date_string():
        if rng.random() < 0.15:
            return rng.choice(_EDGE_CASE_DATES)
        day = date(2025, 3, 9) - timedelta(
            days=rng.choice([0, 5, 6, 7, rng.randrange(45)])
        )
        return rng.choice(
            [f"{day}", f"{day} 02:30:00", f"{day.month}/{day.day}/{day.year}"]
        )

    def random_timestamp():
        # Covers 02:00 to 03:00 on 9 March, the daylight saving gap in the test session's time zone.
        return datetime(2025, 3, 9, 4) - timedelta(
            minutes=rng.choice([0, 90, 100, 900, 12000])
        )

    def generate_history(as_timestamp):
        days = [random_booking_date() for _ in range(500)]
        if as_timestamp:
            days = [
                day and datetime.combine(day, time(rng.choice([0, 2, 23]), 59))
                for day in days
            ]
        else:
            days += [date(25, 3, 2)] * 6
        return [(random_id(), day) for day in days]

    row_ids = rng.sample(range(999), 150)
    tables = {
        "eu_feed": [
            (row_id, random_id(), random_date_string(), random_timestamp())
            for row_id in row_ids
        ],
        "eu_master": [
            (random_id(), rng.choice(_COUNTRIES), rng.choice(_GROUPS))
            for _ in range(90)
        ],
        "eu_history": generate_history(as_timestamp=False),
    }
    for market in ("usa", "tha"):
        load_seqs = rng.sample(range(-3_000_000, 9_000_000), 90)
        tables[f"{market}_feed"] = [
            (row_id, random_id(), random_timestamp()) for row_id in range(120)
        ]
        tables[f"{market}_master"] = [
            (seq, random_id(), rng.choice(_COUNTRIES)) for seq in load_seqs
        ]
        tables[f"{market}_history"] = generate_history(as_timestamp=market == "tha")
    sheets = [
        [(random_id(), random_date_string()) for _ in range(n_rows)]
        for n_rows in (40, 0, 5)
    ]
    files = [
        make_feed_workbook(rows, usa=[random_id()], tha=[random_id(), random_id()])
        for rows in sheets
    ]
    uploads = make_upload_rows(*files, files[0], files[2][:-30], b"")
    outlet_uploads = [
        (*upload, outlet) for upload, outlet in zip(uploads, [1, 1, None, 2, 2, 3])
    ]
    return tables | {"feed_workbooks": uploads, "outlet_workbooks": outlet_uploads}
