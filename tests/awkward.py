"""Small input tables in which the hard cases are the rule. Every value is made up for the tests.

Values are drawn from short lists, so keys are hot and times tie all over.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tallyhouse.operators.report_lines import DETAIL_HEADER
from tests.support import write_tables

BANKS = [
    *["ALDER BANK"] * 8,
    "ZORVANI NATIONAL BANK",
    "alder bank",
    "ALDER BANK ",
    " ALDR BANK",
    "BIRCH, OAK & CO",
    'THE "OLD" BANK',
    '"',
    "../A_B*C+D%2F~",
    "TWO\nLINES",
    "CR\rLF\r\n\n",
    "BANQUE D'ÉTÉ",
    "बैंक 𝔸",
    "\uffff",
    "BANK_NAME",
    " ",
    "",
    None,
]
ACCOUNTS = [1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, -8, 2**62, None]
AMOUNTS = [*["100"] * 8, "10.50", "0.50", "-0.50", "0", "-0.05", "-20", "1000.01", None]
HUGE_AMOUNTS = ["999999999999999999.99", "999999999999999999.98", "-99999999999999.99"]
CHARGES = ["2", "2", "0.25", "0", "-2", "9999999999.99", None]
STATUSES = [*"SSSSSSFFFFPP", "s", "S ", "", None]
BRANCHES = [
    "ALDER000001",
    "ALDER000001",
    "BIRCH123456",
    "ALDER000001\n",
    "ALDER00000١",
    "a,b",
    "",
    None,
]
PHONES = [900, 900, 901, 902, None, None, None]
EMAILS = [
    "a@x.example",
    " A@X.Example ",
    "b@x.example",
    "É@x.example",
    "é@x.example",
    " ",
    "",
    None,
]
MODULES = ["split", "split", "SPLIT", "", None]
TYPES = [
    (1, "CARD"),
    (2, "REFUND"),
    (3, "REFUND"),
    (4, None),
    (5, ""),
    (None, "NO ID"),
    (None, None),
]

# These cover day, month and year boundaries, a midnight skipped by DST in the test
# session's time zone, and a date that does not exist in Java's legacy calendar.
BASE_TIMESTAMPS = [
    *["2024-01-15 12:00:00"] * 4,
    "2024-01-15 00:00:00",
    "2024-01-16 00:00:00",
    "2024-01-14 12:00:00",
    "2024-01-09 23:30:00",
    "2024-01-08 00:00:00",
    "2024-01-01 00:00:00",
    "2017-10-15 00:00:00",
    "1969-12-31 23:59:30",
    "1582-10-10 12:00:00",
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0,
    -1e-6,
    1e-6,
    0.5,
    59.5,
    60,
    60.5,
    300,
    301,
    -300,
    600,
    3600,
    3600.5,
    86_400,
]

FEED_FILES = [
    "NEW_BANK_DTLS_28_12_2023.CSV",
    "NEW_BANK_DTLS_02_01_2024.CSV",
    "NEW_BANK_DTLS_10_01_2024.CSV",
    "NEW_BANK_DTLS_16_01_2024.CSV",
    "NEW_BANK_DTLS_17_01_2024.CSV",
    "NEW_BANK_DTLS_30_02_2024.CSV",
    "NEW_BANK_DTLS_3_01_2024.CSV",
    "NEW_BANK_DTLS_04_01_2024.CSV\n",
    "NEW%5FBANK_DTLS_05_01_2024.CSV",
    "new_bank_dtls_14_01_2024.csv",
    "_hidden",
    ".csv",
    "not really.gz",
    "stuck._COPYING_",
    "100% a+b [1]: é/x.csv",
]
FEED_NAMES = [
    "ALDER BANK",
    "alder bank",
    " ALDR BANK",
    '"',
    "बैंक 𝔸",
    "𝔸" * 30,
    "\uffff",
    "Z",
    "N" * 31,
    "",
]
FEED_DETAILS = [
    "",
    ",",
    ",1 MAIN ST,+5,-007,a@example.com,b@example.com,A",
    ",1 MAIN ST,5,-7,a@example.com,b@example.com,A,extra,more",
    ", 2 SIDE ST ,,,,,I\r",
    ',"3, QUOTED ST",5',
    ",4 MAIN ST, 5",
    ",4 MAIN ST,5,1234567890123456789",
    ",4 MAIN ST,5\r",
    f",{'x' * 51},n/a",
    f",,,,{'x' * 31}",
    f",,,,,{'x' * 31}",
    ",,,,,,ELEVEN LONG",
]

ROUTES = ["SUCCESS", "SUCCESS", "FAILURE", "PENDING", "success", ""]
VALID_STATUS_ROWS = [
    (1, "5", "2020-02-28", 1, 2, bank, None, "x", None, "1", None, "SUCCESS")
    for bank in ["TWO\nLINES", "TWO\nLINES", "A,B", "𝔸" * 30, "OAK"]
]
_format_record = "1,5,28-FEB-20,1,2,{},,x,,1,".format
REPORTS = {
    "TWO%0ALINES_SUCCESS_TRAN_DTLS_29_02_2020.CSV": [
        DETAIL_HEADER,
        *[_format_record('"TWO\nLINES"')] * 2,
    ],
    "A%2CB_SUCCESS_TRAN_DTLS_29_02_2020.CSV": [
        DETAIL_HEADER,
        '1,5,28-FEB-20,1,2,"A',
        _format_record('"A,B"'),
        "",
    ],
    "%F0%9D%94%B8" * 30
    + "_SUCCESS_TRAN_DTLS_29_02_2020.CSV": [DETAIL_HEADER, _format_record("𝔸" * 30)],
    "OAK_SUCCESS_TRAN_DTLS_29_02_2020.CSV": [_format_record("OAK"), DETAIL_HEADER],
    "DAILY_BANK_AMOUNT_RPT_29_02_2020.CSV": [
        "BANK_NAME,TOTAL_TRAN_AMOUNT",
        '"TWO\nLINES",12',
        '"A,',
    ],
    "_SUCCESS_TRAN_DTLS_29_02_2020.CSV": [DETAIL_HEADER, "stray"],
    "GONE_PENDING_TRAN_DTLS_29_02_2020.CSV": [DETAIL_HEADER],
    "OAK_PENDING_TRAN_DTLS_30_02_2020.CSV": [DETAIL_HEADER, "no such day"],
    "../notes: 1.gz": ["first", "second\r"],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Generate edge-case data for all input tables and write it to ``output_dir``."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return datetime.fromisoformat(choice(BASE_TIMESTAMPS)) + timedelta(
            seconds=choice(OFFSET_SECONDS)
        )

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    def random_payment(tran_id: int | None) -> tuple:
        amount = choice(HUGE_AMOUNTS if rng.random() < 0.05 else AMOUNTS)
        parties = (choice(ACCOUNTS), choice(ACCOUNTS), choice(BANKS), choice(BRANCHES))
        other_fields = (
            choice(STATUSES),
            choice([1, 1, 2, 3, 9, None]),
            choice(CHARGES),
            choice([None, None, "", 'a,"b']),
        )
        return (
            tran_id,
            amount,
            maybe_null(random_timestamp()),
            *parties,
            *other_fields,
        )

    def random_payment_request(request_id: int) -> tuple:
        amount = choice(
            [
                *AMOUNTS,
                "1.005",
                "-1.005",
                "999999999999999999.9949",
                "-999999999999999999.995",
            ]
        )
        charges = choice([*CHARGES, "0.005", "9999999999.9949", "9999999999.995"])
        text_fields = (
            choice([*BANKS, "𝔸" * 30, "B" * 31]),
            choice(BRANCHES),
            choice([*STATUSES, "S" * 11]),
        )
        tran_type = choice(
            ["CARD", "CARD", "CARD", "card", "CARD ", "REFUND", "NO ID", "", None]
        )
        return (
            request_id,
            random_timestamp(),
            amount,
            choice(ACCOUNTS),
            choice(ACCOUNTS),
            *text_fields,
            tran_type,
            charges,
        )

    def random_notification(
        record_id: int, timestamp: object, account_no: int | None
    ) -> tuple:
        payment_fields = (choice(AMOUNTS), choice(STATUSES), choice(BANKS))
        return (
            record_id,
            timestamp,
            account_no,
            *payment_fields,
            choice(PHONES),
            choice(EMAILS[-3:]),
            choice(["", "why\n" * 500, None]),
        )

    def with_duplicates(rows: list) -> list:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 2), k=len(rows) + len(rows) // 2
        )

    def random_feed_lines(file_name: str) -> list[tuple]:
        lines = [
            name + choice(FEED_DETAILS[:5] * 3 + FEED_DETAILS)
            for name in rng.sample(FEED_NAMES, 8)
        ]
        lines += ["", ",nameless", "BANK_NAME,BANK_ADDRESS,PHONE_NO_1"]
        lines += (
            ["TWICE", "TWICE,again"]
            if "_10_01_" in file_name
            else ["ONCE", "ONCE,refused,n/a"]
        )
        header = choice(["BANK_NAME,BANK_ADDRESS,PHONE_NO_1", "", "LOOKS LIKE DATA"])
        return [
            (file_name, n, line)
            for n, line in enumerate([header, *rng.sample(lines, len(lines))], 1)
        ]

    payments = [
        random_payment(tran_id) for tran_id in rng.sample(range(-50, 1000), 900)
    ]
    feed_lines = [line for name in FEED_FILES for line in random_feed_lines(name)]
    feed_lines += [
        ("NEW_BANK_DTLS_13_01_2024.CSV", 1, "header"),
        ("NEW_BANK_DTLS_12_01_2024.CSV", 3, "Z"),
    ]
    return write_tables(
        output_dir,
        payments=payments,
        payment_requests=with_duplicates(
            [random_payment_request(n) for n in rng.sample(range(-9, 900), 200)]
        ),
        staged_payments=with_duplicates(
            payments[:10]
            + [random_payment(maybe_null(rng.randrange(960, 1100))) for _ in range(100)]
        ),
        accounts=[
            (n, choice(PHONES), choice(EMAILS))
            for n in [1, 2, 3, 4, -8, 2**62, None, None, 20, 21, 22]
        ],
        staged_accounts=with_duplicates(
            [
                (choice([None, *range(1, 40)]), choice(PHONES), choice(EMAILS[-3:]))
                for _ in range(60)
            ]
        ),
        notifications=[
            random_notification(
                n, maybe_null(random_timestamp()), choice(ACCOUNTS[:-1])
            )
            for n in range(5, 1500, 3)
        ],
        notification_requests=with_duplicates(
            [
                random_notification(n, random_timestamp(), choice(ACCOUNTS))
                for n in range(100)
            ]
        ),
        banks=[
            (7 * n, choice(BANKS), "OLD ST", 5, None, "", None, choice([*"AIa", None]))
            for n in range(14)
        ],
        bank_feed_lines=rng.sample(feed_lines, len(feed_lines)),
        error_log=with_duplicates(
            [
                (
                    choice(MODULES),
                    choice([-1, None]),
                    random_timestamp(),
                    choice(BANKS),
                    "7",
                    choice("ACa"),
                )
                for _ in range(120)
            ]
        ),
        tran_types=TYPES,
        bank_groups=[
            ("ALDER BANK", "BANK_GROUP_1"),
            ("BIRCH, OAK & CO", "BANK_GROUP_2"),
        ],
        payment_arrivals=[
            (tran_id, maybe_null(random_timestamp()))
            for tran_id in rng.sample(range(-60, 1010), 900)
        ],
        status_rows=with_duplicates([(*row, choice(ROUTES)) for row in payments[:150]])
        + VALID_STATUS_ROWS,
        report_file_lines=[
            (name, *line)
            for name, lines in REPORTS.items()
            for line in enumerate(lines, 1)
        ],
    )
