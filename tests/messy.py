"""Small synthetic input tables covering the edge cases the jobs must handle.

The data is skewed: a third of the rows share the same amount, type and date, one statement id
accounts for a third of the reconciliation map, and one hot key for a third of each feed. Ids
contain commas, quotes, whitespace and characters that sort differently in UTF-8 and UTF-16. The
system and bank tables use the same id values.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

EDGE_CASE_IDS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "007",
    "7",
    "Élan",
    "élan",
    "～",
    "\U0001f600",
]
IDS = [*EDGE_CASE_IDS, "x" * 800, *(f"{i * 7919 % 1000:03d}-id" for i in range(700))]
FILES = ["1740000000.csv", "1741000000.csv", "1743000000.csv"]
RUNS = [FILES[-1], "1744000000.csv", "1745000000.csv"]
BANK_FILES = ["zintara_1.csv", "Kølvanne_1_b.csv", "oru vessik_2.csv", "plain.csv"]
BANKS = ["ZINTARA", "ZINTARA", "KØLVANNE", "ORU VESSIK", "PLAIN.CSV"]
DAYS = [date(2025, 2, 27), *(date(2025, 3, day) for day in (3, 4, 5, 7, 9, 25, 29, 30))]
TIMES = [
    time.min,
    time.max,
    time(2, 30),
    time(12),
    time(12, 0, 30),
    time(17, 45, 1, 250),
]
AMOUNTS = [
    Decimal(text) for text in ("10", "10.20", "9.79", "20", "30", "30.20", "100", "102")
]
EDGE_CASE_AMOUNTS = [None, Decimal(0), Decimal("9999999999.99")]
EDGE_CASE_TYPES = [None, "", " DEBIT", "credit", "REFUND"]
STORED_ROWS, FEED_ROWS = 420, 300

# Deliberately malformed lines, mapped to their expected rejection reasons.
BAD_SYSTEM_LINES = {
    "": "fields",
    "a,1,DEBIT": "fields",
    "a,1,DEBIT,2025-03-04 10:00:00,": "fields",
    'a"b,1,DEBIT,2025-03-04 10:00:00': "fields",
    '"a,1,DEBIT,2025-03-04 10:00:00': "fields",
    '"a" ,1,DEBIT,2025-03-04 10:00:00': "fields",
    ",x,DEBIT,never": "key",
    "trxid,amount,type,transactiontime": "amount",
    "a, 1,DEBIT,": "amount",
    "a,1e3,DEBIT,": "amount",
    "a,.5,DEBIT,": "amount",
    "a,١,DEBIT,": "amount",
    'a,"",DEBIT,': "amount",
    "a,9999999999.995,DEBIT,": "amount",
    "a,1,DEBIT,2025-02-29 10:00:00": "date",
    "a,1,DEBIT,2025-03-04 24:00:00": "date",
    "a,1,DEBIT,2025-03-04T10:00:00": "date",
    "a,1,DEBIT,2025-03-04 10:00:00.1234567": "date",
    "a,1,DEBIT,2025-03-04": "date",
}
BAD_BANK_LINES = {
    "a,1": "fields",
    ",1,2025-03-04": "key",
    "a,--1,2025-03-04": "amount",
    "a,1,2025-03/04": "date",
    "a,1,2025-3-4": "date",
    "a,1,2025/04/31": "date",
}


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stored_ids = IDS[:STORED_ROWS]
    feed_ids = IDS[STORED_ROWS - 40 :]
    system_rows = [(key, *_random_transaction(rng, FILES)) for key in stored_ids]
    bank_rows = [_random_statement(rng, key, FILES) for key in stored_ids]

    def sample_skewed_key(keys: list[str]) -> str:
        return keys[-1] if rng.random() < 1 / 3 else rng.choice(keys)

    line_numbers = range(2, FEED_ROWS)
    system_feed = [
        (sample_skewed_key(feed_ids), *_random_transaction(rng, RUNS), line_no)
        for line_no in line_numbers
    ]
    bank_feed = [
        _to_bank_feed_row(
            rng, _random_statement(rng, sample_skewed_key(feed_ids), RUNS), line_no
        )
        for line_no in line_numbers
    ]
    referenced_ids = IDS[: STORED_ROWS + 20]
    proposal_times = [datetime(2025, 3, day) for day in (1, 9, 10, 20)]
    verdicts = [True, False, None]
    return {
        "system_trx": system_rows,
        "bank_trx": bank_rows,
        "reconciliation_map": [
            (trx_id, sample_skewed_key([None] * 9 + stored_ids + feed_ids[:60]))
            for trx_id in referenced_ids[::2]
        ],
        "system_csv_lines": _system_lines(system_feed),
        "bank_csv_lines": _bank_lines(bank_feed),
        "system_feed": system_feed[::-1] + system_feed[:25],
        "bank_feed": bank_feed[::-1] + bank_feed[:25],
        "pair_reviews": [
            (
                n,
                sample_skewed_key(referenced_ids),
                sample_skewed_key(stored_ids),
                rng.choice(proposal_times),
                rng.choice(verdicts),
            )
            for n in range(200)
        ],
        "run_requests": [
            (request_id, *request) for request_id, request in enumerate(_REQUESTS)
        ],
    }


_REQUESTS = [
    (None, "2025-03-04", "2025/03/29"),
    (FILES[0], "2025-01-01", "2025-12-31"),
    (FILES[0], "2025-01-01", "2025-12-31"),
    (FILES[2], "2025-03-05", "2025-03-05"),
    (FILES[2], "2025-03-29", "2025-03-04"),
    ("unknown.csv", "2025-03-04", "2025-03-29"),
    (None, None, "2025-03-29"),
    (FILES[2], "", "2025-03-29"),
    (FILES[2], "2025-02-30", "2025-03-29"),
    (FILES[2], "2025-03-04", "2025-03-29 "),
]


def _sample_value(rng: Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)


def _random_transaction(rng: Random, files: list[str]) -> tuple:
    if rng.random() < 1 / 3:
        return (
            AMOUNTS[0],
            "CREDIT",
            datetime.combine(DAYS[3], rng.choice(TIMES)),
            files[-1],
        )
    day = _sample_value(rng, DAYS, [None])
    return (
        _sample_value(rng, AMOUNTS, [*EDGE_CASE_AMOUNTS, Decimal(-10)]),
        _sample_value(rng, ["DEBIT", "CREDIT"], EDGE_CASE_TYPES),
        day and datetime.combine(day, rng.choice(TIMES)),
        rng.choice([*files, files[-1]]),
    )


def _random_statement(rng: Random, key: str, files: list[str]) -> tuple:
    amount, trx_type, timestamp, file = _random_transaction(rng, files)
    trx_type = "DEBIT" if trx_type == "DEBIT" else "CREDIT"
    return (
        key,
        amount and abs(amount),
        trx_type,
        rng.choice(BANKS),
        timestamp and timestamp.date(),
        file,
    )


def _to_bank_feed_row(rng: Random, statement: tuple, line_no: int) -> tuple:
    key, amount, trx_type, _, day, run = statement
    signed_amount = -amount if amount and trx_type == "DEBIT" else amount
    posting_date = day and day + timedelta(_sample_value(rng, [0], [1, 4]))
    return key, signed_amount, posting_date, rng.choice(BANK_FILES), run, line_no


def _to_csv_line(*values: object) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set(',"')
            else text
        )

    return ",".join(map(format_field, values))


def _with_headers(lines: list[tuple], header_only_file: str) -> list[tuple]:
    file_names = sorted({name for name, _, _ in lines} | {header_only_file})
    return lines + [(name, 1, 'any "header') for name in file_names]


def _system_lines(feed: list[tuple]) -> list[tuple]:
    file_by_run = dict(zip(RUNS, FILES, strict=True))
    lines = [
        (file_by_run[run], 2 * line_no, _to_csv_line(*values))
        for *values, run, line_no in feed
    ]
    for line_no, key in enumerate(EDGE_CASE_IDS, start=1000):
        lines.append((FILES[2], line_no, _to_csv_line(f"{key}+", "+1.005", "", None)))
    lines += [("1730000000.csv", 2, _to_csv_line(feed[0][0], 1, "DEBIT", None))]
    lines += [
        ("1730000000.csv", 3 + n, line) for n, line in enumerate(BAD_SYSTEM_LINES)
    ]
    lines += [
        ("1750000000.csv.tmp", 2, "unfinished,1"),
        ("1750000000.CSV", 2, "upper,1,DEBIT,"),
    ]
    return _with_headers(lines, "1742000000.csv")


def _bank_lines(feed: list[tuple]) -> list[tuple]:
    lines = [
        (name, 2 * line_no, _to_csv_line(*values)) for *values, name, _, line_no in feed
    ]
    lines += [
        ("a+b%20_1.csv", 2, "tiny,-0.004,2025/03/04"),
        ("a+b%20_1.csv", 3, '"q""",-0.005,'),
    ]
    lines += [("broken_1.csv", 2 + n, line) for n, line in enumerate(BAD_BANK_LINES)]
    return _with_headers(lines, "silent_1.csv")
