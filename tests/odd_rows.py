"""Small synthetic edge-case tables with nulls, duplicates, boundary values and malformed text."""

import random

from tests.support import make_transfer

_draw = random.Random(3)

# Case variants, padded IDs and the empty string are distinct accounts. The two non-ASCII IDs sort differently in UTF-16.
_ACCOUNTS = [f"a{number:02d}" for number in range(30)] + [
    "A01",
    " a01",
    "",
    "007",
    'q"x,y',
    "Ａ",
    "\U0001f3e6",
    None,
]
_TIMES = [
    "09:00:00",
    "9:05:00",
    "18:59",
    "19:00:00",
    "08:59:59",
    "0:00",
    "23:59:59",
    "24:00:00",
    "10:60",
    "1:2:3",
]
_TIMES += ["10:00:00\n", " 10:00", "１０:００", "junk " * 50, "", None]

TRANSFERS = [
    make_transfer(
        _draw.choice(_ACCOUNTS),
        "hub" if _draw.random() < 0.35 else _draw.choice(_ACCOUNTS),
        _draw.choice(
            [
                None,
                0.0,
                -250.5,
                999.99,
                1000.0,
                31.75,
                8.5e8,
                *(_draw.randint(1, 99999) / 100 for _ in range(9)),
            ]
        ),
        _draw.choice([None, -3, 0, 30, 31, 60, 90, 121, *range(1, 12)]),
        from_acct_type=_draw.choice(["01", "01", "02", None]),
        to_acct_type=_draw.choice(["01", "02", "1", None]),
        is_self_txn=_draw.choice(["N", "Y", "UNK", None]),
        txn_time=_draw.choice(_TIMES),
        currency_type=_draw.choice(
            ["TWD"] * 5 + ["USD", "usd", "USD ", "JPY", "HKD", "KHR", "XXX", None]
        ),
        channel_type=_draw.choice(
            [
                "ATM(1)",
                "atm(1)",
                "ＡＴＭ(1)",
                "櫃台(2)",
                "行動銀行(3)",
                "it's `odd`.",
                "",
                None,
            ]
        ),
    )
    for _ in range(400)
]
TRANSFERS += TRANSFERS[:20]
TRANSFERS += [
    make_transfer("solo", "solo"),
    make_transfer("faces-null", None),
    make_transfer(None, None, channel_type="only-between-nulls"),
    make_transfer("cancels", "a02", -0.001),
    make_transfer("gone", "a03", day=50),
    *(
        make_transfer(f"chain{number:02d}", f"chain{number + 1:02d}", day=number)
        for number in range(9)
    ),
    *(
        make_transfer(f"ring{number}", f"ring{(number + step) % 3}")
        for number in range(3)
        for step in (1, 2)
    ),
    # Five small transfers spanning 23:59:59, and a sixth exactly 24 hours after the first.
    *(
        make_transfer("smurf", "a04", 900.0, 1, txn_time=time)
        for time in ("12:00:00", "12:00:00", "23:59:59")
    ),
    *(
        make_transfer("smurf", "a04", 800.0, 2, txn_time=time)
        for time in ("00:00:00", "11:59:59", "12:00:00")
    ),
    # Boundary gaps: exactly 30 minutes, exactly one hour, one second over, and across midnight.
    make_transfer("a05", "mule", day=3, txn_time="23:30:00"),
    *(
        make_transfer("mule", "a06", day=4, txn_time=time)
        for time in ("0:00", "0:30", "0:30:01", "1:00:01", "1:30:02")
    ),
    make_transfer("mule", "a06", day=3, txn_time="23:30:00"),
]

ALERTS = [
    ("a01", 9),
    ("a01", 5),
    ("a01", None),
    ("a07", None),
    ("a08", 31),
    ("a08", 31),
    (None, 1),
    ("gone", 2),
]
ALERTS += [("no-transfers", 4), ("chain00", 100), ("ring1", 60), ("", 60)]

TARGETS = [
    (account,)
    for account in (
        "a01",
        "a02",
        "a02",
        "A01",
        " a01",
        None,
        None,
        "unknown",
        "solo",
        "chain05",
        "hub",
    )
]

SHORT_HEADER = "from_acct,to_acct,txn_amt,txn_date,txn_time"

_FILES = {
    (1, "transfers"): [
        "\ufeff" + SHORT_HEADER + ",currency_type,channel_type,memo",
        'a01,a02,10.5,3,10:00,USD,ATM(1),"says ""hi"", twice"',
        'a02,hub,-7,122,,"NA",null,"' + "long, " * 3000 + '"',
        "a02,hub,-7,122",
        "",
        " ",
        "a02,hub,1e3,122,10:00",
        "a02,hub,5.,122,10:00",
        "a02,hub, 5,122,10:00",
        "a02,hub,5,123456,10:00",
        "a02,hub,5,122,10:00,TWD,UNK,memo,",
        'new,"",NaN,N/A,NULL',
    ],
    (2, "transfers"): [
        '"currency","txn_time","txn_date","txn_amt","to_acct","from_acct"',
        *['"JPY","9:00","4","200","007","a09"'] * 2,
    ],
    (3, "transfers"): [
        SHORT_HEADER + ",currency,currency_type,to_acct_type",
        "a10,a10,3,-2,x,USD,,01",
        "a10,a11,3,7,x,USD,EUR",
    ],
    (4, "transfers"): [SHORT_HEADER, SHORT_HEADER, "a12,a13,1,122,10:00"],
    (5, "transfers"): [SHORT_HEADER.upper(), "a12,a13,1,122,10:00"],
    (6, "transfers"): [SHORT_HEADER],
    (7, "alerts"): [
        "event_date,acct",
        "3,a01",
        "40,a08",
        "6,a07",
        "NA,a09",
        "soon,a10",
        "5,",
        "7,a11",
        "2,a11",
        ",gone",
    ],
    (8, "alerts"): ["acct", "a12", "a12,extra"],
    (9, "targets"): ["acct", "acct", " ", "007", '"q""x,y"', "null", "a02", "a02"],
    (-10, "targets"): ["label,acct", "0,a10", "1"],
}
CSV_LINES = [
    (file_id, line_no, feed, text)
    for (file_id, feed), lines in _FILES.items()
    for line_no, text in enumerate(lines, start=1)
]
# A file without line 1 has no header, even if its first available line looks like one.
CSV_LINES += [(11, 2, "targets", "acct"), (11, 5, "targets", "a03")]
_draw.shuffle(CSV_LINES)

_VALIDATION = [("a20", 0.2), ("a01", 0.4), (None, 0.6), ("a07", 0.8)]
_GRID = [0.1 + index * (0.8 / 499) for index in range(500)]
_RUNS = {
    1: (_VALIDATION, [0.7] * 168),
    2: (_VALIDATION, [0.7] * 165),
    3: (_VALIDATION, [0.7] * 10 + [0.3, 0.0, 1.0]),
    4: (_VALIDATION, [0.15] * 168),
    5: ([], [0.5] * 3),
    6: ([("a20", 0.0), ("a21", 1.0)], []),
    7: ([("a01", 1.0), ("a01", 1.0)], [0.95]),
    8: (
        [(_draw.choice(_ACCOUNTS), _draw.choice(_GRID)) for _ in range(300)],
        _draw.sample(_GRID, 400),
    ),
}
RUN_SCORES = [
    (run_id, account, "validation", score)
    for run_id, (rows, _) in _RUNS.items()
    for account, score in rows
]
RUN_SCORES += [
    (
        run_id,
        f"t{number}" if run_id == 8 and number > 100 else _draw.choice(_ACCOUNTS),
        "target",
        score,
    )
    for run_id, (_, scores) in _RUNS.items()
    for number, score in enumerate(scores)
]
