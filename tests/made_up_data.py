"""A compact synthetic dataset of edge cases. The malformed names and CSV lines are intentional."""

from __future__ import annotations

import random

from demandcast.schema import FIVE_KEYS
from tests.support import with_sequential_ids

NAN = float("nan")

# Data skew: one series (and thus one pair, client, product, depot and route) has most of the sales and requests.
HOT_SERIES = dict(zip(FIVE_KEYS, (1, 1, 7, 2**40, 1), strict=True))

PRODUCT_NAMES = [
    "Roll 2p 125g AAA 1",
    "Loaf 1Kg BBB 2",
    "Milk 500ml CCC 3",
    'Dip, "hot" 0p 72g Xml 4',
    " 50g\t3p Café 5 ",
    "Odd 3kkg 2KG 1.5kg 1234567890p HHH 6",
    None,
    "",
    "Solo",
    "Never sold 999999999kg ZZZ 10",
]
TOWNS = [
    "2001 North",
    "02001 Nord",
    " \t2002",
    "2003-South",
    None,
    "",
    "2004 Quiet",
    "1234567890 Long",
]

_SALES_HEADER = "week,depot_id,channel_id,route_id,client_id,product_id"
HISTORY_FILES = {
    1: [
        f"{_SALES_HEADER},units_sold,sales_amount,units_returned,returns_amount,demand",
        "3,1,1,1,1,1,2,10.50,0,0.00,2",
        "3,1,1,1,1,1,2,10.50,0,0.00,3",
        ' 4 ,"1", "2" ,007,-5,1,,NaN,NaN,,-1.5',
        "5,2,1,1,1,1,2147483648,1,0,0,1",
        "2147483648,x,1,1,1,1,1,1,0,0,1",
        "5,1,1,1,9223372036854775808,1,1,1,0,0,1",
        "5,1,1,1,9223372036854775807,1,1,1e3,0,0,.5",
        "5,1,1,1,1,1,1.0,1,0,0,1",
        "5,1,1,1,1,1,+1,1,0,0,1",
        "5,1,1,1,1,1,1,1,0,0,1\t",
        "5,1,1,1,1,1,1,1,0,0,1\n",
        "5,1,1,1,1,1,1,1,0,0,٣",
        "5,1,1,1,1,1,1,1,0,0," + "9" * 400,
        "5,1,1,NaN,1,1,1,1,0,0,1",
        "5,1,1,1,1,,1,1,0,0,1",
        '5,1,1,1,1,1,1,"12,50",0,0,1',
        '5,1,1,1,1,1,1,1,0,0,"1',
        '5,1,1,1,1,1,1,1,0,0,1"',
        "5,1,1,1,1,1,1,1,0,0,1,",
        "5,1,1",
        "   ",
        "",
        None,
        f"{_SALES_HEADER},units_sold,sales_amount,units_returned,returns_amount,demand",
    ],
    2: [
        f' "demand" ,name,{_SALES_HEADER},demand,,Week',
        '7,"Shop, ""Corner""",6,3,1,1,1,1,junk,,1',
        '-4,"' + 'long, "" ' * 5000 + '",6,4,1,1,1,1,1,,2.5',
        '1,Sh"op,6,3,1,1,1,1,1,,1',
    ],
    3: ["week,client_id,product_id,demand", "3,1,1,4", "x,1,1,4"],
    4: [_SALES_HEADER],
    5: [None, "3,1,1,1,1,1"],
    6: ['week,"depot_id', "3,1"],
    7: ["", "3"],
    -8: ["depot_id,channel_id,route_id,client_id,product_id", "1,1,1,1,1"],
}
REQUEST_FILES = {
    2: [
        f"id,{_SALES_HEADER}",
        *["1,10,1,1,1,1,1"] * 2,
        "2,10,1,2,7,-5,1",
        "x,10,1,1,1,1,1",
        "-3,12,9,9,9,9,9",
    ],
    1: [
        f"{_SALES_HEADER},id,demand",
        "10,1,1,1,1,,2,",
        "11,4,1,1,1,1,1,x",
        "",
        "11,1,1,5,5,5,4,3",
        "1,1,1,1,1,1,5,",
    ],
    3: [_SALES_HEADER, "10,1,1,1,1,1"],
}


def csv_lines(files: dict[int, list[str | None]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate sales with gaps, duplicates, late-arriving rows and out-of-range weeks, plus requests for unknown keys."""
    rng = random.Random(7)

    def sample_keys(extra_ids: int) -> dict:
        max_ids = (6, 2, 2, 5, 9)
        return {
            key: rng.randint(0, max_id + extra_ids)
            for key, max_id in zip(FIVE_KEYS, max_ids, strict=True)
        }

    def sample_measures() -> dict:
        return {
            "units_sold": rng.choice([None, 0, 1, 2, 3, 4, 5, 8, 10, 12]),
            "sales_amount": rng.choice([None, NAN, 0.0, -3.5, 7.25, 12.0, 19.99, 40.1]),
            "units_returned": rng.choice([None, 0, 0, 1]),
            "returns_amount": rng.choice([None, NAN, 0.0]),
            "demand": rng.choice(
                [None, NAN, -3.0, -1.0, -0.5, 0.0, 1.0, 2.0, 2.5, 3.0, 4.0, 7.0, 900.0]
            ),
        }

    recurring_keys = [sample_keys(0) for _ in range(40)]
    sales = []
    for week in (1, 3, 4, 5, 6, 7, 8, 9, 10):
        sales += [
            {
                "week": week,
                **rng.choice([*recurring_keys, sample_keys(0)]),
                **sample_measures(),
            }
            for _ in range(60)
        ]
        sales += [dict(row) for row in sales[-3:]]
        for _ in range(700):
            demand = rng.choice(
                [None, 2.0, *(rng.randint(-2000, 60000) / 1024 for _ in range(4))]
            )
            sales.append(
                {"week": week, **HOT_SERIES, **sample_measures(), "demand": demand}
            )
    sales.append({"week": 8, **dict.fromkeys(FIVE_KEYS, -4), "demand": -2.0})
    for row in rng.sample(sales, 150):
        row["week"] -= rng.randint(1, 3)

    request_keys = [
        *(sample_keys(3) for _ in range(300)),
        *recurring_keys * 4,
        *[HOT_SERIES] * 3000,
        dict.fromkeys(FIVE_KEYS, -4),
    ]
    ids = rng.sample(range(-100, 10**12), len(request_keys))
    requests = [
        {"id": id_, "week": rng.choice([8, 10, 10, 11, 11, 13]), **row}
        for id_, row in zip(ids, request_keys)
    ]
    return {
        "sales_history": [
            {"row_id": (index - 50) * 3**21, **row} for index, row in enumerate(sales)
        ],
        "forecast_requests": requests,
        "product_catalog": with_sequential_ids(
            ({"product_name": name} for name in PRODUCT_NAMES), "product_id"
        ),
        "depot_towns": with_sequential_ids(
            ({"town": town, "province": town and "P"} for town in TOWNS), "depot_id"
        ),
        "history_csv_lines": [
            *csv_lines(
                {
                    **HISTORY_FILES,
                    9: [f"{_SALES_HEADER},demand", *["7,1,1,7,8,1,5"] * 3000],
                }
            ),
            {"file_id": 10, "line_no": 2, "line": "3,1,1,1,1,1"},
        ],
        "request_csv_lines": csv_lines(
            {**REQUEST_FILES, 4: [f"id,{_SALES_HEADER}", *["6,10,1,1,7,8,1"] * 3000]}
        ),
    }
