"""A small edge-case dataset with nulls, duplicates, hot keys and malformed lines.

All data is synthetic, including the deliberately malformed lines.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from starsift.plans.dataset import SCHEMAS
from tests.support import make_arrow_table

COMMON_WORDS = (
    "pizza Pizza pizzas was were good better the The it's don't soup, 42 tasty slow"
)
SPAM_WORDS = "amazing BEST ever!!! trust me"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "NULL",
    "\\N",
    '"',
    ' "quoted", back\\slash\\ ',
    "line\nbreak\r\nand\rreturn\x0bor\x0cfeed",
    "Café\xa0crème 🍕 ビア",
    ",,, ,",
]

COUNTY_INCOME = [
    ("GEO.display-label", "code"),
    ("Geography", "Income"),
    ("United States", "55000"),
    ("Ohio", "50000"),
    (None, "1"),
    ("Wake County, North Carolina", "71200.75"),
    ("Wake County, North Carolina", "71200.75"),
    ("DANE COUNTY,  WISCONSIN ", " 64000 "),
    ("Green County, Wisconsin", "52000"),
    ("GREEN COUNTY, WISCONSIN", "51000"),
    ("Green Lake County, Wisconsin", "58000"),
    ("La Paz County, Arizona", "36000"),
    ("Pima County, Arizona", "(X)"),
    ("Clark County, Nevada", "250,000+"),
    ("Clark County, Ohio", "-4500"),
    ("Doña County, Ohio, USA", "+41000"),
    ("Cook,Illinois", None),
    ("Baldwin County, Alabama", "50000"),
]

ZIP_CODES = [
    ("27601", "NC", "Wake"),
    ("27601", "NC", "Wake"),
    ("07602", "nc", "WAKE"),
    ("53703", "WI", "Dane"),
    ("53703", "WI", "Green"),
    ("53566", "WI", "Green"),
    ("54941", "WI", "Green Lake"),
    ("85344", "AZ", "La Paz"),
    ("85701", "AZ", "Pima"),
    ("89101", "NV", "Clark"),
    ("45501", "OH", "Clark"),
    ("45502", "OH", "DOÑA"),
    ("45503", "OH", "Clark "),
    ("60601", "IL", "Cook"),
    ("36507", "AL", "Baldwin"),
    (None, "NC", "Wake"),
    ("", "NC", "Wake"),
    ("11111", None, "Wake"),
    ("22222", "NC", None),
]

LEMMA_LINES = [
    "be was\twere\t is ",
    "be was\twere\t is ",
    "pizza pizzas\tPizza\t",
    "well better",
    "good better\tbest",
    "fine good",
    "Soup soup",
    "slow ",
    " tasty tastier",
    "amazing\tamazingly",
    "",
]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "42",
    "timed out",
    '{"review_id": "r1", "text": "cut o',
    '{"review_id": "r1", "business_id": "b1", "user_id": "u1"} and more',
    '{"review_id": "r1"}{"review_id": "r2"}',
    '[{"review_id": "r1", "business_id": "b1", "user_id": "u1"}]',
    "{'review_id': 'r1'}",
    "{}",
    '{"review_id": "", "business_id": "", "user_id": ""}',
    '{"review_id": 7, "business_id": null, "user_id": ["u1"]}',
]

_BUSINESS_IDS = [f"b{i}" for i in range(30)]
_USER_IDS = [f"u{i}" for i in range(40)] + ["U1", "_u", "ü"]
_POSTAL_CODES = [code for code, _, _ in ZIP_CODES] + ["", "99999"]


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the dataset as Parquet. Any table missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        table = make_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet" / "part-0.parquet")
    return str(data_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    label_lines, content_lines = _generate_corpus(rng)
    return {
        "reviews": _generate_reviews(rng),
        "businesses": _generate_businesses(rng),
        "reviewers": _generate_reviewers(rng),
        "feed_lines": _generate_feed(rng),
        "label_lines": _assign_line_ids(rng, label_lines),
        "content_lines": _assign_line_ids(rng, content_lines),
        "county_income": [
            (None, "", area, "a", '"', None, "", income, "x")
            for area, income in COUNTY_INCOME
        ],
        "zip_codes": [(code, "1", None, "A, B", *area) for code, *area in ZIP_CODES],
        "lemma_lines": _assign_line_ids(rng, LEMMA_LINES),
        "stop_words": [("the",), ("THE",), ("Be",), ("it's",), ("me",)],
    }


def _assign_line_ids(rng: random.Random, lines: list[str]) -> list[tuple]:
    return list(
        zip(rng.sample(range(-5, 10 * len(lines)), len(lines)), lines, strict=True)
    )


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_text(rng: random.Random, gushing: bool = False) -> str:
    words = COMMON_WORDS.split() + SPAM_WORDS.split() * (8 if gushing else 1)
    return " ".join(
        rng.choices(words, k=rng.randint(1, 12)) + [f"rare{rng.randrange(500)}"]
    )


def _generate_businesses(rng: random.Random) -> list[tuple]:
    raw_prices = (None, "None", "2.5", " 2 ", "-1", "3")
    price_attributes = [
        None,
        *({"restaurantspricerange2": price} for price in raw_prices),
    ]
    rows = [
        (
            "b0",
            "Busy",
            "Raleigh",
            "NC",
            "27601",
            1.0,
            2.0,
            4.0,
            20,
            1,
            "Restaurants",
            None,
        )
    ]
    for business_id in _BUSINESS_IDS[1:]:
        categories = rng.choice(
            ["Pizza, Restaurants", "Restaurant Supplies", "Thai,,Thai , Restaurants"]
        )
        rows.append(
            (
                business_id,
                rng.choice(['The "Spot"', "Café", None]),
                rng.choice(["Madison", " madison ", "RALEIGH", " ", None]),
                _maybe_edge_case(
                    rng, rng.choice(["NC", "WI", "OH"]), "nc", "WI ", "AL", None
                ),
                rng.choice(_POSTAL_CODES),
                _maybe_edge_case(rng, 43.07, None, float("nan"), float("inf")),
                -89.4,
                rng.choice([3.5, 4.0, 5.0, 5.5, None]),
                rng.choice([0, 19, 20, 2**40, None]),
                _maybe_edge_case(rng, 1, 0, 2, None),
                _maybe_edge_case(rng, categories, "restaurants", "", None),
                rng.choice(price_attributes),
            )
        )
    return rows


def _generate_reviewers(rng: random.Random) -> list[tuple]:
    return [
        (
            user_id,
            _maybe_edge_case(rng, 3.5, None),
            _maybe_edge_case(rng, rng.randrange(9), None),
            _maybe_edge_case(rng, date(rng.randint(2013, 2016), 6, 1), None),
        )
        for user_id in _USER_IDS
    ]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    dates = [
        date(2015, 1, 1) + timedelta(n)
        for n in (0, 1, 30, 31, 32, 340, 365, 366, 700, 1100)
    ]
    rows = [
        (
            f"{rng.choice('rR_')}{i}",
            _maybe_edge_case(
                rng, rng.choice(["b0"] * 8 + _BUSINESS_IDS[:16]), None, "nowhere", "b20"
            ),
            _maybe_edge_case(rng, rng.choice(["u0"] * 8 + _USER_IDS), None, "nobody"),
            _maybe_edge_case(
                rng, _generate_text(rng, gushing=i % 5 == 0), *EDGE_CASE_TEXTS
            ),
            _maybe_edge_case(rng, rng.randint(1, 5), None, 0, 6, -1),
            _maybe_edge_case(rng, rng.choice(dates), None, date(1500, 2, 28)),
        )
        for i in range(900)
    ]
    rows += [
        (f"odd{n}", "b0", "u1", text, 3, dates[0])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [("long", "b0", "u2", "pizza " * 5000 + "finale", 5, dates[0])]
    rows += [("mute", "b1", "u2", None, 5, date(2020, 2, 29))]
    rows += rng.sample(rows, 40) + [rows[1]] * 400
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    edge_case_dates = ("2018-02-30", "03/01/2018", "2018-3-1", "", 20180301, None)
    rows = []
    for line_id in rng.sample(range(1000), 400):
        kind = _maybe_edge_case(
            rng, rng.choice(["review", "review", "business", "user"]), "Review", "tip"
        )
        date_str = rng.choice(["2018-03-03", "2018-03-04 10:00:00", "2017-01-01T00:00"])
        fields = {
            "review_id": f"r{rng.randrange(850, 930)}",
            "business_id": rng.choice([*_BUSINESS_IDS, "b0", "b0", "fresh"]),
            "user_id": rng.choice([*_USER_IDS, "newcomer"]),
            "text": _maybe_edge_case(
                rng, _generate_text(rng), 5, {"a": 1}, *EDGE_CASE_TEXTS
            ),
            "stars": rng.choice(
                [1, 2, 3, 4, 5, 5.0, 3.5, "five", "4", True, 9, 2**31, None]
            ),
            "date": _maybe_edge_case(rng, date_str, *edge_case_dates),
            "member_since": _maybe_edge_case(rng, date_str, *edge_case_dates),
            "average_stars": _maybe_edge_case(rng, 3.25, 4, "n/a"),
            "review_count": _maybe_edge_case(rng, 12, 12.0, "many", 2**63 - 1, 2**63),
            "name": "Née",
            "city": _maybe_edge_case(rng, " Madison", 7),
            "state": _maybe_edge_case(rng, "WI", "wi", "AL"),
            "postal_code": _maybe_edge_case(rng, "53703", 53703),
            "latitude": _maybe_edge_case(rng, 43.073052, 43, 1e-7, "43"),
            "is_open": rng.choice([1, 1, 1, 1.0, 0, "1", True]),
            "categories": _maybe_edge_case(
                rng, "Restaurants", "Grocery", ["Restaurants"]
            ),
            "attributes": rng.choice(
                [{"RestaurantsPriceRange2": price} for price in ("2", 2, "None", None)]
                + [{"restaurantspricerange2": "3"}, "None", []]
            ),
        }
        line = json.dumps(
            {name: value for name, value in fields.items() if rng.random() > 0.03}
        )
        # These hours span the North American daylight saving transition, which skips 02:00.
        arrival_day = rng.choice([11] * 6 + [*range(2, 12)])
        arrived_at = datetime(2018, 3, arrival_day, rng.randint(1, 3), 30)
        rows.append(
            (
                line_id,
                arrived_at,
                kind,
                _maybe_edge_case(rng, line, f" {line}\t", *MALFORMED_LINES),
            )
        )
    last_arrival = datetime(2018, 3, 12, 23, 59, 59)
    return rows + [
        (1000 + n, last_arrival, "review", line)
        for n, line in enumerate(MALFORMED_LINES)
    ]


def _generate_corpus(rng: random.Random) -> tuple[list[str], list[str]]:
    label_lines = [
        "user product rating label date",
        "",
        "7 12",
        "1234567890123456789 1 5 1 2014-1-1",
    ]
    content_lines = [
        "user name date review",
        "",
        "7 12",
        "٣ 1 2014-1-1 other digits",
        "999 1 2014-1-1",
    ]
    for _ in range(700):
        user_id = rng.choice([0, rng.randrange(400), rng.randrange(400)])
        product_id = rng.choice([1, rng.randrange(60), rng.randrange(60)])
        review_date = date(
            rng.choice([2013, 2014]), rng.randint(1, 3), rng.randint(8, 11)
        )
        is_deceptive = rng.random() < 0.3
        label_fields = [
            _maybe_edge_case(rng, user_id, f"00{user_id}", f"+{user_id}", "unknown"),
            product_id,
            _maybe_edge_case(
                rng,
                rng.choice(["1.0", "2", "4.0", "5.0"]),
                "3.75",
                "0",
                "10",
                "4.",
                "None",
            ),
            _maybe_edge_case(rng, -1 if is_deceptive else 1, 1, "0", "?"),
            _maybe_edge_case(
                rng,
                review_date,
                f"{review_date.year}-{review_date.month}-{review_date.day} extra",
                "2014-02-30",
            ),
        ]
        content_fields = [
            _maybe_edge_case(rng, user_id, f" {user_id}"),
            _maybe_edge_case(
                rng, product_id, f"0{product_id}", f"listing-{product_id}"
            ),
            _maybe_edge_case(rng, review_date, review_date, "None"),
            _maybe_edge_case(
                rng, _generate_text(rng, gushing=is_deceptive), *EDGE_CASE_TEXTS[1:]
            ),
        ]
        delimiter = rng.choice(["\t", " ", " \t\x0b"])
        label_lines += [delimiter.join(map(str, label_fields))] * _maybe_edge_case(
            rng, 1, 0, 2
        )
        content_lines += [delimiter.join(map(str, content_fields))] * _maybe_edge_case(
            rng, 1, 0, 2
        )
    return label_lines, content_lines
