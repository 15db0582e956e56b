"""Synthetic test data for a small retail chain, with many ties, boundary values and bad strings."""

import random
from datetime import date, datetime, timedelta

from tests.builders import article, to_csv_text, sale, snapshot, store, till_file

START_DATE = date(2024, 11, 25)
STORE_IDS = ["S1", "S2", "S3", "S4", "", "Ş5", "\U0001f3ea", "\uff33"]
ARTICLE_IDS = [f"A{number}" for number in range(14)] + [""]

BAD_INTEGERS = [
    None,
    "",
    "3.0",
    "1e2",
    "two",
    "99999999999999999999",
    "\u0663",
    "1_0",
    "- 1",
]
BAD_DECIMALS = [
    None,
    "",
    "NaN",
    "inf",
    "1.5f",
    "1d",
    "12,50",
    "1e999",
    "0x10",
    ".",
    "e5",
]
BAD_DATES = [
    None,
    "",
    "2025-02-29",
    "12-25-2024",
    "2024-3-5",
    " 2024-12-01",
    "0000-01-01",
]

INVALID_SALE_VALUES = {
    "transaction_id": [None, "", "TX-PENDING", "TX-" + "9" * 25],
    "sale_date": [
        *BAD_DATES,
        "2024-12-01\n",
        "2026-09-19",
        "2027-05-01",
        "01-01-2031",
        "9999-12-31",
    ],
    "store_id": [None, "s1", "S1 ", "S-KIOSK", "S-TWICE"],
    "article_id": [None, "a1", "A-FREE", "A-TWICE"],
    "quantity": [*BAD_INTEGERS, "0", "-0", "-1", "-1", "-2", "-2", " +2\t", "007"],
    "selling_price": [*BAD_DECIMALS, "0", "-1.5", " .5 ", "5.", "1.5E1"],
    "currency": [None, "USD", "try"],
    "discount_pct": [*BAD_DECIMALS, "-5", "100.5", "100"],
    "weather_condition": [
        None,
        'Rain, then "sleet"',
        "line\nbreak",
        "back\\slash\\",
        "a\r\nb\rc",
    ],
}
INVALID_INVENTORY_VALUES = {
    "snapshot_date": [
        *BAD_DATES,
        "2024-12-03",
        "02-12-2024",
        "2027-01-04",
        "0999-12-30",
    ],
    "store_id": [None, "S-KIOSK", "S9"],
    "article_id": [None, "A-FREE", "A99"],
    "opening_stock": [*BAD_INTEGERS, "-1"],
    "received_qty": ["-1", "x"],
    "sold_qty": ["-1", " 4 "],
    "closing_stock": ["-1", "0", ""],
}


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    sales = _generate_sales(rng, range(10, 9000, 10))
    return {
        "stores": _build_stores(),
        "articles": _build_articles(),
        "pos_transactions": [
            sale("TX-1", "2030-01-01"),
            *sales,
            *_generate_duplicates(rng, sales),
        ],
        "inventory": _generate_snapshots(rng),
        "till_files": _generate_till_files(rng, sales),
        "transaction_corrections": _generate_corrections(rng, sales),
        "article_updates": _generate_article_updates(rng),
        "report_requests": _generate_requests(rng),
    }


def _inject_invalid_values(rng, row, invalid_values, rate):
    overrides = {
        name: rng.choice(values)
        for name, values in invalid_values.items()
        if rng.random() < rate
    }
    return row | overrides


def _build_stores():
    regions = ["Amber Coast", "Northmoor", "northmoor", None]
    return [
        *[
            store(store_id, region=regions[i % 4])
            for i, store_id in enumerate(STORE_IDS[2:])
        ],
        store(
            "S1",
            region="Amber Coast",
            opening_date="15-12-2024",
            store_name='"Big", </script>',
        ),
        store("S1", area_sqft="0"),
        *[store("S2", region="Northmoor", opening_date="2026-09-19")] * 3,
        store("S-IDLE", region="Nowhere", opening_date="0001-01-01"),
        store("S-OLD", opening_date="1582-10-10"),
        store("S-KIOSK", store_type="Kiosk", area_sqft="-1"),
        store("S-KIOSK", store_type=None),
        store("S-TWICE"),
        store("S-TWICE", opening_date="01-01-2020"),
        store("S-BAD", area_sqft="1.0"),
        store("S-BAD", opening_date="2020/01/01"),
    ]


def _build_articles():
    prices = [("0.1", "0.3"), ("0.3", "0.9"), ("0.27", "0.2"), ("7.77", "10.10")]
    categories = ["Drinks", "drinks", None, "Toys, Games", ""]
    return [
        *[
            article(
                article_id,
                article_name=f'Item "{i}"\\\nsecond line',
                category=categories[i % 5],
                purchase_price=prices[i % 4][0],
                recommended_selling_price=prices[i % 4][1],
            )
            for i, article_id in enumerate(ARTICLE_IDS)
        ],
        *[article("A-UNSOLD")] * 2,
        article("A-FREE", purchase_price="0", recommended_selling_price="0.00"),
        article("A-FREE", recommended_selling_price="-1"),
        article("A-TWICE"),
        article("A-TWICE", purchase_price="60.0"),
        article("A-BAD", purchase_price="NaN", recommended_selling_price=None),
    ]


def _generate_sales(rng, sequence_numbers):
    rows = []
    for number in sequence_numbers:
        sale_date = START_DATE + timedelta(
            days=number // 100 + (20 if number > 6000 else 0)
        )
        price_kurus = rng.choice([10, 15, 30, 30, 45, 90, 135, 505, 1515, 1516])
        in_kurus = rng.random() < 0.3
        row = sale(
            f"TX-{number * 10**12}",
            sale_date.strftime(rng.choice(["%Y-%m-%d"] * 4 + ["%d-%m-%Y"])),
            store_id=rng.choice(STORE_IDS + ["S1"] * 4),
            article_id=rng.choice(ARTICLE_IDS + ["A0"] * 5),
            quantity=rng.choice(["1", "1", "2", "3", "20", "-1"]),
            selling_price=(
                f"{price_kurus}.0" if in_kurus else f"{price_kurus / 100:.2f}"
            ),
            currency="KRS" if in_kurus else "TRY",
            discount_pct=rng.choice(["0", "0.0", "0", "10", "12.5", "100"]),
            customer_id=rng.choice(
                ["C1", "C1", "C2", "c1", "-", None, " n/a", "\u00a0", "None\t"]
            ),
        )
        rows.append(_inject_invalid_values(rng, row, INVALID_SALE_VALUES, 0.05))
    return rows


def _generate_duplicates(rng, sales):
    return [
        *rng.sample(sales, 30),
        *[sales[5]] * 40,
        *[row | {"quantity": f"-{row['quantity']}"} for row in rng.sample(sales, 20)],
        *[row | {"selling_price": "9.99"} for row in rng.sample(sales, 20)],
        *[row | {"sale_date": "2028-02-29"} for row in rng.sample(sales, 10)],
    ]


def _generate_snapshots(rng):
    rows = []
    for _ in range(500):
        opening = rng.randrange(3, 6)
        received = rng.randrange(2)
        sold = rng.randrange(3)
        row = snapshot(
            str(START_DATE + timedelta(weeks=rng.randrange(-1, 17))),
            store_id=rng.choice(STORE_IDS[:5]),
            article_id=rng.choice([*ARTICLE_IDS[:8], "A-UNSOLD"]),
            opening_stock=str(opening),
            received_qty=str(received),
            sold_qty=str(sold),
            closing_stock=str(opening + received - sold),
        )
        rows.append(_inject_invalid_values(rng, row, INVALID_INVENTORY_VALUES, 0.04))
    zero_stock = dict.fromkeys(
        ["opening_stock", "received_qty", "sold_qty", "closing_stock"], "0"
    )
    return [*rows, *rows[:10], snapshot("2024-12-09", store_id="Ş5", **zero_stock)]


def _generate_till_files(rng, sales):
    late_sales = _generate_sales(rng, range(5, 9000, 50)) + _generate_duplicates(
        rng, sales
    )
    rng.shuffle(late_sales)
    texts = [
        to_csv_text(late_sales[start::12], lineterminator="\r\n") for start in range(12)
    ]
    texts += [
        texts[0],
        texts[1] + '"cut off',
        "",
        texts[2].replace("currency", "unit", 1),
    ]
    return [
        till_file(i, text, datetime(2025, 1, 1 + i // 3, 23, 59))
        for i, text in enumerate(texts)
    ]


def _generate_corrections(rng, sales):
    rows = [
        rng.choice(sales[:60])
        | rng.choice(
            [{}, {"quantity": "5"}, {"currency": "EUR"}, {"transaction_id": "TX-NEW"}]
        )
        | {
            "correction_id": i,
            "reviewed_at": datetime(2025, 4, rng.randrange(1, 4)),
            "decision": rng.choice(["replace", "replace", "void", "VOID", None]),
        }
        for i in range(80)
    ]
    return rows + rows[:5]


def _generate_article_updates(rng):
    rows = [
        {
            "update_id": i,
            "changed_at": datetime(
                2024, 12, rng.randrange(1, 9), rng.choice([0, 0, 23])
            ),
            "article_id": rng.choice([*ARTICLE_IDS[:5], "A-NEW", "A-FREE", "", None]),
            "article_name": rng.choice([None, "", f"Name {i}"]),
            "category": rng.choice([None, None, None, "Pantry"]),
            "purchase_price": rng.choice(["0.2", "0.25", " 1e0", "0", "tbd", None]),
            "recommended_selling_price": rng.choice(["1", "2", "3", "-1"]),
        }
        for i in range(90)
    ]
    return rows + rows[:20]


def _generate_requests(rng):
    stores = [
        None,
        None,
        [],
        ["S1", "S2", "S1"],
        [None],
        ["S3", "S-KIOSK", "S9"],
        ["S-IDLE"],
    ]
    regions = [
        None,
        None,
        [],
        ["Northmoor", "Amber Coast", "Northmoor"],
        [None],
        ["Mars", "Moon"],
    ]
    return [
        {
            "request_id": i,
            "store_ids": rng.choice(stores),
            "regions": rng.choice(regions),
            "date_from": rng.choice(
                [None] * 4 + ["2024-12-04", "2025-01-06"] * 3 + ["04-12-2024"]
            ),
            "date_to": rng.choice([None] * 6 + ["2024-12-08", "2025-01-12"] * 2 + [""]),
            "top_n": rng.choice([None] * 5 + [1, 3, 2**40, 0]),
            "min_units_for_margin_pct": rng.choice([None] * 5 + [0, 0, 3, -1]),
        }
        for i in range(70)
    ]
