"""Small synthetic input tables with a known signal and many edge cases.

They include nulls, NaN, exact duplicates, skewed keys that hold a third of the rows, all-null
columns, categories that differ only in case or whitespace, unseen categories and malformed text.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone

from shelfscore.sources.review_export import HEADER
from tests.support import NAN, write_table

TOPICS = {
    "Kitchen": "kettle ladle whisk teapot skillet grater sieve apron crème toaster mug wok",
    "Music": "guitar fiddle banjo cello drum flute piano capo tuner amp oboe harp",
    "Outdoors": "tent tarp hammock lantern compass canteen kayak rope boots map stove 🎒",
}
RARE_CATEGORIES = [
    "kitchen",
    "Kitchen ",
    *[f"Shelf {letter}" for letter in "ABCDEFGHIJKLM"],
]


def build_tables(output_dir, like):
    """Write all input tables for the model-fitting jobs, using the table schemas in ``like``."""
    rng = random.Random(11)
    products = _products(rng, 400)
    tables = {
        "products": products,
        "reviews": _generate_reviews(rng, 4_000, products),
        "review_csv": _generate_export(_generate_reviews(rng, 900, products)),
        "prepared_products": _generate_prepared_products(rng, 4_000),
        "rating_train": _generate_rating_examples(rng, 2_400),
        "rating_test": _generate_rating_examples(rng, 900),
        "credit_accounts": _generate_accounts(rng, 3_000),
        "credit_applications": _generate_applications(rng, 400),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(output_dir, name, rows[part::2], like, f"part-{part}")
    return str(output_dir)


def _with_missing_values(rng, row, *protected_columns):
    def missing_value(value):
        return rng.choice([None, NAN]) if isinstance(value, float) else None

    return {
        name: (
            value
            if name in protected_columns or rng.random() > 0.06
            else missing_value(value)
        )
        for name, value in row.items()
    }


def _skewed_choice(rng, values):
    """Pick a random value, choosing the first about a third of the time."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _products(rng, n):
    asins = [f"P{i}" for i in range(n)]

    def make_product(asin):
        category = _skewed_choice(rng, [*TOPICS, "", "kitchen"])
        related_asins = [
            _skewed_choice(rng, [*asins, "gone", None]) for _ in range(rng.randrange(5))
        ]
        return {
            "asin": asin,
            "title": rng.choice(["A thing", "", " ", "unknown", "Unknown"]),
            "price": _skewed_choice(
                rng, [9.99, 0.0, *[round(rng.lognormvariate(3, 1), 2)] * 8]
            ),
            "categories": rng.choice([[[category, "Sub"]]] * 9 + [[], [[]]]),
            "sales_rank": rng.choice(
                [[("z", rng.randrange(9_000)), ("a", 1)]] * 9 + [[]]
            ),
            "related": [("also_viewed", related_asins)],
        }

    return [_with_missing_values(rng, make_product(asin), "asin") for asin in asins]


def _generate_reviews(rng, n, products):
    def make_review():
        product = _skewed_choice(rng, [*products, {"asin": "gone", "price": None}])
        rating = round(rng.gauss(4.2 if (product["price"] or 0) > 20 else 3, 1))
        votes = f"[{rng.randrange(4)}, {rng.randrange(9)}]"
        return {
            "reviewer_id": f"U{_skewed_choice(rng, range(n // 5))}",
            "asin": product["asin"],
            "reviewer_name": 'Zoë "Z", Jr.',
            "helpful": rng.choice([votes] * 9 + ["[4]", " [ 1,2 ]"]),
            "review_text": "fine, \\ I guess",
            "overall": float(min(5, max(1, rating))),
            "summary": "",
            "unix_review_time": 0,
            "review_time": rng.choice(
                [f"09 13, {rng.randrange(2006, 2025)}"] * 9 + ["n/a"]
            ),
        }

    rows = [_with_missing_values(rng, make_review()) for _ in range(n)]
    return rows + rows[:40]


def _generate_export(reviews):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(review.values() for review in reviews)
    lines = buffer.getvalue().splitlines()
    lines += [HEADER, "", lines[0] + ",stray", lines[1][:14], "U1,P1,,,,five,,,"]
    return [
        {"line_id": i, "file_name": "a.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]


def _generate_prepared_products(rng, n):
    def make_product(i):
        category = rng.choice([*TOPICS] * 25 + RARE_CATEGORIES)
        words = rng.choices(TOPICS.get(category, "plain thing").split(), k=6)
        words += [rng.choice(["", f"mk{i}", "tab\tbed"])]
        title = " ".join(words * (300 if i == 0 else 1))
        title = rng.choice([title, title.title(), title.upper()] * 9 + [""])
        return {"asin": f"Q{i}", "title": title, "category": category}

    return [
        _with_missing_values(rng, make_product(i), "asin", "category") for i in range(n)
    ]


def _generate_rating_examples(rng, n):
    vectors = [
        [*[round(rng.gauss(i, 1 + i / 4), 2) for i in range(15)], rng.randrange(2), 7.0]
        for _ in range(n - 50)
    ]

    def sample_rating(x):
        return min(
            5, max(1, round(3 + x[0] * 0.7 + (x[1] > 1) * x[15] + rng.gauss(0, 0.6)))
        )

    return [
        {"row_id": 3 * i, "features": vector, "overall": sample_rating(vector)}
        for i, vector in enumerate(vectors + vectors[:50])
    ]


def _generate_attributes(rng, channels):
    return {
        "vantage3_score": float(rng.randrange(300, 851)),
        "annual_income": _skewed_choice(
            rng, [3e4, 0.0, 1e6, *[rng.lognormvariate(11, 1.2)] * 20]
        ),
        "acquisition_type": _skewed_choice(
            rng, ["organic", "referral", "partner offer"]
        ),
        "snapshot_type": _skewed_choice(rng, ["booked", "declined"]),
        "channel": _skewed_choice(rng, channels),
        "state_code": _skewed_choice(rng, ["ZA", "JA", "ja", "É"]),
        "all0000": float(rng.randrange(30)),
        "inquiries_6m": rng.randrange(4),
        "utilization": rng.random() * 1e-5,
        "net_cash_flow": round(rng.gauss(100, 900), 2),
        "form_version": 3,
        "housing_status": rng.choice(["rent", "own", ""]),
    }


def _generate_accounts(rng, n):
    def make_account():
        row = _generate_attributes(
            rng, ["web", "Web", "web ", "app", "kiosk 2.0", "télévente"]
        )
        log_odds = (400 - row["vantage3_score"]) / 90 + (row["channel"] == "app")
        is_bad = float(rng.random() < 1 / (1 + math.exp(-log_odds)))
        in_arrears = rng.random() < (0.8 if is_bad else 0.1)
        outcome = {
            "bad": -1.0 if rng.random() < 0.06 else is_bad,
            "bad_balance": round(rng.lognormvariate(7, 1), 2) * in_arrears,
        }
        return _with_missing_values(rng, outcome | row, "annual_income")

    rows = [make_account() for _ in range(n - 30)]
    return [{"row_id": i**2, **row} for i, row in enumerate(rows + rows[:30])]


def _generate_applications(rng, n):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        {"application_id": i, "applied_at": start + timedelta(hours=i)}
        | _generate_attributes(rng, ["web", "app", "WEB", "pigeon"])
        for i in range(n)
    ]
    rows[0].update(channel="no income", annual_income=None)
    return [
        rows[0],
        *[_with_missing_values(rng, row, "application_id") for row in rows[1:]],
    ]
