"""Small synthetic tables of edge cases: nulls, ties, duplicates, skewed keys and corrupted text.

Values are drawn from small pools, so collisions that are rare in real data are common here.
"""

import random
from datetime import date, datetime, timedelta, timezone

from stayflow.feeds import FEEDS
from tests.builders import INFINITY, NAN, csv_record

TEXTS = [
    "",
    " ",
    "null",
    "Great stay, GREAT host",
    'the "quiet" room\nwas loud',
    "back\\slash\\",
    " Ужасно шумно \t",
    "naïve café 🌞 东京",
    "#1 stay",
    '"',
    "\n\n",
    "cut\rshort",
]
MONEY_VALUES = [
    0.01,
    0.005,
    10.125,
    50.0,
    50.0,
    99.99,
    100.0,
    100.0,
    250.5,
    1e7,
    0.0,
    -0.0,
    -5.0,
    NAN,
    INFINITY,
    -INFINITY,
]
RATINGS = [1.0, 1.5, 2.0, 3.3, 4.5, 5.0, 5.0, 5.0, 5.0, 0.0, 5.01, NAN]
PAYMENT_METHODS = [
    "Card",
    "CARD",
    "card",
    " Card ",
    "",
    "Überweisung",
    "ÜBERWEISUNG",
    "Voucher, partner",
]
COUNTRIES = ["Árland", " ÁRLAND ", "Arland", "Borvia", ""]
FIRST_DAY = date(2025, 12, 20)

TIMESTAMP_CELLS = [
    "2026-03-08 02:30:00",
    "2026-03-08T02:30:00.25",
    "2026-03-08T23:30:00Z",
    "2026-03-09T00:30:00+02:00",
    "2026-03-09",
    "2026-12-31 23:59:59.999999",
]
MALFORMED_CELLS = [
    "",
    "abc",
    "4,50",
    " 3 ",
    "31/12/2026",
    "2026",
    "15:00",
    "2026-02-30",
    "1f",
    "Inf",
    "2147483648",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick_or_null(pool):
        return None if rng.random() < 0.04 else rng.choice(pool)

    def random_key(prefix, count):
        edge_keys = [f"{prefix}0"] * (count // 3) + [
            "",
            f" {prefix}1",
            f"{prefix.lower()}1",
            "é",
            "￮",
            "🌞",
        ]
        return pick_or_null(
            [f"{prefix}{number}" for number in range(count)] + edge_keys
        )

    def random_date():
        return FIRST_DAY + timedelta(
            rng.choice([*range(20), 40, 41, 72, 78, 79, 130, 131, 160])
        )

    def random_timestamp(base_date):
        midnight = datetime(
            base_date.year, base_date.month, base_date.day, tzinfo=timezone.utc
        )
        return pick_or_null(
            [
                midnight + timedelta(seconds=seconds)
                for seconds in (0, 0, 7200.75, 54000, 86399.5)
            ]
        )

    def make_booking():
        check_in_date = random_date()
        return {
            "booking_id": random_key("B", 400),
            "listing_id": random_key("L", 14),
            "guest_id": random_key("G", 25),
            "booking_date": random_timestamp(random_date()),
            "check_in_time": random_timestamp(check_in_date),
            "check_out_time": random_timestamp(
                check_in_date + timedelta(rng.choice([0, 0, 1, 1, 2, 3, 7, 65]))
            ),
            "no_of_guests": pick_or_null([-1, 0, 1, 2, 3, 2**31 - 1]),
            "price": pick_or_null(MONEY_VALUES),
        }

    def make_payment():
        return {
            "payment_id": random_key("P", 600),
            "booking_id": random_key("B", 150),
            "amount": pick_or_null(MONEY_VALUES),
            "payment_method": pick_or_null(PAYMENT_METHODS),
        }

    def make_review():
        return {
            "review_id": random_key("R", 600),
            "listing_id": random_key("L", 14),
            "guest_id": random_key("G", 25),
            "review_text": pick_or_null(TEXTS),
            "rating": pick_or_null(RATINGS),
        }

    def make_rows_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        for row in rng.sample(rows, count // 3):
            changed_column = rng.choice(list(row))
            rows += [dict(row), row | {changed_column: make_row()[changed_column]}]
        rng.shuffle(rows)
        return rows

    def make_feed_rows(make_row):
        return make_rows_with_duplicates(
            lambda: make_row() | {"feed_date": random_date()}, 900
        )

    def make_listing():
        return {
            "listing_id": random_key("L", 12),
            "host_id": random_key("G", 5),
            "neighborhood": pick_or_null(TEXTS),
            "property_type_id": random_key("T", 4),
            "city_id": pick_or_null(["C0", "C0", "C1", "C9", ""]),
            "country_id": pick_or_null(["N0", "N0", "N0", "N1", "N9"]),
            "number_of_bedrooms": pick_or_null([0, 2, 2**62, 2**62 + 1]),
            "number_of_bathrooms": pick_or_null([0.0, -0.0, 1.5, NAN]),
            "review_rating_average": pick_or_null(RATINGS),
        }

    def make_guest():
        return {
            "guest_id": random_key("G", 22),
            "guest_name": pick_or_null(TEXTS),
            "email": pick_or_null(
                [
                    "a@mail.example",
                    " A@mail.example",
                    "b@mail.example",
                    " ",
                    "c@mail.example",
                ]
            ),
            "country": pick_or_null(COUNTRIES),
            "joined_on": pick_or_null([random_date()]),
        }

    def make_location():
        degrees = [
            0.0,
            -0.0,
            0.1,
            -0.1,
            0.25,
            0.3,
            90.0,
            -90.0,
            180.0,
            -180.0,
            181.0,
            NAN,
        ]
        return {
            "location_id": random_key("X", 90),
            "latitude": pick_or_null(degrees),
            "longitude": pick_or_null(degrees),
        }

    def make_calendar_day():
        return {
            "calendar_date": pick_or_null([random_date()]),
            "day_name": pick_or_null(TEXTS),
            "month_name": "May",
            "year_no": 2026,
        }

    def make_lookup_rows(prefix, entity, names):
        return make_rows_with_duplicates(
            lambda: {
                f"{entity}_id": random_key(prefix, 3),
                f"{entity}_name": pick_or_null(names),
            },
            15,
        )

    def make_csv_fields(make_row):
        values = []
        for value in make_row().values():
            if isinstance(value, datetime):
                value = rng.choice(TIMESTAMP_CELLS)
            text = {
                "nan": "NaN",
                "inf": "Infinity",
                "-inf": "-Infinity",
                "None": "",
            }.get(str(value), str(value))
            values.append(rng.choice(MALFORMED_CELLS) if rng.random() < 0.04 else text)
        return rng.choice(
            [values] * 8
            + [values[:2], values[:-1], [*values, "a,b"], [*values, ""], [""], [" "]]
        )

    records = []
    for feed, make_row in zip(FEEDS, (make_booking, make_payment, make_review)):
        columns = feed.schema.names
        headers = {
            "2026-06-01.csv": ",".join(columns),
            "2026-06-02.csv": ",".join(reversed(columns)),
            "2026-06-04.csv": ",".join(
                f' "{name.upper()}"' for name in [*columns, "extra"]
            ),
            "2026-06-05.csv": "",
            "2025-12-20.csv": "id",
            "2026-02-30.csv": ",".join(columns),
            "2026-06-01.csv.tmp": ",".join(columns),
        }
        for suffix, header in headers.items():
            body = [csv_record(make_csv_fields(make_row)) for _ in range(60)]
            body += [*body[:10], header, "", ""]
            rng.shuffle(body)
            records += [
                {"file_name": f"{feed.name}-{suffix}", "record_text": text}
                for text in [header, *body]
            ]
        records.append(
            {
                "file_name": f"{feed.name}-2026-06-07.csv",
                "record_text": ",".join(columns),
            }
        )

    return {
        "bookings": make_feed_rows(make_booking),
        "payments": make_feed_rows(make_payment),
        "reviews": make_feed_rows(make_review),
        "listings": make_rows_with_duplicates(make_listing, 45),
        "guests": make_rows_with_duplicates(make_guest, 60),
        "locations": make_rows_with_duplicates(make_location, 150),
        "property_types": make_lookup_rows("T", "property_type", TEXTS),
        "cities": make_lookup_rows("C", "city", TEXTS),
        "countries": make_lookup_rows("N", "country", COUNTRIES),
        "calendar_days": make_rows_with_duplicates(make_calendar_day, 30),
        "landing_records": records,
    }
