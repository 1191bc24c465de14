"""Generate a small synthetic dataset of edge cases.

One customer has a third of the orders, half of which are duplicates of a single row. IDs and
codes differ only in case, whitespace or leading zeros, nulls are frequent, the history ends
mid-month, and the CSV input includes deliberately malformed lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone

from secondbite.operators.matrix import feature_names
from secondbite.operators.vocabulary import Vocabulary
from secondbite.schema import LABEL, ORDER_COLUMNS
from secondbite.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import make_line_records, order, write_parquet

GUEST_CUSTOMER_ID = "0000"
CUSTOMERS = [
    *(
        "a",
        "A",
        "a ",
        " a",
        "007",
        "7",
        "7.0",
        "1e3",
        "nan",
        "null",
        "#1",
        "a,b",
        'say "hi"',
    ),
    *("back\\slash", "it's", "é", "é", "みぞ", "\U0001f355", "～", "x" * 300),
    *(f"customer-{number}" for number in range(70)),
]
RESTAURANTS = [1, 1, 1, 2, -3, 2**60, 2**60 + 1]
# Many feature values fall exactly on these split thresholds.
BORDERS = [0.0, 0.25, 0.5, 1.0, 20.0037]
CODES = {
    "payment": ["310", "0310", "cash", "Cash"],
    "platform": ["web.de", "app_M_1", "o'brien `x`", "～", "\U0001f355"],
    "transmission": ["fax", "fax "],
}


def write(folder):
    """Write all tables to ``folder`` and return its path as a string."""
    rng = random.Random(1)
    models, trees = _models(rng)
    tables = {
        "food_orders": _generate_history(rng),
        "return_labels": _generate_labels(rng),
        "scoring_orders": _generate_orders(
            rng, 240, date(2016, 1, 1), date(2017, 5, 19)
        ),
        "order_feed": _generate_feed(rng),
        "order_csv_lines": _order_lines(rng),
        "label_csv_lines": _label_lines(rng),
        "saved_models": models,
        "model_trees": trees,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(table_path(str(folder), name), rows, TABLE_SCHEMAS[name])
    return str(folder)


def _generate_orders(rng, count, start_date, end_date):
    def randomly_nullify(value):
        return None if rng.random() < 0.2 else value

    def generate_order(customer_id):
        return order(
            customer_id,
            str(
                start_date
                + timedelta(days=rng.randint(0, (end_date - start_date).days))
            ),
            order_hour=randomly_nullify(rng.choice([0, 3, 12, 19, 20])),
            customer_order_rank=randomly_nullify(rng.randint(1, 51)),
            is_failed=int(rng.random() < 0.3),
            voucher_amount=randomly_nullify(rng.choice([0.0, -0.0, 1.5, 3.1])),
            delivery_fee=randomly_nullify(0.49),
            amount_paid=randomly_nullify(round(rng.uniform(-3, 60), 2)),
            restaurant_id=randomly_nullify(
                rng.choice([*RESTAURANTS, rng.randint(4, 30)])
            ),
            city_id=randomly_nullify(rng.randint(1, 3)),
            **{
                f"{channel}_id": randomly_nullify(rng.choice(codes))
                for channel, codes in CODES.items()
            },
        )

    duplicate_order = generate_order(GUEST_CUSTOMER_ID) | {
        "order_date": end_date,
        "is_failed": 0,
    }
    guest_orders = [generate_order(GUEST_CUSTOMER_ID) for _ in range(count // 6)] + [
        duplicate_order
    ] * (count // 6)
    return guest_orders + [
        generate_order(rng.choice(CUSTOMERS)) for _ in range(count - len(guest_orders))
    ]


def _generate_history(rng):
    null_fields = dict.fromkeys(
        set(ORDER_COLUMNS) - {"customer_id", "order_date", "is_failed"}
    )
    return [
        *_generate_orders(rng, 600, date(2015, 3, 1), date(2017, 1, 30)),
        order("stray", "2012-09-03", payment_id="retired"),
        order("stray", "2015-02-28", restaurant_id=99, amount_paid=None),
        order("day before window", "2016-01-31"),
        order("first day of window", "2016-02-01"),
        order("leap day", "2016-02-29", amount_paid=1e9),
        order("nothing known", "2016-12-24", is_failed=1, **null_fields),
    ]


def _generate_labels(rng):
    customer_ids = [
        GUEST_CUSTOMER_ID,
        "leap day",
        "nothing known",
        "never ordered",
        *CUSTOMERS[:-5],
    ]
    labels = [
        {"customer_id": customer_id, LABEL: int(rng.random() < 0.4)}
        for customer_id in customer_ids
    ]
    return labels + labels[:6] + labels[:1] * 40


def _generate_feed(rng):
    start_time = datetime(2017, 3, 1, tzinfo=timezone.utc)
    orders = _generate_orders(rng, 150, date(2017, 2, 1), date(2017, 4, 30))
    orders += [
        order("new", "2017-03-05"),
        order("a", "2016-04-30"),
        order("leap day", "2017-03-01"),
        order("nothing known", "2017-09-01"),
        order("A", "2017-08-31"),
    ]
    messages = [
        {
            "message_id": message_id,
            "sent_at": start_time + timedelta(hours=rng.randint(0, 5000)),
        }
        | row
        for message_id, row in enumerate(orders)
    ]
    return messages + messages[::7] + messages[-9:-8] * 70


def _format_csv_line(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _format_csv_lines(rows, columns, quoting=csv.QUOTE_MINIMAL):
    records = [
        columns,
        *[[row.get(name, 'a "note", too') for name in columns] for row in rows],
    ]
    return [_format_csv_line(record, quoting) for record in records]


def _order_lines(rng):
    rows = _generate_orders(rng, 180, date(2015, 12, 1), date(2017, 2, 10))
    rng.shuffle(rows)
    valid_order = order("a", "2017-01-05")
    malformed_dates = ("2017-02-30", "2017-1-5", "2017-01-05 ", "05/01/2017", "")
    field_overrides = [
        *({"order_date": day} for day in malformed_dates),
        *(
            {"order_hour": hour}
            for hour in ("24", "-1", "7.0", "7.5", "007", " 7", "٧", "7.00")
        ),
        *(
            {"customer_order_rank": rank}
            for rank in ("0", "3.0", "2147483647", "2147483648")
        ),
        *({"is_failed": flag} for flag in ("2", "1.0", "true", "")),
        *(
            {"amount_paid": amount}
            for amount in ("1e3", "+1", ".5", "5.", "NaN", "1,5", "-0.25")
        ),
        {"customer_id": ""},
    ]
    line = _format_csv_line(valid_order.values())
    files = {
        "plain.csv": _format_csv_lines(rows[:90], ORDER_COLUMNS),
        "quoted.csv": _format_csv_lines(rows[90:130], ORDER_COLUMNS, csv.QUOTE_ALL),
        "reordered.csv": _format_csv_lines(
            rows[130:], ["note", *reversed(ORDER_COLUMNS), "", "note"]
        ),
        "values.csv": _format_csv_lines(
            [valid_order | override for override in field_overrides], ORDER_COLUMNS
        ),
        "shapes.csv": [
            *_format_csv_lines([valid_order], ORDER_COLUMNS) * 2,
            *(
                None,
                "",
                " ",
                line + ",",
                line[:-2],
                f'"{line}',
                f'x"{line}',
                f'"a"x{line[1:]}',
            ),
        ],
        "misspelt.csv": [_format_csv_line(ORDER_COLUMNS).upper(), line, ""],
        "named twice.csv": _format_csv_lines(
            [valid_order], [*ORDER_COLUMNS, "city_id"]
        ),
        "null header.csv": [None, line],
        "only header.csv": _format_csv_lines([], ORDER_COLUMNS),
    }
    return [
        *make_line_records(files),
        {"file_name": "no header.csv", "line_no": 2, "line_text": line},
    ]


def _label_lines(rng):
    rows = [
        {"customer_id": customer_id, LABEL: rng.randint(0, 1)}
        for customer_id in [GUEST_CUSTOMER_ID, *CUSTOMERS]
    ]
    conflicting_row = rows[1] | {LABEL: 1 - rows[1][LABEL]}
    files = {
        "plain.csv": _format_csv_lines(rows + rows[:1] * 50, ["customer_id", LABEL]),
        "quoted.csv": _format_csv_lines(
            [*rows[:9], conflicting_row], [LABEL, "x", "customer_id"], csv.QUOTE_ALL
        ),
        "damaged.csv": [
            f"customer_id,{LABEL}",
            "p,1.0",
            "q, 1",
            ",1",
            "r,",
            "s,1,",
            '"t,1',
            None,
        ],
        "misspelt.csv": ["customer,label", "u,1"],
    }
    return make_line_records(files)


def _models(rng):
    codes = {
        channel: [*known_codes[1:], "never used"]
        for channel, known_codes in CODES.items()
    }
    models, trees = [], []
    for month in ("2016-02", "2016-07", "2017-02"):
        features = [*feature_names(Vocabulary(codes)), "not a feature"]
        rng.shuffle(features)
        models.append(
            {"model_month": month, "bias": rng.uniform(-1, 1), "features": features}
        )
        oversampled_features = ["top_restaurant_perc", "amount_paid_median"] * 4
        split_candidates = [*features[:25], *oversampled_features, "not a feature"]
        for round_no in range(1, 25):
            depth = round_no % 6
            splits = [
                {"feature": rng.choice(split_candidates), "border": rng.choice(BORDERS)}
                for _ in range(depth)
            ]
            trees.append(
                {
                    "model_month": month,
                    "round_no": round_no,
                    "splits": splits,
                    "leaf_values": [rng.uniform(-0.5, 0.5) for _ in range(2**depth)],
                    "leaf_weights": [rng.uniform(1, 99) for _ in range(2**depth)],
                }
            )
    return models, trees
