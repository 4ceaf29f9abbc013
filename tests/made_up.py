"""Small synthetic tables covering edge cases. All ads, names and malformed lines are test data.

Values are sampled from short lists, so ties, duplicates and means exactly on a threshold are
common. Keys are skewed: one id has about a third of the records, and one model about a third of
the ads.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from forecourt.schemas import AD_FIELDS, INSIGHT_COLUMNS

TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    'comma, "quote" \\ slash',
    "line\nbreak\r\n",
    "\\n",
    "ends in \\",
    "\ufeffmarked",
    "Logroño",
    "Logron\u0303o",
    "\U0001f697 null \u2028",
]
MAKES = [
    None,
    "",
    "Avor",
    "avor",
    " AVOR",
    "Ávor",
    "A\u0301vor",
    "Belt",
    "Belt",
    "Belt",
]
MODELS = [None, " ", "One", "One", "one", "Two  Door", "two\tdoor", "308"]
DATES = [None, date(1970, 1, 1), date(2099, 12, 31)] + [
    date(2023, 1, 31) + timedelta(days) for days in (0, 0, 1, 28, 89, 90, 91, 179)
]
MILEAGES = [
    None,
    0,
    0,
    10000,
    30000,
    30001,
    50000,
    60000,
    80000,
    80001,
    110000,
    160000,
    210000,
]
PRICES = [
    None,
    0.0,
    0.0,
    1.0,
    2000.0,
    4000.0,
    4999.75,
    6000.0,
    8000.0,
    10000.0,
    14000.0,
    22000.5,
]
YEARS = [None, 0, 2006, 2009, 2010, 2011, 2012, 2015, 2018]
REGIONS = [None, "North", "North", "South", ""]
EDGE_CASE_IDS = ["AD-1", "ad-1 ", "é", "e\u0301", "\uff5e", "\U0001f697", "a,b\\"]
OUTLIER_VALUES = {
    "mileage": [-60000, 2147483647, -2147483648, 900000],
    "price": [-5000.0, 950000.0, 0.25],
    "year": [4000, -2000, 1, 2147483647],
}
FIELDS_TO_CORRUPT = [
    "date",
    "mileage",
    "price",
    "year",
    "model",
    "uniqueId",
    "extra",
    "Make",
]
EDGE_CASE_VALUES = [
    "n/a",
    "12",
    "12.0",
    12.5,
    7,
    2**31,
    True,
    " \t",
    "2023-02-30",
    "🚗" * 250,
    [1],
]
START = datetime(2024, 2, 1, tzinfo=UTC)


def _generate_ad(rng, ids):
    make, model = (
        ("Avor", "One") if rng.random() < 1 / 3 else map(rng.choice, (MAKES, MODELS))
    )
    ad = {field.name: rng.choice(TEXTS) for field in AD_FIELDS} | {
        "unique_id": "flood" if rng.random() < 1 / 3 else rng.choice(ids),
        "make": make,
        "model": model,
        "date": rng.choice(DATES),
        "mileage": rng.choice(MILEAGES),
        "price": rng.choice(PRICES),
        "year": rng.choice(YEARS),
        "doors": rng.choice([None, 0, 3, 5, -1]),
        "city": rng.choice([*TEXTS, *["Ulm"] * 30]),
        "region": rng.choice(REGIONS),
        "url_anonymized": rng.choice([None, f"page-{rng.randrange(120)}"]),
    }
    return ad | {
        name: rng.choice(outliers)
        for name, outliers in OUTLIER_VALUES.items()
        if rng.random() < 0.02
    }


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    return rng.sample(all_rows, len(all_rows))


def _generate_raw_ads(rng, ids):
    ads = [_generate_ad(rng, ids) for _ in range(600)]
    ads += rng.choices(ads, k=30)
    record_ids = rng.sample(range(-50, 10**6), len(ads))
    return _with_duplicates(
        rng, [ad | {"record_id": n} for ad, n in zip(ads, record_ids)]
    )


def _generate_messages(rng, ids):
    messages = []
    for message_id in rng.sample(range(-50, 5000), 300):
        queued_at = START + timedelta(
            hours=6 * rng.randrange(24), microseconds=-rng.randrange(2)
        )
        delay_hours = rng.choice([-1, 0, 5, 48, 48, 100])
        delay = timedelta(hours=delay_hours, microseconds=rng.randrange(2))
        message = {
            "message_id": message_id,
            "queued_at": queued_at,
            "crawled_at": queued_at - delay,
        }
        null_fields = {
            name: None for name in ("crawled_at", "unique_id") if rng.random() < 0.1
        }
        messages.append(_generate_ad(rng, ids) | message | null_fields)
    return _with_duplicates(rng, messages)


def _generate_feed_line(rng, ids):
    ad = _generate_ad(rng, ids)
    payload = {
        field.json_name: ad[field.name] for field in AD_FIELDS if rng.random() < 0.95
    }
    if rng.random() < 0.3:
        field_name = rng.choice(FIELDS_TO_CORRUPT)
        payload[field_name] = rng.choice(EDGE_CASE_VALUES)
    line = json.dumps(payload, default=str, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.08:
        duplicate_keys_line = line[:-1] + ', "price": null, "doors": 4}'
        return rng.choice(
            ["", "null", "{}", line[:50], line + line, f"[{line}]", duplicate_keys_line]
        )
    return line


def _generate_feed(rng, ids):
    return [
        {
            "line_id": line_id,
            "file_name": (
                "big.gz" if line_id % 3 == 0 else f"part {line_id // 6}/Small*.gz"
            ),
            "delivered_at": START + timedelta(hours=line_id // 6),
            "line": _generate_feed_line(rng, ids),
        }
        for line_id in range(400)
    ]


def format_export_line(record):
    values = [
        "" if record.get(name) is None else str(record[name])
        for name in INSIGHT_COLUMNS
    ]
    single_line_values = (value.replace("\n", "").replace("\r", "") for value in values)
    return ",".join(
        value.replace("\\", "\\\\").replace(",", "\\,") for value in single_line_values
    )


def _generate_exports(rng, ids):
    lines = [
        format_export_line(_generate_ad(rng, ids[:30]) | {"city": "Ulm", "deal": "Bad"})
        for _ in range(60)
    ]
    lines += ["", lines[0] + ",", lines[1] + "\\", lines[2] + ",\\", lines[3][:20]]
    lines += ["\\n" + lines[4]]
    lines += [
        format_export_line({"unique_id": "x", "year": year})
        for year in ("1.0", " 1", "+1", 2**31)
    ]
    export_dates = [date(2023, 1, day) for day in (4, 11, 25, 31)]
    rows = [
        {
            "line_id": line_id,
            "exported_on": rng.choice(export_dates),
            "line": rng.choice(lines),
        }
        for line_id in range(250)
    ]
    return [
        *rows,
        {"line_id": -1, "exported_on": date(2023, 1, 18), "line": "all of it broken"},
    ]


def _searches(rng):
    return [
        {
            "search_id": search_id,
            "user_id": 0 if search_id % 3 == 0 else rng.randrange(40),
            "make": rng.choice([None, None, "Avor", "Avor", "Belt", "", "Nobody"]),
            "model": rng.choice([None, None, "One", "308"]),
            "region": rng.choice([None, *REGIONS]),
            "max_price": rng.choice([-1.0, *PRICES]),
        }
        for search_id in range(90)
    ]


def _generate_readings(rng, ids):
    readings = [
        _generate_ad(rng, [None, *ids]) | {"reading_id": reading_id}
        for reading_id in range(400)
    ]
    return _with_duplicates(rng, readings)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    ids = EDGE_CASE_IDS + [f"ad-{n}" for n in range(400)]
    return {
        "raw_ads": _generate_raw_ads(rng, ids[:300]),
        "ad_updates": _generate_messages(rng, EDGE_CASE_IDS + ids[260:340]),
        "ad_feed": _generate_feed(rng, ids[:120]),
        "export_lines": _generate_exports(rng, ids),
        "saved_searches": _searches(rng),
        "mileage_readings": _generate_readings(rng, ids),
    }


def generate_market_ads(seed, num_ads=3000):
    """Generate raw ads for ML training: prices depreciate with age and titles contain the model."""
    rng = random.Random(seed)
    base_prices = {
        ("Avor", "One"): 20000,
        ("Avor", "Grand One"): 45000,
        ("Belt", "308"): 30000,
    }
    rows = []
    for record_id in range(num_ads):
        make, model = rng.choice(list(base_prices))
        age = rng.randrange(1, 20)
        rows.append(
            {
                "record_id": record_id,
                "unique_id": f"car-{record_id}",
                "make": make,
                "model": model,
                "title_chunk": f"{rng.choice([make, 'Nice'])} {model} {rng.choice('!?.')}",
                "year": 2024 - age,
                "mileage": round(age * rng.uniform(11000, 15000)),
                "price": round(
                    base_prices[make, model] * 0.88**age * rng.uniform(0.9, 1.1), 2
                ),
            }
        )
    return rows
