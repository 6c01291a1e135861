"""A small hand-made data set whose results are worked out by hand.

All rows are invented for the tests, prices included.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from basketcpi.taxonomy import CATEGORY_CODES, SERIES_BUCKETS

# (trans_date_trans_time, cc_num, merchant, category, amt); made up for the tests.
CARD_ROWS = [
    ("2019-01-05 10:00:00", "1001", 'Corner "A", Ltd', "grocery_pos", "30.00"),
    ("2019-01-06 11:00:00", "1001", "m", "grocery_net", "10.00"),
    ("2019-01-10 08:00:00", "1001", "m", "gas_transport", "20.00"),
    ("2019-01-12 09:00:00", "1001", "m", "travel", "10.00"),
    ("2019-01-20 19:00:00", "1001", "m", "shopping_pos", "25.00"),
    ("2019-01-31 23:59:59", "1001", "m", "unlisted", "5.00"),
    ("2019-02-01 00:00:00", "1001", "m", "food_dining", "50.00"),
    ("2019-04-03 12:00:00", "1001", "m", "gas_transport", "30.00"),
    ("2019-04-04 12:00:00", "1001", "m", "travel", "10.00"),
    ("2019-04-09 12:00:00", "1001", "m", "home", "60.00"),
    ("2019-01-15 12:00:00", "999", "m", "health_fitness", "-15.00"),
    ("2019-02-14 12:00:00", "999", "m", "health_fitness", "75.00"),
    ("2019-02-15 12:00:00", "999", "m", "food_dining", "25.00"),
    ("2019-03-01 12:00:00", "999", "m", "misc_net", "10.00"),
    ("2019-05-02 12:00:00", "999", "m", "kids_pets", "10.00"),
    ("not-a-date", "999", "m", "home", "12.00"),
    ("2019-03-02 12:00:00", "999", "m", "home", "abc"),
    ("2019-03-03 12:00:00", "999", "m", "home", "0"),
    ("2019-03-04 12:00:00", "999", "m", "home", "NaN"),
]

# Price levels by series and month (year, month); Restaurants & Dining lacks 2019-03.
PRICES = {
    "CUUR0000SA0": {(2018, 12): "250", (2019, 1): "252.5", (2019, 2): "255", (2019, 3): "257.5", (2019, 4): "260"},
    "CUUR0000SAF11": {(2018, 12): "200", (2019, 1): "204", (2019, 2): "206", (2019, 3): "208", (2019, 4): "210"},
    "CUUR0000SEFV": {(2018, 12): "300", (2019, 1): "303", (2019, 2): "306", (2019, 4): "312"},
    "CUUR0000SETB01": {(2018, 12): "160", (2019, 1): "152", (2019, 2): "160", (2019, 3): "168", (2019, 4): "176"},
    "CUUR0000SAM": {(2018, 12): "500", (2019, 1): "500", (2019, 2): "505", (2019, 3): "510", (2019, 4): "515"},
}


def price_body(prices=PRICES, extra_data=None) -> str:
    series = []
    for sid, points in prices.items():
        data = [{"year": str(y), "period": f"M{m:02d}", "periodName": "x", "value": v, "footnotes": [{}]}
                for (y, m), v in sorted(points.items(), reverse=True)]
        if extra_data and sid in extra_data:
            data.extend(extra_data[sid])
        series.append({"seriesID": sid, "data": data})
    return json.dumps({"status": "REQUEST_SUCCEEDED", "responseTime": 1, "message": [], "Results": {"series": series}})


def write_tables(spark, folder: str, card_rows=CARD_ROWS, prices=PRICES, requests=None, bodies=None) -> str:
    """Write the landed tables of a small data set under ``folder``."""
    landed = dt.datetime(2019, 6, 1)
    cards = [
        (f"{i:032x}", t, c, m, cat, a, "city", "ST", "00000", f"landing/f{i % 3}.csv", landed + dt.timedelta(hours=i))
        for i, (t, c, m, cat, a) in enumerate(card_rows)
    ]
    from basketcpi import schemas

    spark.createDataFrame(cards, schemas.CARD_TRANSACTIONS).write.parquet(os.path.join(folder, "card_transactions.parquet"))
    spark.createDataFrame(
        [(code, detail, bucket) for code, (detail, bucket) in CATEGORY_CODES.items()],
        "raw_code string, detail_category string, bucket string",
    ).write.parquet(os.path.join(folder, "category_codes.parquet"))
    spark.createDataFrame(list(SERIES_BUCKETS.items()), "series_id string, bucket string").write.parquet(
        os.path.join(folder, "series_buckets.parquet")
    )
    if bodies is None:
        bodies = [price_body(prices)]
    responses = [(1000 + i, dt.datetime(2025, 1, 1) + dt.timedelta(days=i), '{"seriesid": []}', b) for i, b in enumerate(bodies)]
    spark.createDataFrame(
        responses, "response_id bigint, fetched_at timestamp_ntz, request string, body string"
    ).write.parquet(os.path.join(folder, "price_responses.parquet"))
    if requests is None:
        requests = [(1, dt.datetime(2025, 1, 2), "1001", "Gas & Transport", 20)]
    spark.createDataFrame(
        requests, "request_id bigint, requested_at timestamp_ntz, cc_num string, category string, shock_pct int"
    ).write.parquet(os.path.join(folder, "scenario_requests.parquet"))
    return folder
