"""Generate a small market dataset of edge cases. All coins, values and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import write_data_folder
from tidemark.metrics import COIN_METRICS, MARKET_METRICS

FIRST_DAY, DAYS = date(2023, 6, 20), 268
TODAY = FIRST_DAY + timedelta(days=DAYS - 1)
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

EDGE_CASE_NAMES = [
    "Brumvik",
    "dot.`tick`",
    "späce coin/%",
    "\U0001f600",
    "\uff5e",
    "",
    "max",
]

CATALOG = [(name, "coin", ["metric_time", "symbol", "name"]) for name in COIN_METRICS]
CATALOG += [(name, "market", ["metric_time"]) for name in MARKET_METRICS]

# Synthetic JSON payloads that are deliberately malformed or have the wrong types.
MALFORMED_MARKET_DATA = [
    None,
    "",
    "null",
    "[]",
    "17",
    "{}",
    '{"current_price": {"usd": 3.5}, "market_cap": {"usd": 70',
    '{"current_price": {"usd": 3.5}} and more',
    '{"current_price": {"usd": 3.5}}}',
    "{'current_price': {'usd': 3.5}}",
    '[{"current_price": {"usd": 3.5}}]',
    '{"current_price": "n/a", "market_cap": {"usd": 70}}',
    '{"current_price": [1, 2], "market_cap": {"usd": "7e1"}, "total_volume": null}',
    '{"current_price": {"USD": 2, "usd": "1.5", "eur": true}, "market_cap": {"usd": "NaN"}, "total_volume": 4}',
    '{"current_price": {"usd": {"value": 2}, "eur": null}, "market_cap": {"usd": "12d", "eur": " 5"}}',
    '{\n "current_price": {"usd": -2},\r\n\t"market_cap": {"usd": 0}, "total_volume": {"usd": 8}\n}\n',
    '{"current_price": {"\\u0075sd": 0}, "market_cap": {"usd": -1}, "total_volume": {"usd": 8}}',
]
MALFORMED_COUNTS = [
    None,
    '{"forks": 2.5, "stars": 3.5, "subscribers": "-0.5", "alexa_rank": "12", "search_matches": 1e3}',
    '{"forks": 2147483647.4, "stars": 2147483647.5, "subscribers": -2147483648.5, "alexa_rank": 3000000000}',
    '{"forks": "many", "stars": false, "Subscribers": 4, "alexa_rank": [1]}',
    '{"forks": 1, "stars": 2, "alexa_rank": 3',
]


def write_edge_case_market(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    history = _daily_history(rng)
    coins = list(dict.fromkeys(row[0] for row in history))
    listed_coins = [
        "quorvane",
        "never_traded",
        *(coin for coin in reversed(coins) if coin not in ("quorvane", "unlisted")),
    ]
    watchlist_coins = [
        "quorvane",
        "never_traded",
        "frozen",
        "twin",
        "brumvik",
        "one_day",
        *EDGE_CASE_NAMES,
    ]
    return write_data_folder(
        folder,
        daily_history=rng.sample(history, len(history)),
        raw_history=_raw_history(rng),
        snapshot_responses=_snapshot_responses(rng),
        market_charts=_market_charts(rng),
        listing_pulls=_pulls(rng),
        coin_universe=list(
            zip(
                listed_coins,
                [LOWEST_ID, *range(-4, 3 * len(listed_coins) - 10, 3), HIGHEST_ID],
            )
        ),
        watchlist=[(coin, 10 * i - 30) for i, coin in enumerate(watchlist_coins)],
        coin_lists=_coin_lists(),
        metric_requests=_requests(),
        metric_catalog=CATALOG,
    )


def _random_walk(rng: random.Random, start: float) -> list[float]:
    values = [start]
    while len(values) < DAYS:
        values.append(values[-1] * rng.lognormvariate(0, 0.05))
    return values


def _daily_history(rng: random.Random) -> list[tuple]:
    all_days = range(DAYS - 3)
    shared_prices = _random_walk(rng, 16_000.0)
    # The anchor coin's history starts late and is missing all of September and one week of December.
    anchor_days = [
        day
        for day in all_days[4:-2]
        if not 72 <= day <= 104 and not 174 <= day <= 180 and day % 17
    ]
    series = {
        "quorvane": (
            anchor_days,
            [
                None if day % 23 == 0 else value
                for day, value in enumerate(_random_walk(rng, 2.0))
            ],
        ),
        "brumvik": (all_days, shared_prices),
        "twin": (all_days, shared_prices),
        "wrapped_brumvik": (
            all_days[50:],
            [value * rng.gauss(1e-3, 1e-5) for value in shared_prices],
        ),
        "frozen": (all_days, [0.1] * DAYS),
        "thawing": (all_days, [0.7] * 200 + _random_walk(rng, 900.0)),
        "freezing": (all_days, _random_walk(rng, 3.0)[:200] + [0.3] * DAYS),
        "late": (all_days[205:], _random_walk(rng, 5.0)),
        "delisted": (all_days[:60], _random_walk(rng, 40.0)),
        "dust": (
            [day for day in all_days if rng.random() < 0.7],
            _random_walk(rng, 1e-10),
        ),
        "giant": (all_days, [1e6 + rng.randrange(5) for _ in range(DAYS)]),
        "signed": (
            all_days,
            [rng.choice([-2.0, -1.0, 0.0, 1.0, 2.0, None]) for _ in range(DAYS)],
        ),
        "spiking": (
            all_days,
            [
                value * (100 if day % 50 == 7 else 1)
                for day, value in enumerate(_random_walk(rng, 8.0))
            ],
        ),
        "worthless": (all_days, [0.0] * DAYS),
        "unpriced": (all_days[10:40], [None] * DAYS),
        "one_day": ([120], [4.0] * DAYS),
        "unlisted": (all_days, _random_walk(rng, 1e7)),
        **{
            name: (all_days[100 + 9 * i :], _random_walk(rng, 1.0 + i))
            for i, name in enumerate(EDGE_CASE_NAMES)
        },
    }
    labels = [
        ("abc", "Café"),
        ("abc", "Cafe\u0301"),
        (None, None),
        ("ABC", None),
        ("abc", "Café"),
        (None, " "),
    ]
    rows = []
    for asset, (days, prices) in series.items():
        for day in days:
            price = prices[day]
            market_cap = None if price is None or day % 31 == 5 else price * 2**20
            counts = (day // 9, 7, None if day % 2 else rng.randrange(2**31))
            label = labels[day // 20 % len(labels)]
            rows.append(
                (
                    asset,
                    FIRST_DAY + timedelta(days=day),
                    asset,
                    *label,
                    price,
                    market_cap,
                    *counts,
                )
            )
    return rows


def _market_data(rng: random.Random) -> dict:
    fields = ("current_price", "market_cap", "total_volume")
    return {
        field: {"usd": rng.uniform(1, 9), "eur": rng.randrange(9)} for field in fields
    }


def _raw_history(rng: random.Random) -> list[tuple]:
    rows = []
    for asset in [
        "quorvane",
        "brumvik",
        "brumvik",
        "brumvik",
        "wrapped_brumvik",
        "raw_only",
        "frozen",
        *EDGE_CASE_NAMES,
    ]:
        coin_id = asset.replace("_", "-")
        for days_ago in (day for day in range(100) if day < 2 or rng.random() < 0.6):
            market_data = (
                rng.choice(MALFORMED_MARKET_DATA)
                if rng.random() < 0.4
                else json.dumps(_market_data(rng))
            )
            response_coin_id = rng.choice([coin_id] * 5 + [None, "", "brumvik", asset])
            identifiers = (response_coin_id, rng.choice(["s", None]), "Line\nbreak")
            json_sections = (market_data, *rng.choices(MALFORMED_COUNTS, k=2))
            rows.append(
                (asset, TODAY - timedelta(days=days_ago), *identifiers, *json_sections)
            )
    rows += rows[::5]
    row_ids = [HIGHEST_ID, *rng.sample(range(-5_000, 5_000), len(rows))]
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


def _snapshot_responses(rng: random.Random) -> list[tuple]:
    def make_response_body(coin_id: str) -> str | None:
        edge_case_market_data = [
            {},
            None,
            {"current_price": "n/a", "market_cap": {"usd": "5"}},
        ]
        fields = {
            "id": rng.choice([coin_id, "other", None]),
            "name": rng.choice(
                ['Quote " and \\ and é \U0001f600', " padded ", "", "null"]
            ),
            "market_data": rng.choice([_market_data(rng)] * 4 + edge_case_market_data),
            "developer_data": rng.choice([{}, None, {"forks": 2.5, "stars": "7"}]),
            "public_interest_stats": {"alexa_rank": rng.choice([None, 3e9, 12])},
        }
        payload = {key: value for key, value in fields.items() if rng.random() < 0.9}
        text = json.dumps(payload, indent=rng.choice([None, 1]))
        return rng.choice(
            [text] * 12
            + [text[:-1], text + "}", f"[{text}]", "{ }", "null", '"text"', "", None]
        )

    rows = []
    for fetch_id in [LOWEST_ID, HIGHEST_ID, *rng.sample(range(-900, 900), 500)]:
        coin_id = rng.choice(
            [
                "brumvik",
                "wrapped-brumvik",
                "wrapped_brumvik",
                "new-coin",
                "quorvane",
                *EDGE_CASE_NAMES[:3],
            ]
        )
        day = TODAY - timedelta(
            days=rng.choice([-1, 0, 0, 1, 1, 2, 3, 5, 8, 13, 40, 364])
        )
        fetched_at = datetime(2024, 3, 13, tzinfo=UTC) + timedelta(
            microseconds=rng.randrange(10**10)
        )
        status = rng.choice([200, 200, 200, 404, 429, 503, None])
        rows.append(
            (fetch_id, coin_id, day, fetched_at, status, make_response_body(coin_id))
        )
    return rows + rows[::7]


def _market_charts(rng: random.Random) -> list[tuple]:
    def make_series_json(timestamps: list[int | None]) -> str | None:
        points = [
            [
                ts,
                (
                    None
                    if rng.random() < 0.1
                    else rng.choice([0, rng.uniform(1, 9), 1e-10])
                ),
            ]
            for ts in timestamps
        ]
        text = json.dumps(points)
        malformed = [
            None,
            "[]",
            "{}",
            text[:-1],
            text + "]",
            json.dumps(points[1:]),
            json.dumps([None, 5, [], *points]),
        ]
        return rng.choice([text] * 10 + malformed)

    rows = []
    for batch_id in [LOWEST_ID, HIGHEST_ID, *range(-30, 30)]:
        # Charts start near either the Unix epoch or a daylight saving time transition.
        start_ms = rng.choice(
            [-7_200_000, 1_709_424_000_000, 1_710_028_800_000, 1_710_028_800_000]
        )
        step_ms = rng.choice([250, 500, 300_000, 3_600_000, 86_400_000])
        timestamps = [
            None if rng.random() < 0.03 else start_ms + step_ms * i
            for i in range(rng.choice([1, 2, 16, 40]))
        ]
        timestamps = (
            rng.sample(timestamps, len(timestamps)) if batch_id % 4 == 0 else timestamps
        )
        asset = rng.choice(["brumvik", "brumvik", "Brumvik", "wrapped_brumvik", ""])
        rows.append(
            (batch_id, asset, *(make_series_json(timestamps) for _ in range(3)))
        )
    return rows + rows[::5]


def _pulls(rng: random.Random) -> list[tuple]:
    def make_entry() -> dict | None:
        fields = {
            "id": rng.choice(
                [None, "brumvik", "wrapped-brumvik", "uncharted", *EDGE_CASE_NAMES]
            ),
            "name": rng.choice([None, "Brumvik", "brumvik", "Brumvik "]),
            "current_price": rng.choice([None, 0.0, rng.uniform(1, 9)]),
            "market_cap": rng.choice([None, 0.0, -1.0, 5.0, 5.0, rng.uniform(1, 9)]),
            "price_change_percentage_7d": rng.choice(
                [None, 0.0, 2.0, -2.0, rng.uniform(-9, 9)]
            ),
        }
        return None if rng.random() < 0.1 else fields

    rows = []
    for pull_id in [LOWEST_ID, HIGHEST_ID, *range(60)]:
        offset = timedelta(
            seconds=rng.choice(
                [-9e9, -1_710_028_800.5, -1, 0, 0.999, 3_600, 9e6, rng.uniform(0, 9e5)]
            )
        )
        entries = rng.choice(
            [None, [], [None]]
            + [[make_entry() for _ in range(size)] for size in (1, 2, 3, 8, 30)]
        )
        rows.append((pull_id, datetime(2024, 3, 10, tzinfo=UTC) + offset, entries))
    return rows + rows[::4]


def _coin_lists() -> list[tuple]:
    texts = [
        None,
        "",
        " ,\t, \u00a0",
        "brumvik",
        "quorvane,twin , brumvik,frozen,worthless,signed,never_traded",
        "\u2003wrapped_brumvik\u3000,wrapped-brumvik,\nbrumvik\r\n,,Brumvik,\u0085late\u2028",
        "no-such-coin,brumvik,twin",
        "unpriced,brumvik,delisted,dust",
        "late,freezing,thawing,frozen,giant,late",
        "one_day,brumvik,quorvane",
        "frozen,worthless",
        ",".join([*EDGE_CASE_NAMES, "\u200bbrumvik", "raw-only"]),
    ]
    run_dates = [TODAY, TODAY - timedelta(days=3), TODAY - timedelta(days=800)]
    return [
        (i - 3, run_dates[i % 3], text) for i, text in enumerate(texts + texts[3:6])
    ]


def _requests() -> list[tuple]:
    by_month = ["metric_time__month"]
    time_desc = ["-metric_time"]
    coin_metrics = [
        f"{coin}_{name}"
        for coin in ("dust", "never_traded", "dot.`tick`")
        for name in COIN_METRICS
    ]
    non_rolling_metrics = [name for name in coin_metrics if "moving" not in name]
    invalid_dimensions = [
        "symbol",
        "metric_time__month__end",
        "metric_time__",
        "__",
        "metric_time___day",
    ]
    volatility = "late_market_cap_volatility"
    moving_average = "late_price_moving_average_7d"
    requests = [
        (None, None, None, None),
        ([], by_month, [], 1e30),
        ([None], [], [], -1e30),
        ([None, "unknown", "unknown"], [None, "symbol"], [], 2.0**63),
        (
            ["Max_price_all_coins", "price_volatility", "unlisted_price_volatility"],
            None,
            None,
            -0.9,
        ),
        (["max_price_all_coins"] * 2, invalid_dimensions, [], 2.9),
        (["max_price_all_coins"], ["metric_time__decade"], [], None),
        (
            ["max_price_all_coins"],
            ["metric_time__week", "metric_time__month"],
            [],
            None,
        ),
        (["max_price_all_coins"], by_month, time_desc, -3.0),
        (["max_price_all_coins"], by_month, time_desc, 0.5),
        (["brumvik_price_moving_average_7d"], [], [], None),
        (["brumvik_price_volatility"], ["symbol__upper"], [], None),
        (list(MARKET_METRICS), [], time_desc, None),
        (
            list(MARKET_METRICS) + coin_metrics,
            by_month,
            ["-coin_with_max_price_growth_rate", "-metric_time"],
            7.9,
        ),
        (
            ["min_price_all_coins", volatility],
            ["metric_time__week"] * 2,
            [volatility],
            None,
        ),
        (
            [moving_average] * 2,
            ["metric_time", "metric_time__year"],
            [f"-{moving_average}"],
            70.0,
        ),
        (non_rolling_metrics, ["symbol", "name"], ["-name", "symbol"], None),
        (coin_metrics, ["name", "metric_time__quarter"], time_desc, 9.0),
        (non_rolling_metrics, None, None, 1.0),
        (["max_price_all_coins", volatility], by_month, time_desc, 8.0),
        (
            ["max_price_all_coins", moving_average],
            by_month,
            ["-metric_time__month"],
            8.0,
        ),
        (["max_price_all_coins"], by_month, [], 5.0),
        ([volatility], by_month, by_month, 1e10),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
