"""SQL fragments shared by the jobs' DuckDB reference queries.

The queries favour clarity over performance: they use range joins instead of running sums, and all-pairs joins instead
of tiling. Each input table is exposed as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def json_text(document: str, path: str) -> str:
    """Build an expression that extracts the value at a JSON path as text, or null if the JSON is invalid."""
    return f"json_extract_string(CASE WHEN json_valid({document}) THEN {document} END, '$.{path}')"


def parse_double(text: str) -> str:
    number_pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{number_pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def json_double(document: str, path: str) -> str:
    return parse_double(json_text(document, path))


def json_int(document: str, path: str) -> str:
    return f"TRY_CAST(round_even({json_double(document, path)}, 0) AS INTEGER)"


def volatility(expr: str) -> str:
    return (
        f"CASE WHEN avg({expr}) = 0 THEN NULL WHEN min({expr}) = max({expr}) THEN 0"
        f" ELSE stddev_pop({expr}) / avg({expr}) END"
    )


def pearson(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null} THEN corr({x}, {y}) END"


def round_to_twelve_digits(expr: str) -> str:
    """Round an expression to 12 significant digits to remove floating-point noise caused by summation order."""
    return f"CAST(printf('%.11e', CAST({expr} AS DOUBLE)) AS DOUBLE)"


def leader(expr: str) -> str:
    return f"first(asset ORDER BY {round_to_twelve_digits(expr)} DESC, ordinal) FILTER ({expr} IS NOT NULL)"


def laggard(expr: str) -> str:
    return f"first(asset ORDER BY {round_to_twelve_digits(expr)}, ordinal) FILTER ({expr} <> 0)"


def trunc_date(grain: str, date_expr: str = "date") -> str:
    return f"CAST(date_trunc('{grain}', {date_expr}) AS DATE)"


def anchored(coins_table: str = "coin_universe", history: str = "daily_history") -> str:
    """Build the ``dates`` and ``aligned`` CTEs.

    ``dates`` holds the dates of the anchor (first) coin. ``aligned`` left-joins the history onto every combination of
    coin and anchor date.
    """
    return f"""
dates AS (
    SELECT DISTINCT date FROM {history} WHERE asset = (SELECT arg_min(asset, ordinal) FROM {coins_table})
),
aligned AS (
    SELECT c.asset, c.ordinal, d.date, h.asset IS NOT NULL AS present, h.symbol, h.name,
           h.current_price_usd AS price, h.market_cap_usd AS cap
    FROM {coins_table} c CROSS JOIN dates d LEFT JOIN {history} h ON h.asset = c.asset AND h.date = d.date
)"""


def periods(grain: str) -> str:
    """Build the ``periods`` CTE: the ``opening`` and ``closing`` date of every period in the range of ``dates``."""
    return f"""
periods AS (
    SELECT CAST(moment AS DATE) AS opening, CAST(moment + INTERVAL 1 {grain} AS DATE) - 1 AS closing
    FROM (SELECT unnest(generate_series({trunc_date(grain, "min(date)")}, max(date), INTERVAL 1 {grain})) AS moment
          FROM dates)
)"""


def running_means_cte(grain: str) -> str:
    """Build the ``ends`` CTE: each coin's cumulative mean price and market cap on each period's first and last day."""
    return f"""{periods(grain)},
ends AS (
    SELECT asset, ordinal, opening,
           coalesce(favg(price) FILTER (date <= opening), 0) AS first_price, coalesce(favg(price), 0) AS last_price,
           coalesce(favg(cap) FILTER (date <= opening), 0) AS first_cap, coalesce(favg(cap), 0) AS last_cap
    FROM periods JOIN aligned ON date <= closing
    GROUP BY ALL
)"""


def growth_rate(measure: str) -> str:
    first = f"first_{measure}"
    last = f"last_{measure}"
    is_unchanged = f"abs({last} - {first}) <= 1e-15 * abs({first})"
    return f"CASE WHEN {first} = 0 OR {is_unchanged} THEN 0 ELSE 100 * ({last} - {first}) / {first} END"


def pivot_columns(coins: Iterable[str], suffixes: Mapping[str, str]) -> str:
    """Build one aggregate column per coin and measure, for a query grouped by date."""
    return ",\n".join(
        f"max({measure}) FILTER (asset = '{coin}') AS {coin}{suffix}"
        for coin in coins
        for measure, suffix in suffixes.items()
    )


QUARTER_LABEL = "year(date) || 'Q' || quarter(date)"

TYPED_MEASURES = f"""
    {json_double("market_data", "current_price.usd")} AS current_price_usd,
    {json_double("market_data", "market_cap.usd")} AS market_cap_usd,
    {json_int("developer_data", "forks")} AS forks,
    {json_int("developer_data", "stars")} AS stars,
    {json_int("public_interest_stats", "alexa_rank")} AS alexa_rank"""

TYPED_RAW = f"""
first_raw AS (
    SELECT * FROM raw_history WHERE row_id IN (SELECT min(row_id) FROM raw_history GROUP BY asset, date)
),
typed AS (SELECT asset, date, id, symbol, name, {TYPED_MEASURES} FROM first_raw)"""

IS_USABLE = "coalesce(status = 200 AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false)"

ACCEPTED = f"""
accepted AS (
    SELECT fetch_id, replace(coin_id, '-', '_') AS asset, date,
           {json_text("payload", "id")} AS id, {json_text("payload", "symbol")} AS symbol,
           {json_text("payload", "name")} AS name,
           nullif({json_text("payload", "market_data")}, '{{}}') AS market_data,
           nullif({json_text("payload", "developer_data")}, '{{}}') AS developer_data,
           nullif({json_text("payload", "public_interest_stats")}, '{{}}') AS public_interest_stats
    FROM snapshot_responses WHERE {IS_USABLE}
)"""

NEW_SNAPSHOTS = f"""{ACCEPTED},
new_snapshots AS (
    SELECT * FROM accepted ANTI JOIN raw_history USING (asset, date)
    QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY fetch_id) = 1
)"""

LIST_MEMBERS = r"""
pieces AS (
    SELECT list_id, run_date, unnest(string_split(coins, ',')) AS piece,
           generate_subscripts(string_split(coins, ','), 1) AS place
    FROM coin_lists
),
mentions AS (
    SELECT list_id, run_date, place, regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS coin_id
    FROM pieces WHERE coin_id <> ''
),
members AS (
    SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY min(place)) AS INTEGER) AS ordinal,
           arg_min(coin_id, place) AS coin_id, replace(mentions.coin_id, '-', '_') AS asset
    FROM mentions GROUP BY list_id, asset
)"""

CHART_POINTS = """
arrays AS (
    SELECT batch_id, asset, figure,
           CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
                THEN json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') END AS elements
    FROM (SELECT batch_id, asset, unnest(['price', 'cap', 'volume']) AS figure,
                 unnest([prices, market_caps, total_volumes]) AS body
          FROM (SELECT DISTINCT * FROM market_charts))
),
points AS (
    SELECT batch_id, asset, figure, place, length,
           TRY_CAST(element ->> 0 AS DOUBLE) AS millis, TRY_CAST(element ->> 1 AS DOUBLE) AS value
    FROM (SELECT batch_id, asset, figure, len(elements) AS length, unnest(elements) AS element,
                 generate_subscripts(elements, 1) AS place
          FROM arrays)
)"""

TICKS = f"""{CHART_POINTS},
ticks AS (
    SELECT asset, make_timestamp(CAST(round_even(millis / 1000, 0) AS BIGINT) * 1000000) AS ts, value AS price,
           batch_id, place
    FROM points WHERE figure = 'price' AND place < length AND millis IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset, ts ORDER BY batch_id, place) = 1
)"""

ENTRIES = """
entries AS (
    SELECT pull_id, pulled_at, CAST(entry_no AS INTEGER) AS entry_no, entry.id AS coin_id, entry.name AS coin_name,
           entry.current_price AS current_price, entry.market_cap AS market_cap,
           entry.price_change_percentage_7d AS price_change_7d
    FROM (SELECT pull_id, pulled_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
          FROM (SELECT DISTINCT * FROM listing_pulls))
)"""

CHANGES = """
changes AS (
    SELECT h.*, 100 * (h.current_price_usd - e.current_price_usd) / nullif(e.current_price_usd, 0) AS change
    FROM daily_history h LEFT JOIN daily_history e ON e.asset = h.asset AND e.date = h.date - 7
)"""

PRICES = """
prices AS (SELECT asset, date, current_price_usd AS price FROM daily_history WHERE current_price_usd IS NOT NULL)"""

RETURNS = f"""{PRICES},
returns AS (
    SELECT p.asset, p.date, ln(p.price / e.price) AS value
    FROM prices p JOIN prices e ON e.asset = p.asset AND e.date = p.date - 1
    WHERE p.price > 0 AND e.price > 0
)"""
