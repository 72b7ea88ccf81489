"""Answering a whole table of metric queries in one plan.

Each series that any request needs is computed once. The distinct requests are then joined to those values, and sorted,
limited and turned to JSON side by side. Every answer equals what ``query_metrics`` gives for the same request.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arrays import string_array_literal
from tidemark.functions.periods import (
    GRAINS,
    ALL_TIME_GRAIN,
    period_start,
    period_starts,
)
from tidemark.metrics.definitions import (
    COIN_METRICS,
    LABEL_DIMENSIONS,
    MARKET_METRICS,
    TIME_DIMENSION,
    CoinMetric,
)
from tidemark.metrics.market import Market
from tidemark.metrics.per_coin import (
    Fill,
    MetricAggregator,
    coin_metrics,
    overlaps_calendar,
)
from tidemark.metrics.query import TIME_GRAINS
from tidemark.operators.calendars import Calendar
from tidemark.operators.keyed import first_per_key, salted_join, repartition_by_key
from tidemark.operators.panels import left_join_by_coin
from tidemark.session import checkpoint_dataframe

_METRIC_SOURCES = COIN_METRICS | {
    name: metric.source for name, metric in MARKET_METRICS.items()
}

# How a request groups, and what tells apart the rows of its answer.
_GROUPING_COLUMNS = ["grain", *(f"by_{name}" for name in LABEL_DIMENSIONS)]
_ROW_KEY = ["period", *LABEL_DIMENSIONS]

_HEX_DIGITS = "0123456789ABCDEF"


def prepare_requests(checked: DataFrame, calendar: Calendar) -> DataFrame:
    """Checked requests with the shape of their answer, and a ``refusal`` that is null if they can be answered."""
    grains = F.array_intersect(
        F.lit(list(GRAINS)), F.transform("group_by", _dimension_grain)
    )
    finest = F.get(grains, 0)
    wanted = F.transform("wanted", lambda metric: metric.dropFields("position"))
    split_week = F.when(finest == "week", F.concat(F.lit("week_in_"), F.get(grains, 1)))
    shaped = checked.withColumns(
        {
            "wanted": F.array_distinct(wanted),
            "grain": F.coalesce(split_week, finest, F.lit(ALL_TIME_GRAIN)),
            **{
                f"by_{name}": F.array_contains("group_by", name)
                for name in LABEL_DIMENSIONS
            },
            "is_cumulative": _has_matching_metric(lambda source: source.is_cumulative),
        }
    )
    refusal = (
        F.when(F.col("status") != "CREATED", "invalid_request")
        .when(
            F.size(F.array_except("wanted.metric", F.lit(list(_METRIC_SOURCES)))) > 0,
            "unknown_metric",
        )
        .when(
            F.size(F.array_except("group_by", F.lit([*TIME_GRAINS, *LABEL_DIMENSIONS])))
            > 0,
            "unknown_dimension",
        )
        .when(
            (F.col("grain") == ALL_TIME_GRAIN)
            & _has_matching_metric(lambda source: source.is_moving),
            "needs_time_dimension",
        )
        .when(F.col("row_limit") < 0, "negative_limit")
    )
    laid_out = _with_output_layout(shaped).withColumn("refusal", refusal)
    return laid_out.withColumn(
        "query", F.md5(F.to_json(F.struct("columns", "sort_keys", "row_limit")))
    )


def execute_requests(prepared: DataFrame, market: Market) -> DataFrame:
    """One row per request and result row: ``request_id``, ``row_no`` from 1, and the ``row`` as a JSON object.

    A request that cannot be answered has one row, numbered 0, with its ``refusal``. Sort keys that are not columns of
    the answer are ignored. ``prepared`` is read several times, so it should be a stored or checkpointed table.
    """
    accepted = prepared.where(
        F.col("refusal").isNull() & ~F.col("row_limit").eqNullSafe(0)
    )
    queries = first_per_key(accepted, ["query"], "request_id").drop("request_id")
    answers = _execute_queries(
        checkpoint_dataframe(_with_period_bounds(queries, market.calendar)), market
    )
    answered = salted_join(
        accepted.select("request_id", "query"), answers, ["query"], salt_by="request_id"
    )
    refused = prepared.where(F.col("refusal").isNotNull()).select(
        "request_id", F.lit(0).alias("row_no"), "refusal"
    )
    return answered.drop("query").unionByName(refused, allowMissingColumns=True)


def _execute_queries(queries: DataFrame, market: Market) -> DataFrame:
    asked = queries.select(
        "query", *_GROUPING_COLUMNS, "since", "until", F.inline("wanted")
    )

    # At most every metric at every grain.
    in_use = asked.select("grain", "metric").distinct().collect()
    of_market = [row for row in in_use if row.metric in MARKET_METRICS]
    of_coins = sorted({row.metric for row in in_use if row.metric in COIN_METRICS})
    parts = [_compute_coin_cells(asked, market, of_coins)]
    if of_market:
        market_grains, names = (sorted(set(column)) for column in zip(*of_market))
        parts.append(_compute_market_cells(asked, market, names, market_grains))

    cells = reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), parts
    )
    by_label = F.map_from_entries(
        F.collect_list(F.struct("label", F.struct("number", "text")))
    )
    rows = (
        repartition_by_key(cells, "query")
        .groupBy("query", *_ROW_KEY)
        .agg(by_label.alias("cells"))
    )
    rows = rows.join(
        queries.select(
            "query", "grain", "is_cumulative", "row_limit", "columns", "sort_keys"
        ),
        "query",
    )
    shown = rows.where(
        F.col("is_cumulative")
        | overlaps_calendar(market.calendar, F.col("grain"), F.col("period"))
    )
    return _to_json_rows(_sort_and_limit(shown))


def _compute_market_cells(
    asked: DataFrame, market: Market, names: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    metrics = [MARKET_METRICS[name] for name in names]
    per_coin = coin_metrics(
        market, [metric.source for metric in metrics], grains, Fill.SPAN
    )
    extremes = per_coin.groupBy("grain", "period").agg(
        *(metric.aggregate() for metric in metrics)
    )
    extremes = extremes.withColumns(
        {"no_number": F.lit(None).cast("double"), "no_text": F.lit(None).cast("string")}
    )
    numbers = F.array(
        *("no_number" if metric.names_a_coin else metric.name for metric in metrics)
    ).alias("number")
    texts = F.array(
        *(metric.name if metric.names_a_coin else "no_text" for metric in metrics)
    ).alias("text")
    melted = F.inline(F.arrays_zip(F.lit(list(names)).alias("metric"), numbers, texts))
    # One row per market metric and period of the calendar.
    values = F.broadcast(extremes.select("grain", "period", melted))
    cells = repartition_by_key(asked, "query").join(values, ["grain", "metric"])
    return cells.where(_is_within_period_bounds()).select(
        "query", "label", "period", "number", "text"
    )


def _compute_coin_cells(
    asked: DataFrame, market: Market, names: Sequence[str]
) -> DataFrame:
    metrics = [COIN_METRICS[name] for name in names]
    asked = asked.where(F.col("asset").isNotNull())
    shapes = ["asset", *_GROUPING_COLUMNS]
    measuring = MetricAggregator(metrics, [*shapes, *LABEL_DIMENSIONS], F.col("grain"))

    is_moving = F.col("metric").isin(
        [metric.name for metric in metrics if metric.is_moving]
    )
    series = asked.groupBy(*shapes).agg(F.bool_or(is_moving).alias("averaged"))
    rows = left_join_by_coin(repartition_by_key(series, "asset"), market.dated_rows())
    rows = rows.withColumns(
        {name: F.when(F.col(f"by_{name}"), F.col(name)) for name in LABEL_DIMENSIONS}
    )
    # A series that is split by label has only the periods in which it has rows.
    is_split = _is_grouped_by_label()
    first_day, last_day = (
        F.when(is_split, F.col("period")).otherwise(end) for end in market.ends()
    )
    tallies = measuring.tally(rows, averaged=F.col("averaged"))
    values = measuring.finish(tallies, (first_day, last_day)).where(
        ~is_split | (F.col("days") > 0)
    )

    place = (
        F.array_position(string_array_literal(names), F.col("metric")).cast("int") - 1
    )
    number = F.get(F.array(*names).cast("array<double>"), place).alias("number")
    cells = salted_join(asked, values, shapes, salt_by="query").where(
        _is_within_period_bounds()
    )
    return cells.select(
        "query", "label", *_ROW_KEY, number, F.lit(None).cast("string").alias("text")
    )


def _with_period_bounds(requests: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``since`` and ``until``: a request that is sorted by time and limited needs only a few periods."""
    grain = F.col("grain")
    first_key = F.get("sort_keys", 0)
    every_period = period_starts(
        period_start(calendar.first_day, grain), calendar.last_day, grain
    )
    periods = F.filter(
        every_period,
        lambda start: F.col("is_cumulative")
        | overlaps_calendar(calendar, grain, start),
    )
    by_time = (
        first_key.isNull()
        | (first_key["name"] == TIME_DIMENSION)
        | (first_key["grain"] == grain)
    )
    count = F.when(
        by_time & ~_is_grouped_by_label(), F.col("row_limit").try_cast("int")
    )
    newest_first = F.coalesce(first_key["descending"], F.lit(False))
    return requests.withColumns(
        {
            "since": F.when(newest_first, F.try_element_at(periods, -count)),
            "until": F.when(~newest_first, F.try_element_at(periods, count)),
        }
    )


def _is_grouped_by_label() -> Column:
    """Whether a request groups by any label."""
    return F.greatest(*(f"by_{name}" for name in LABEL_DIMENSIONS))


def _is_within_period_bounds() -> Column:
    return F.expr("(period < since OR period > until) IS NOT TRUE")


def _with_output_layout(requests: DataFrame) -> DataFrame:
    """Add the answer's ``columns``, and the usable ``sort_keys``, which both the sort and the early cut follow."""

    def column(name: Column) -> Column:
        return F.struct(name.alias("name"), _dimension_grain(name).alias("grain"))

    def sort_key(key: Column) -> Column:
        return column(F.regexp_replace(key, r"\A-", "")).withField(
            "descending", key.startswith("-")
        )

    names = F.concat(F.array_distinct("group_by"), F.col("wanted.label"))
    sortable = F.array_append(names, TIME_DIMENSION)
    sort_keys = F.filter(
        F.transform("order_by", sort_key),
        lambda key: F.array_contains(sortable, key["name"]),
    )
    return requests.withColumns(
        {"columns": F.transform(names, column), "sort_keys": sort_keys}
    )


def _sort_and_limit(rows: DataFrame) -> DataFrame:
    def ascending(key: Column) -> Column:
        """A value whose plain order is the one that ``key`` asks for, with nulls last."""
        number = F.coalesce(
            F.unix_date(_date_cell_value(key)), _numeric_cell_value(key)
        )
        digits = F.hex(_text_cell_value(key))
        # Complemented digits reverse the order of texts, and a mark above all digits puts a prefix after the whole.
        reversed_digits = F.concat(
            F.translate(digits, _HEX_DIGITS, _HEX_DIGITS[::-1]), F.lit("G")
        )
        return F.struct(
            F.coalesce(
                number * F.when(key["descending"], -1).otherwise(1), F.lit(math.inf)
            ),
            F.coalesce(
                F.when(key["descending"], reversed_digits).otherwise(digits), F.lit("H")
            ),
        )

    order = [F.transform("sort_keys", ascending), *map(F.asc_nulls_last, _ROW_KEY)]
    numbered = rows.withColumn(
        "row_no", F.row_number().over(Window.partitionBy("query").orderBy(*order))
    )
    return numbered.where(
        F.col("row_limit").isNull() | (F.col("row_no") <= F.col("row_limit"))
    )


def _to_json_rows(rows: DataFrame) -> DataFrame:
    def value(column: Column) -> Column:
        return F.coalesce(
            *(
                read(column).cast("variant")
                for read in (_numeric_cell_value, _date_cell_value, _text_cell_value)
            )
        )

    row = F.to_json(F.map_from_arrays("columns.name", F.transform("columns", value)))
    return rows.select("query", "row_no", row.alias("row"))


def _numeric_cell_value(column: Column) -> Column:
    return F.try_element_at("cells", column["name"])["number"]


def _date_cell_value(column: Column) -> Column:
    return period_start(F.col("period"), column["grain"])


def _text_cell_value(column: Column) -> Column:
    labels = (
        F.when(column["name"] == label, F.col(label)) for label in LABEL_DIMENSIONS
    )
    return F.coalesce(F.try_element_at("cells", column["name"])["text"], *labels)


def _dimension_grain(dimension: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(TIME_GRAINS)), F.lit(list(TIME_GRAINS.values()))),
        dimension,
    )


def _has_matching_metric(test: Callable[[CoinMetric], bool]) -> Column:
    """Whether a request names a metric whose per-coin source passes ``test``."""
    return F.arrays_overlap(
        "wanted.metric",
        F.lit([name for name, source in _METRIC_SOURCES.items() if test(source)]),
    )
