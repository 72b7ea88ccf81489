"""Wide tables: one row per date and a few columns per coin. Intended for a configured coin list, not a whole market."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arrays import string_array_literal
from tidemark.functions.extremes import greatest_coin, least_coin, nonzero_least
from tidemark.functions.periods import quarter_label, year_label
from tidemark.functions.statistics import pearson
from tidemark.session import shuffle_partitions

PRICE_SUFFIX = "_current_price_usd"
CAP_SUFFIX = "_market_cap_usd"

# Column suffix per measure, for the wide panel and for the variant loaded directly from raw JSON.
PANEL_SUFFIXES = {"price": PRICE_SUFFIX, "market_cap": CAP_SUFFIX}
SHORT_SUFFIXES = {"price": "_price", "market_cap": "_market_cap"}

# Correlation matrix rows per task below which further splitting is not worthwhile.
_ROWS_PER_STRIPE = 12

# Maps each correlation period type to a function that returns a date's period label.
PERIOD_LABELS = {
    "overall": lambda day: F.lit("overall"),
    "yearly": year_label,
    "quarterly": quarter_label,
}


def collect_ordered_assets(coins: DataFrame) -> list[str]:
    """Collect the assets of a configured coin list to the driver, in order, for use as column names."""
    return [row.asset for row in sorted(coins.collect(), key=lambda row: row.ordinal)]


def to_wide(
    panel: DataFrame,
    assets: Sequence[str],
    suffixes: Mapping[str, str] = PANEL_SUFFIXES,
) -> DataFrame:
    """Pivot to one row per date of the first asset and one column per asset and measure, in one shuffle and no join."""
    assets = list(dict.fromkeys(assets))
    if not assets:
        return panel.select("date").limit(0)
    filtered = panel.where(F.col("asset").isin(assets))
    position = F.array_position(string_array_literal(assets), F.col("asset"))
    values_by_position = F.map_from_entries(
        F.collect_list(F.struct(position, F.struct(*suffixes)))
    )
    cells = F.transform(
        F.sequence(F.lit(1), F.lit(len(assets))),
        lambda i: F.try_element_at("by_slot", i),
    )
    grouped = filtered.groupBy("date").agg(
        values_by_position.alias("by_slot"), F.min(position).alias("first_slot")
    )
    first_asset_dates = grouped.where("first_slot = 1").select(
        "date", cells.alias("cells")
    )
    wide = first_asset_dates.selectExpr(
        "date",
        *(f"cells[{i}].{measure}" for i in range(len(assets)) for measure in suffixes),
    )
    return wide.toDF(
        "date", *(asset + suffix for asset in assets for suffix in suffixes.values())
    )


def select_by_suffix(wide: DataFrame, suffix: str) -> tuple[list[str], DataFrame]:
    """Return the coins with a column ending in ``suffix``, and a DataFrame of ``date`` and their ``cells`` array.

    Columns are selected by position, so names may contain any character and may differ only in case.
    """
    aliases = [
        name if name == "date" else f"_{i}" for i, name in enumerate(wide.columns)
    ]
    selected = {
        alias: name
        for alias, name in zip(aliases, wide.columns)
        if name.endswith(suffix)
    }
    cells = F.array(*selected).cast("array<double>").alias("cells")
    return [name.removesuffix(suffix) for name in selected.values()], wide.toDF(
        *aliases
    ).select("date", cells)


def to_long(
    wide: DataFrame, suffix: str = PRICE_SUFFIX, value_column: str = "price"
) -> DataFrame:
    """Unpivot the columns ending in ``suffix`` into one row per date and coin, keeping null values."""
    assets, df = select_by_suffix(wide, suffix)
    melted = df.select("date", F.posexplode("cells").alias("at", value_column))
    return melted.select(
        "date", F.get(string_array_literal(assets), "at").alias("asset"), value_column
    )


def compute_row_extremes(wide: DataFrame, suffix: str) -> DataFrame:
    """Find the row-wise extremes of the columns ending in ``suffix``, and their coins. Ties go to the first column."""
    assets, df = select_by_suffix(wide, suffix)
    names = string_array_literal(assets)
    cells = F.col("cells")
    return df.select(
        "date",
        F.array_max(cells).alias("greatest_value"),
        greatest_coin(names, cells).alias("greatest_coin"),
        F.array_min(cells).alias("least_value"),
        nonzero_least(cells).alias("nonzero_least"),
        least_coin(names, cells).alias("least_coin"),
    )


def correlate_columns(
    wide: DataFrame,
    suffix: str = PRICE_SUFFIX,
    period_types: Sequence[str] = tuple(PERIOD_LABELS),
) -> DataFrame:
    """Compute the correlation matrix of the columns ending in ``suffix``, as one row per period and ordered pair.

    ``date`` may be a string. Rows with an unparseable date count only towards the overall period. Only the upper
    triangle is aggregated, then mirrored. The input has few rows but the matrix may have millions of entries, so all
    rows are replicated to each task, which computes one stripe of the matrix.
    """
    assets, df = select_by_suffix(wide, suffix)
    day = F.col("date").try_cast("date")
    labels = F.create_map(
        *(
            part
            for kind in period_types
            for part in (F.lit(kind), PERIOD_LABELS[kind](day))
        )
    )
    period_keys = ["time_period_type", "time_period"]
    num_stripes = min(
        1 + len(assets) // _ROWS_PER_STRIPE, shuffle_partitions(wide.sparkSession)
    )
    replicated = df.withColumn(
        "stripe", F.explode(F.lit(list(range(num_stripes))))
    ).repartitionById(num_stripes, "stripe")
    labelled = replicated.select("*", F.explode(labels).alias(*period_keys)).where(
        F.col("time_period").isNotNull()
    )

    stripe_rows = labelled.select("*", F.posexplode("cells").alias("row", "x")).where(
        F.col("row") % num_stripes == F.col("stripe")
    )
    upper_cells = F.slice("cells", F.col("row") + 1, len(assets))
    pairs = stripe_rows.select(
        "stripe",
        *period_keys,
        "row",
        "x",
        F.posexplode(upper_cells).alias("offset", "y"),
    )
    upper_triangle = pairs.groupBy("stripe", *period_keys, "row", "offset").agg(
        pearson(F.col("x"), F.col("y")).alias("correlation")
    )

    names = string_array_literal([asset + suffix for asset in assets])
    left = F.get(names, "row")
    right = F.get(names, F.col("row") + F.col("offset"))
    ordered_pairs = F.array(
        *(
            F.struct(a.alias("coin1"), b.alias("coin2"))
            for a, b in ((left, right), (right, left))
        )
    )
    return upper_triangle.select(
        F.inline(F.array_distinct(ordered_pairs)), "correlation", *period_keys
    )


def build_correlation_table(wide: DataFrame) -> DataFrame:
    """Build the published price correlations of a wide panel: overall (with a null period), yearly and quarterly."""
    period_label = F.when(F.col("time_period_type") != "overall", F.col("time_period"))
    return correlate_columns(wide).withColumn("time_period", period_label)
