"""Infer whether an ambiguous lot date such as 05/03/2026 is day-first or month-first.

The load always parses it as day-first. This module scores up to four candidate interpretations per
row, as a sum of log-likelihoods from three signals:

- FILE_HABIT: the day/month order of the file's unambiguous dates.
- LOT_HISTORY: how often the lot has been observed with exactly these dates.
- SHELF_LIFE: how often the product has been observed with this many days between the two.

If no signal favours a candidate, day-first is used and the basis is DEFAULT.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    dayofmonth,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    make_date,
    month,
    regexp_extract,
    row_number,
    struct,
    upper,
    when,
    year,
    zeroifnull,
)

from coldcount.analytics.lots import LOT_KEYS, has_lot
from coldcount.functions.dates import can_swap_day_month, is_year_last
from coldcount.functions.measures import total
from coldcount.functions.text import strip
from coldcount.operators.cleaning import LOT_DATES, with_lot_dates
from coldcount.operators.lookups import lookup
from coldcount.scratch import checkpoint
from coldcount.session import run_concurrently
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

DAY_FIRST = "DAY_FIRST"
MONTH_FIRST = "MONTH_FIRST"
_EITHER = "EITHER"
_EXPIRY, _MADE = LOT_DATES
_ORDER_COLUMNS = {_EXPIRY: "expiry_order", _MADE: "made_order"}
# Rows are deduplicated on these columns, so each distinct case is parsed and resolved once.
_CASE_KEYS = ["source_file", "raw_code", "raw_lot", *LOT_DATES.values()]

# Published dates were parsed as day-first and may be wrong themselves, so they are down-weighted.
_PUBLISHED_WEIGHT = 0.5
# Additive smoothing, so that a candidate with no observations still has some support.
_UNSEEN_SMOOTHING = 0.05
# Pseudocounts added to every file, biased towards the documented order.
_PRIOR_COUNTS = {DAY_FIRST: 2.0, MONTH_FIRST: 0.5}
_NEGATIVE_SHELF_LIFE_PENALTY = -4.0
# A date can only be ambiguous if its first two numbers are both valid months.
_AMBIGUOUS_DATE_PATTERN = r"^\D*(0?[1-9]|1[0-2])\D+(0?[1-9]|1[0-2])\D"


def _detect_date_order(raw_date: Column, parsed_date: Column) -> Column:
    """Return the day/month order of `raw_date`, or null where the order makes no difference."""
    leading_number = regexp_extract(raw_date, r"\d+", 0).try_cast("int")
    order = (
        when(can_swap_day_month(parsed_date), _EITHER)
        .when(leading_number > 12, DAY_FIRST)
        .when(dayofmonth(parsed_date) > 12, MONTH_FIRST)
    )
    return when(parsed_date.isNotNull() & is_year_last(raw_date), order)


def _compute_file_order_priors(cases: DataFrame) -> DataFrame:
    """Return each file's log prior per order, in a column named after it, and `has_habit`."""
    orders = cases.select(
        "source_file", explode(array(*_ORDER_COLUMNS.values())).alias("order")
    )
    counts = {
        order: count_if(col("order") == order) + n for order, n in _PRIOR_COUNTS.items()
    }
    log_priors = [
        log(count / sum(counts.values())).alias(order)
        for order, count in counts.items()
    ]
    has_unambiguous_dates = count_if(col("order").isin(*_PRIOR_COUNTS)) > 0
    return orders.groupBy("source_file").agg(
        *log_priors, has_unambiguous_dates.alias("has_habit")
    )


def _get_observed_lot_dates(cases: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each lot's observed dates, weighted by the files and snapshots that contain them."""
    unambiguous_dates = [
        when(~col(order_col).eqNullSafe(_EITHER), col(name)).alias(name)
        for name, order_col in _ORDER_COLUMNS.items()
    ]
    published = fact.select("fecha_corte", *LOT_KEYS, *LOT_DATES).distinct()
    return (
        cases.select(*LOT_KEYS, *unambiguous_dates, lit(1.0).alias("weight"))
        .union(published.select(*LOT_KEYS, *LOT_DATES, lit(_PUBLISHED_WEIGHT)))
        .groupBy(*LOT_KEYS, *LOT_DATES)
        .agg(total("weight").alias("weight"))
        .withColumn("shelf_life", datediff(_EXPIRY, _MADE))
    )


def _generate_candidates(cases: DataFrame) -> DataFrame:
    """Explode each case into one row per interpretation of its dates."""
    candidates = cases
    for name, order_col in _ORDER_COLUMNS.items():
        possible_orders = when(col(order_col) == _EITHER, lit([DAY_FIRST, MONTH_FIRST]))
        swapped = make_date(year(name), dayofmonth(name), month(name))
        candidates = candidates.withColumn(
            order_col, explode_outer(possible_orders)
        ).withColumn(
            name, when(col(order_col) == MONTH_FIRST, swapped).otherwise(col(name))
        )
    return candidates.withColumn("shelf_life", datediff(_EXPIRY, _MADE))


def _score_candidates(
    candidates: DataFrame, cases: DataFrame, fact: DataFrame
) -> DataFrame:
    observations = checkpoint(_get_observed_lot_dates(cases, fact))
    lot_observations = observations.filter(has_lot())

    def aggregate_support(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(keys).agg(F.sum("weight").alias(f"{keys[-1]}_support"))

    def log_likelihood(name: str) -> Column:
        return log(zeroifnull(f"{name}_support") + _UNSEEN_SMOOTHING)

    tables = [
        _compute_file_order_priors(cases),
        aggregate_support(lot_observations, [*LOT_KEYS, _EXPIRY]),
        aggregate_support(lot_observations, [*LOT_KEYS, _MADE]),
        aggregate_support(observations, ["producto_key", "shelf_life"]),
    ]
    for table in run_concurrently(
        fact.sparkSession, *(partial(lookup, df) for df in tables)
    ):
        join_keys = [name for name in table.columns if name in candidates.columns]
        candidates = candidates.join(table, join_keys, "left")

    log_priors = [
        when(col(order_col) == order, col(order)).otherwise(0)
        for order_col in _ORDER_COLUMNS.values()
        for order in _PRIOR_COUNTS
    ]
    penalty = when(col("shelf_life") < 0, _NEGATIVE_SHELF_LIFE_PENALTY).otherwise(0)
    return candidates.withColumns(
        {
            "FILE_HABIT": sum(log_priors),
            "LOT_HISTORY": log_likelihood(_EXPIRY) + log_likelihood(_MADE),
            "SHELF_LIFE": log_likelihood("shelf_life") + penalty,
        }
    )


def _select_best_candidates(scored: DataFrame) -> DataFrame:
    """Return each case's best candidate, with its normalized likelihood and strongest signal."""
    signals = ["FILE_HABIT", "LOT_HISTORY", "SHELF_LIFE"]
    score = col("score")
    by_case = Window.partitionBy(_CASE_KEYS)
    margins = {signal: col(signal) - F.min(signal).over(by_case) for signal in signals}
    margins["FILE_HABIT"] = when(col("has_habit"), margins["FILE_HABIT"]).otherwise(0)
    strongest = greatest(
        *(
            struct(margin.alias("lead"), lit(signal).alias("kind"))
            for signal, margin in margins.items()
        )
    )
    result_cols = {
        "basis": when(strongest["lead"] > 0, strongest["kind"]).otherwise("DEFAULT"),
        "confidence": F.round(exp(score) / F.sum(exp(score)).over(by_case), 6),
    }
    rank = row_number().over(by_case.orderBy(score.desc(), *_ORDER_COLUMNS.values()))
    return (
        scored.withColumn("score", sum(map(col, signals)))
        .withColumns({**result_cols, "place": rank})
        .filter(col("place") == 1)
        .select(*_CASE_KEYS, *LOT_DATES, *_ORDER_COLUMNS.values(), *result_cols)
    )


def resolve_ambiguous_dates(
    raw_df: DataFrame, fact: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the most likely values of both lot dates for each raw row with an ambiguous one.

    `expiry_order` and `made_order` are DAY_FIRST or MONTH_FIRST, or null for an unambiguous date.
    `basis` is the strongest signal, and `confidence` ranges from 0.25 to 1.
    """
    order_cols = {
        order_col: _detect_date_order(col(LOT_DATES[name]), col(name))
        for name, order_col in _ORDER_COLUMNS.items()
    }
    lot_key_cols = {
        "producto_key": upper(strip(col("raw_code"))),
        "lote": strip(col("raw_lot")),
    }
    parsed = with_lot_dates(raw_df.select(_CASE_KEYS).distinct(), profile)
    cases = checkpoint(parsed.withColumns(lot_key_cols | order_cols))
    ambiguous = cases.filter(lit(_EITHER).isin(*map(col, order_cols)))
    resolved = _select_best_candidates(
        _score_candidates(_generate_candidates(ambiguous), cases, fact)
    )
    join_condition = [
        col(f"row.{name}").eqNullSafe(col(f"verdict.{name}")) for name in _CASE_KEYS
    ]
    source_cols = [
        f"row.{name}" for name in ("source_file", "sheet_row", *LOT_DATES.values())
    ]
    resolved_cols = [name for name in resolved.columns if name not in _CASE_KEYS]
    may_be_ambiguous = greatest(
        *(col(name).rlike(_AMBIGUOUS_DATE_PATTERN) for name in LOT_DATES.values())
    )
    prefiltered = raw_df.filter(may_be_ambiguous)
    matched = prefiltered.alias("row").join(
        lookup(resolved).alias("verdict"), join_condition
    )
    return matched.select(*source_cols, *resolved_cols)
