"""Predict which lots will depart soon, for capacity planning and detecting slow-moving stock."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    log1p,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from coldcount.analytics.lots import LOT_KEYS, has_lot
from coldcount.functions.measures import total
from coldcount.operators.calendar import get_snapshot_dates
from coldcount.scratch import checkpoint
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

_TRAINING_PARAMS = {"regParam": 0.01, "maxIter": 30, "tol": 1e-4}


def _features(horizon_days: int, profile: SiteProfile) -> list[Column]:
    """Build size and depletion features from each lot's own rows up to the observation date."""
    by_date = Window.partitionBy(LOT_KEYS).orderBy("day")
    pallets, day = col("pallets"), col("day")
    peak = F.max(pallets).over(by_date)
    first_day = F.min(day).over(by_date)
    last_withdrawal_day = F.max(when(col("was_drawn"), day)).over(by_date)
    expected_outflow = (peak - pallets) / (day - first_day + 1) * horizon_days
    return [
        log1p(pallets),
        try_divide(pallets, peak),
        log1p(try_divide(expected_outflow, pallets)),
        log1p(day - first_day),
        sqrt(day - coalesce(last_withdrawal_day, first_day)),
        last_withdrawal_day.isNotNull(),
        *(col("family") == i + 1 for i in range(len(profile.families))),
    ]


def build_lot_observations(
    fact: DataFrame, horizon_days: int = 14, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per date and lot, with its `features` and, where known, a `departed` label.

    The `outcome_date` is the first snapshot at least `horizon_days` later. Every window partition
    has at most one row per date.
    """
    day = unix_date("fecha_corte").alias("day")
    # Sort descending and use an expanding frame, so the window is evaluated in linear time.
    beyond_horizon = Window.orderBy(desc("day")).rangeBetween(
        Window.unboundedPreceding, -horizon_days
    )
    calendar = (
        get_snapshot_dates(fact)
        .select("*", day)
        .withColumn("outcome_date", F.min("fecha_corte").over(beyond_horizon))
    )
    next_seen_date = F.min("fecha_corte").over(beyond_horizon.partitionBy(LOT_KEYS))
    outcome_date = col("outcome_date")
    departed = when(outcome_date.isNotNull(), ~next_seen_date.eqNullSafe(outcome_date))
    family_idx = array_position(lit(list(profile.families)), col("producto"))
    features = [
        zeroifnull(feature.cast("double"))
        for feature in _features(horizon_days, profile)
    ]
    return (
        fact.filter(has_lot())
        .groupBy("fecha_corte", *LOT_KEYS)
        .agg(total("pallets").alias("pallets"), F.max(family_idx).alias("family"))
        .join(broadcast(calendar), "fecha_corte")
        .withColumn(
            "was_drawn",
            col("pallets")
            < lag("pallets").over(Window.partitionBy(LOT_KEYS).orderBy("day")),
        )
        .select(
            "fecha_corte",
            *LOT_KEYS,
            "pallets",
            outcome_date,
            departed.alias("departed"),
            array(*features).alias("features"),
        )
    )


def predict_departures(
    fact: DataFrame,
    split_date: date,
    horizon_days: int = 14,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Predict the departure `probability` of each observation dated `split_date` or later.

    A logistic regression is trained on the outcomes known before `split_date`. Unless they include
    both classes, every lot gets the smoothed training departure rate instead.
    """
    observations = checkpoint(
        build_lot_observations(fact, horizon_days, profile)
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("departed").cast("double"),
        }
    )
    train_df = observations.filter(col("outcome_date") < split_date)
    scoring_df = observations.filter(col("fecha_corte") >= split_date)
    example_count, departure_count = train_df.select(
        count("*"), count_if("departed")
    ).first()
    if 0 < departure_count < example_count:
        model = LogisticRegression(**_TRAINING_PARAMS).fit(train_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((departure_count + 1) / (example_count + 2))
    return scoring_df.select(
        "fecha_corte",
        *LOT_KEYS,
        "pallets",
        "departed",
        probability.alias("probability"),
    )
