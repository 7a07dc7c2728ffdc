"""Predict which users will upgrade or churn next month.

User features are computed as of the first day of each month. A logistic regression is trained on
all months before the cutoff, whose labels are known, and scores the month starting at the cutoff.
That month's actual outcomes are returned for evaluation only and do not leak into the prediction.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import utc_day
from playlake.plans.events import FREE, UPGRADE_ORDER, UPGRADE_VIEW, is_error, user_rows
from playlake.scratch import materialize

RIDGE_PENALTY = 0.005


def predict_upgrades(log: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each free-tier user at `cutoff` orders an upgrade that month."""
    free_users = build_monthly_user_features(log, cutoff).filter(F.col("level") == FREE)
    return _predict(free_users, "upgraded", cutoff)


def predict_churn(log: DataFrame, cutoff: date) -> DataFrame:
    """Predict next-month churn (no activity) for users active in the month before `cutoff`."""
    active_users = build_monthly_user_features(log, cutoff).filter("was_active")
    return _predict(active_users, "churned", cutoff)


def build_monthly_user_features(log: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per existing user and `month`: prior level and `features`, plus outcomes."""
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")
    day, month = F.col("day"), F.col("month")
    activity_month = F.trunc(day, "month")
    months_to_cutoff = F.months_between(F.lit(cutoff), activity_month).cast("int")
    before_month = day < month
    in_previous_month = before_month & (day >= F.add_months(month, -1))
    in_month = ~before_month & (day < F.add_months(month, 1))

    def historical(name: str) -> Column:
        return F.when(before_month, F.col(name))

    days_inactive = F.datediff(month, F.max(historical("day")))
    # Additive smoothing: the constants below shrink rates towards a prior when history is short.
    daily_rate = F.count_if(before_month) / (F.datediff(month, F.min("day")) + 7)
    features = F.array(
        F.log1p(F.count_if(in_previous_month)),
        F.log(days_inactive),
        F.log1p(30 * daily_rate),
        F.log1p(days_inactive * daily_rate),
        F.log(
            (F.sum(historical("upgrade_views")) + 0.5)
            / (F.sum(historical("free_events")) + 40)
        ),
        F.log(
            (F.sum(historical("errors")) + 0.5) / (F.sum(historical("events")) + 100)
        ),
    )
    return (
        _aggregate_daily_activity(log)
        .filter(activity_month <= cutoff)
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), months_to_cutoff)))
        .withColumn("month", F.add_months(activity_month, "months_later"))
        .groupBy("user_id", "month")
        .agg(
            F.when(F.bool_or(before_month), features).alias("features"),
            F.max(historical("last_level")).level.alias("level"),
            F.bool_or(in_previous_month).alias("was_active"),
            F.bool_or(in_month & (F.col("upgrade_orders") > 0)).alias("upgraded"),
            (~F.bool_or(in_month)).alias("churned"),
        )
        .filter(F.col("features").isNotNull())
    )


def _aggregate_daily_activity(log: DataFrame) -> DataFrame:
    counts = {
        "events": F.count("*"),
        "free_events": F.count_if(F.col("level") == FREE),
        "errors": F.count_if(is_error()),
        "upgrade_views": F.count_if(F.col("page") == UPGRADE_VIEW),
        "upgrade_orders": F.count_if(F.col("page") == UPGRADE_ORDER),
    }
    last_level = F.when(F.col("level").isNotNull(), F.struct("ts", "level"))
    return (
        user_rows(log)
        .groupBy("user_id", utc_day("ts").alias("day"), "level")
        .agg(
            F.max("ts").alias("ts"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .groupBy("user_id", "day")
        .agg(
            F.max(last_level).alias("last_level"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def _predict(users: DataFrame, label_col: str, cutoff: date) -> DataFrame:
    users = materialize(users.select("user_id", "month", "features", label_col))
    users = users.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col(label_col).cast("double"),
        }
    )
    training = users.filter(F.col("month") < cutoff)
    scoring = users.filter(F.col("month") == cutoff)
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=RIDGE_PENALTY).fit(training)
        if model.summary.totalIterations >= model.getMaxIter():
            raise RuntimeError(f"The model of who {label_col} did not converge")
        scoring = model.transform(scoring)
        # Round because nondeterministic task order changes the fit's last digits between runs.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return scoring.select("user_id", probability.alias("probability"), label_col)
