"""Predict listener churn (account closure) from past behaviour."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.activity import ACCOUNT_CLOSED_PAGE, PLAY_PAGE, with_user_id
from playlake.functions.clock import DAY_MS, midnight_ms
from playlake.storage.workspace import materialize

FEATURE_PAGES = (
    "Like",
    "Dislike",
    "AddToPlaylist",
    "Advert",
    "Error",
    "Help",
    "Downgrade",
    "Cancel",
)
# Pseudocount added to each user's event count to smooth the rates of users with short histories.
PRIOR_EVENTS = 50
HOLDOUT_MODULUS = 4


def churn_examples(events: DataFrame, cutoff: date) -> DataFrame:
    """Build pre-cutoff `features` and a `cancelled` label per listener not churned by `cutoff`."""
    cutoff_ms = midnight_ms(cutoff)
    page = F.col("page")
    pre_cutoff = F.col("ts") < cutoff_ms
    days_ago = F.when(pre_cutoff, (cutoff_ms - F.col("ts").cast("double")) / DAY_MS)
    smoothed_count = F.count_if(pre_cutoff) + PRIOR_EVENTS
    features = [
        *(
            F.count_if(pre_cutoff & (page == name)) / smoothed_count
            for name in FEATURE_PAGES
        ),
        F.count_if(pre_cutoff & (F.col("level") == "paid")) / smoothed_count,
        PRIOR_EVENTS / smoothed_count,
        F.log1p(F.min(days_ago)),
        F.log1p(F.max(days_ago)),
    ]
    is_closure = page == ACCOUNT_CLOSED_PAGE
    is_open = (F.count_if(pre_cutoff & (page == PLAY_PAGE)) > 0) & (
        F.count_if(pre_cutoff & is_closure) == 0
    )
    users = (
        with_user_id(events, "user_id", "ts")
        .groupBy("user_id")
        .agg(
            is_open.alias("is_open"),
            (F.count_if(~pre_cutoff & is_closure) > 0).alias("cancelled"),
            F.array(*features).alias("features"),
        )
    )
    return users.filter("is_open").drop("is_open")


def predict_churn_risk(events: DataFrame, cutoff: date) -> DataFrame:
    """Score all examples with a logistic regression trained without the `held_out` users."""
    examples = materialize(churn_examples(events, cutoff), "churn-examples")
    held_out = F.col("user_id") % HOLDOUT_MODULUS == 0
    risk = _fit_risk_model(examples.filter(~held_out))
    return examples.select(
        "user_id", held_out.alias("held_out"), "cancelled", risk.alias("risk")
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Return the fitted model as an expression on `features`; constant unless both labels occur."""
    training = examples.select(
        F.col("cancelled").cast("double").alias("label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    base_rate = training.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return F.lit(base_rate)
    model = LogisticRegression(family="binomial", regParam=0.03, tol=1e-4).fit(training)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-(model.intercept + sum(terms))))
