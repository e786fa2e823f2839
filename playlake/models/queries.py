"""Named queries that train models on the event log. Cutoffs hold out later plays for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.clock import midnight_ms
from playlake.models.churn import predict_churn_risk
from playlake.models.embeddings import embed_titles
from playlake.models.forecast import forecast_plays
from playlake.models.recommendations import recommend
from playlake.models.segments import segment_listeners
from playlake.sources.inputs import Inputs


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 9, 1)
) -> DataFrame:
    """Recommend ten titles per listener that they had not played before `cutoff`.

    Used to populate a personal discovery playlist.
    """
    events = Inputs(spark, data_dir).log_events()
    return recommend(events.filter(F.col("ts") < midnight_ms(cutoff)))


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 6, 1)
) -> DataFrame:
    """Return each listener's churn risk as of `cutoff` and whether they later closed their account.

    Used to target retention offers at the listeners most likely to churn.
    """
    return predict_churn_risk(Inputs(spark, data_dir).log_events(), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by the time of day they listen.

    Used to schedule messages for when listeners are active.
    """
    return segment_listeners(Inputs(spark, data_dir).log_events())


def daily_plays_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2020, 11, 3)
) -> DataFrame:
    """Return forecast and actual daily plays per location for the four weeks from `first_day`.

    Used to plan regional capacity and advert sales.
    """
    return forecast_plays(Inputs(spark, data_dir).log_events(), first_day)


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding per title, such that titles played together have similar vectors.

    Used for radio and nearest-neighbour search.
    """
    return embed_titles(Inputs(spark, data_dir).log_events())
