"""Training, evaluation and scoring jobs for the online linear model over hashed keys."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.hashing import SlotHashing
from demandcast.lineage import materialize
from demandcast.models.ftrl import FtrlRule
from demandcast.models.online import OnlineLearner, OnlineSpec
from demandcast.operators.profiles import estimate_key_cardinalities
from demandcast.operators.sampling import time_holdout_condition
from demandcast.plans import stored
from demandcast.plans.project import Project
from demandcast.plans.publish import publish_forecast
from demandcast.schema import FIVE_KEYS
from demandcast.session import run_concurrently, create_local_df

SPARSE_SPEC = OnlineSpec(
    rule=FtrlRule(l1=1.0), hashing=SlotHashing(crosses=False), holdout_week=0
)


def hashed_key_crosses(
    spark: SparkSession, data_dir: str, hashing: SlotHashing = SlotHashing()
) -> DataFrame:
    """Return the hash slots of each sale: the bias, its five keys and their feature crosses."""
    return hashing.with_slots(
        Project(spark, data_dir).sales.select("row_id", *FIVE_KEYS)
    )


def approx_cross_cardinality(
    spark: SparkSession, data_dir: str, hashing: SlotHashing = SlotHashing()
) -> DataFrame:
    """Estimate the cardinality of each key and feature cross to check whether the model has enough hash slots."""
    return estimate_key_cardinalities(
        Project(spark, data_dir).sales, hashing.slot_count
    )


def online_model_state(
    spark: SparkSession, data_dir: str, online: OnlineSpec = OnlineSpec()
) -> DataFrame:
    """Train and store the FTRL state (``z`` and ``n`` per used slot) needed to score or resume training."""
    return stored.online_model(Project(spark, data_dir), online).state


def online_holdout_by_epoch(
    spark: SparkSession, data_dir: str, online: OnlineSpec = OnlineSpec()
) -> DataFrame:
    """Report the error on the holdout weeks after each training epoch over the earlier weeks."""
    project = Project(spark, data_dir)
    model = stored.online_model(project, online)
    reports = model.learner.evaluate(project.sales, model.states)
    return create_local_df(
        spark,
        reports,
        "epoch int, train_rows bigint, holdout_rows bigint, rmsle double",
    )


def online_sparse_model(
    spark: SparkSession, data_dir: str, online: OnlineSpec = SPARSE_SPEC
) -> DataFrame:
    """Train a sparse, interpretable model: one weight per key value, with small weights regularized to zero."""
    project = Project(spark, data_dir)
    model = stored.online_model(project, online)
    return model.learner.key_weights(project.sales, model.state)


def online_forecast(
    spark: SparkSession, data_dir: str, online: OnlineSpec = OnlineSpec()
) -> DataFrame:
    """Train the online model, report its holdout error for each epoch, and forecast every request."""
    project = Project(spark, data_dir)
    model = stored.online_model(project, online)
    folder = project.output("online_forecast")
    scored = model.learner.forecast(project.requests, model.state).select(
        "id", "demand"
    )
    forecast, reports = run_concurrently(
        spark,
        [
            partial(materialize, scored),
            partial(model.learner.evaluate, project.sales, model.states),
        ],
    )
    folder.write_json("epochs.json", [report._asdict() for report in reports])
    publish_forecast(forecast, project.requests, folder / "forecast", decimals=3)
    return forecast


def online_caught_up_forecast(
    spark: SparkSession, data_dir: str, online: OnlineSpec = OnlineSpec()
) -> DataFrame:
    """Resume training the stored online model on its holdout weeks, then forecast every request.

    Those weeks are the most predictive of the forecast period, and a warm start is much cheaper than retraining.
    """
    project = Project(spark, data_dir)
    model = stored.online_model(project, online)
    holdout_sales = project.sales.filter(
        time_holdout_condition(model.learner.holdout_week)
    )
    folder = project.stored(
        "online_caught_up", stored.SALES_INPUTS, model.learner, online.epochs
    )
    learner = replace(model.learner, holdout_week=0)
    [state] = learner.train(holdout_sales, 1, folder, start=model.state)
    forecast = materialize(
        learner.forecast(project.requests, state).select("id", "demand")
    )
    publish_forecast(
        forecast,
        project.requests,
        project.output("online_caught_up_forecast"),
        decimals=3,
    )
    return forecast


def score_from_state(
    project: Project, state: DataFrame, learner: OnlineLearner
) -> DataFrame:
    """Store a pretrained model state, and score all requests from the stored copy without further training."""
    stored_state = project.output("given_online_state").write(
        state.selectExpr("int(slot) AS slot", "z", "n")
    )
    return learner.forecast(project.requests, stored_state, decimals=None)
