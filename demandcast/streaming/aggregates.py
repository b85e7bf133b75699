"""Streaming aggregates for prices, town counts and baseline means, with no cutoff for late-arriving sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.operators.baseline import compute_level_means
from demandcast.operators.dimensions import (
    count_depot_sales,
    mean_prices,
    compute_town_activity,
)
from demandcast.schema import FIVE_KEYS
from demandcast.sources.folder import Folder
from demandcast.sources.partitioned import UpsertTable
from demandcast.streaming.job import StreamJob, upserting


def track_prices(sales: DataFrame, folder: Folder) -> StreamJob:
    """Maintain the mean unit price of each product."""
    return upserting(mean_prices(sales), ["product_id"], folder)


def track_level_means(sales: DataFrame, folder: Folder) -> StreamJob:
    """Maintain the baseline's mean demand at all three match levels."""
    return upserting(compute_level_means(sales), ["match_level", *FIVE_KEYS], folder)


def track_activity(sales: DataFrame, folder: Folder, depots: DataFrame) -> StreamJob:
    """Maintain each depot's town count. ``depots`` is the static dimension table mapping depots to ``town_id``.

    Each micro-batch is aggregated by depot before joining ``depots``, and its counts are added to the running totals.
    """
    activity = UpsertTable(folder / "table", ("depot_id",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = compute_town_activity(count_depot_sales(batch_df), depots)
        if batch_id > 0:
            previous_counts = activity.read(batch_id - 1).selectExpr(
                "depot_id", "client_count AS before"
            )
            total_expr = "client_count + coalesce(before, 0) AS client_count"
            counts = counts.join(previous_counts, "depot_id", "left").selectExpr(
                "depot_id", "town_id", total_expr
            )
        activity.upsert(counts, batch_id)

    return StreamJob(sales.select("depot_id"), process_batch, activity.read, folder)
