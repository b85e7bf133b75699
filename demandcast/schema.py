"""The data model: column groups, table schemas and the forecast calendar."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FIVE_KEYS = ("depot_id", "channel_id", "route_id", "client_id", "product_id")
PAIR_KEYS = ("product_id", "client_id")
CELL_KEYS = (*PAIR_KEYS, "week")

PRODUCT_FEATURES = ("price", "weight", "pieces", "weight_per_piece")

# Model features, in the order used by feature vectors, PCA loadings and feature tables.
FEATURES = (
    "client_count",
    "lag1",
    "lag2",
    "lag3",
    "lag4",
    "sum_of_lag_features",
    "sum_of_prior_demand",
    "mean_of_prior_demand",
    "product_client_pairs_freq",
    *PRODUCT_FEATURES,
)

# Alternative feature set that adds the key columns as numeric features and excludes price.
FEATURES_WITH_KEYS = (*FIVE_KEYS, *(name for name in FEATURES if name != "price"))

_WEEK_AND_KEYS = [
    StructField("week", IntegerType()),
    *(StructField(key, LongType()) for key in FIVE_KEYS),
]

MEASURES_SCHEMA = StructType(
    [
        StructField("units_sold", IntegerType()),
        StructField("sales_amount", DoubleType()),
        StructField("units_returned", IntegerType()),
        StructField("returns_amount", DoubleType()),
        StructField("demand", DoubleType()),
    ]
)
HISTORY_SCHEMA = StructType(
    [StructField("row_id", LongType()), *_WEEK_AND_KEYS, *MEASURES_SCHEMA]
)
REQUESTS_SCHEMA = StructType([StructField("id", LongType()), *_WEEK_AND_KEYS])
PRODUCTS_SCHEMA = StructType(
    [StructField("product_id", LongType()), StructField("product_name", StringType())]
)
DEPOTS_SCHEMA = StructType(
    [
        StructField("depot_id", LongType()),
        StructField("town", StringType()),
        StructField("province", StringType()),
    ]
)
CSV_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

INPUT_TABLES = {
    "sales_history": HISTORY_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "product_catalog": PRODUCTS_SCHEMA,
    "depot_towns": DEPOTS_SCHEMA,
    "history_csv_lines": CSV_LINES_SCHEMA,
    "request_csv_lines": CSV_LINES_SCHEMA,
}


@dataclass(frozen=True)
class Calendar:
    """The training and forecast weeks of one cycle, relative to the last week with observed sales."""

    last_week: int = 9
    training_span: int = 3
    horizon: int = 2

    def __post_init__(self) -> None:
        if self.training_span < 1 or self.horizon < 1:
            raise ValueError(
                "A forecasting cycle needs at least one week to train on and one to forecast."
            )

    @property
    def training_weeks(self) -> tuple[int, ...]:
        """The weeks whose sales are used to train the tree models."""
        return tuple(range(self.last_week - self.training_span + 1, self.last_week + 1))

    @property
    def forecast_weeks(self) -> tuple[int, ...]:
        """The weeks to forecast, in ascending order."""
        return tuple(range(self.last_week + 1, self.last_week + self.horizon + 1))
