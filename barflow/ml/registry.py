"""Model registry backed by a Parquet table with one row per model (scaler and tree ensemble)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.times import month_of, utc_now
from barflow.ml.ensemble import Ensemble
from barflow.operators.sequences import top_per_group
from barflow.sources import paths
from barflow.sources.tables import append_writer, empty_dataframe, read_parquet

POOLED = "all"
MONTH_PREFIX = "month:"
SYMBOL_PREFIX = "symbol:"

SCHEMA = (
    f"scope string, {schemas.SAVED_MODEL_SCHEMA}, trees int, max_depth int, step double, train_rows bigint, "
    "importances array<double>, rmse double, examples_digest string"
)


def pooled_scope() -> Column:
    """Return the scope of a model shared by all symbols. A plain literal would turn joins on it into cross joins."""
    return F.when(F.col("symbol").isNotNull(), POOLED)


def month_scope(ts: Column | str = "ts", months_back: int = 0) -> Column:
    """Return the scope of a monthly model, identified by the first day of the month."""
    return F.concat(
        F.lit(MONTH_PREFIX), F.add_months(month_of(ts), -months_back).cast("string")
    )


def month_of_scope() -> Column:
    return F.substr("scope", F.lit(len(MONTH_PREFIX) + 1)).cast("date")


def symbol_scope() -> Column:
    return F.concat(F.lit(SYMBOL_PREFIX), "symbol")


class ModelError(LookupError):
    """Raised when a required model is missing or expects different inputs than the job provides."""


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned model store. A model's `scope` identifies what it applies to: all data, one symbol or one month.

    The highest `model_id` in a scope is the active version. Publishing is append-only, so a running job never sees a
    partially replaced model. Tables with only the `schemas.SAVED_MODEL_SCHEMA` columns can also be read.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        if not paths.exists(self.spark, self.path):
            return empty_dataframe(self.spark, SCHEMA)
        return read_parquet(self.spark, self.path, SCHEMA)

    def versions(self, scope: str = POOLED) -> DataFrame:
        in_scope = F.col("scope") == scope
        return self.read().filter(
            in_scope | F.col("scope").isNull() if scope == POOLED else in_scope
        )

    def in_service(self) -> DataFrame:
        return top_per_group(
            self.read(), ["scope"], [F.desc("model_id")], 1, "age"
        ).drop("age")

    def versions_taking(self, inputs: int) -> DataFrame:
        """Return all pooled models, for jobs that switch between them. There may be none, but the table must exist."""
        if not paths.exists(self.spark, self.path):
            raise ModelError(f"There is no table of models at {self.path}.")
        if (
            incompatible := self.versions()
            .filter(F.size("centers") != inputs)
            .select("model_id")
            .first()
        ):
            raise ModelError(
                f"Model {incompatible.model_id} in {self.path} does not take {inputs} inputs."
            )
        return self.versions()

    def load(self, scope: str = POOLED, inputs: int = schemas.LOOKBACK) -> Ensemble:
        """Load the active model for `scope`. It must exist and expect exactly `inputs` features."""
        latest = self.versions(scope).orderBy(F.desc("model_id")).limit(1).toArrow()
        if not latest.num_rows:
            raise ModelError(f"{self.path} holds no model for scope {scope!r}.")
        model = Ensemble.from_record(latest.to_struct_array()[0])
        if len(model.centers) != inputs:
            raise ModelError(
                f"The model in service in {self.path} takes {len(model.centers)} inputs, not {inputs}."
            )
        return model

    def publish(self, models: DataFrame) -> DataFrame:
        """Publish `models`, one per scope, as the active versions under a new id and return the saved rows."""
        model_id = (self.read().agg(F.max("model_id")).first()[0] or 0) + 1
        versioned_df = models.withColumns(
            {"model_id": F.lit(model_id).cast("bigint"), "saved_at": utc_now()}
        )
        empty_df = empty_dataframe(self.spark, SCHEMA)
        aligned_df = empty_df.unionByName(
            versioned_df, allowMissingColumns=True
        ).select(empty_df.columns)
        append_writer(aligned_df.sortWithinPartitions("scope")).parquet(self.path)
        return self.read().filter(F.col("model_id") == model_id)
