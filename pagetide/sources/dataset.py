"""Reader for a directory of input tables, each stored as ``<name>.parquet`` (a single file or a directory)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators.dimensions import StarSchema
from pagetide.operators.tuning import repartition_small_scan
from pagetide.schemas import INPUT_SCHEMAS
from pagetide.sources.files import stream_files


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        # The streaming file source accepts a directory or glob but not a single file, so pass the name as a glob.
        return stream_files(
            self.spark, f"{self.folder}/{{{name}.parquet}}", INPUT_SCHEMAS[name]
        )

    def responses(self) -> DataFrame:
        return repartition_small_scan(self.table("api_responses"), "response_id")

    def star(self) -> StarSchema:
        return StarSchema(
            self.table("fact_views"), self.table("dim_page"), self.table("dim_project")
        )
