"""Connectors for external stores with a Spark data source, such as a search index backing a dashboard."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuerec.sources.inputs import DOCUMENT_FIELDS
from venuerec.sources.tables import Table, resolve_current_paths


@dataclass(frozen=True)
class Connector:
    """A data source's `format` and options. Its package must be on Spark's classpath."""

    format: str
    options: Mapping[str, str]

    def append(self, df: DataFrame) -> None:
        if "path" in self.options:
            Table(df.sparkSession, self.options["path"]).append(
                df, write=self._write_files
            )
        else:
            df.write.format(self.format).options(**self.options).mode("append").save()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the store's contents with the DataFrame, even if it is empty.

        A store with a `path` is managed as a `Table`, so that pre-existing files are not deleted.
        """
        if "path" in self.options:
            Table(df.sparkSession, self.options["path"]).replace(
                df, write=self._write_files
            )
        else:
            df.write.format(self.format).options(**self.options).mode(
                "overwrite"
            ).save()

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        options = dict(self.options)
        paths = (
            resolve_current_paths(spark, options.pop("path"))
            if "path" in options
            else None
        )
        return spark.read.load(paths, self.format, schema, **options)

    def read_documents(self, spark: SparkSession) -> DataFrame:
        """Read the store's records as raw index documents, with fields cast to string and missing fields as null.

        Documents get negative IDs to avoid collisions with Kafka message IDs.
        """
        records = self.read(spark)
        source_cols = {
            name.lower(): records[name]
            for name in records.columns
            if name.lower() in DOCUMENT_FIELDS
        }
        fields = (
            source_cols.get(field, F.lit(None)).cast("string").alias(field)
            for field in DOCUMENT_FIELDS
        )
        return records.select(
            (-1 - F.monotonically_increasing_id()).alias("doc_id"), *fields
        )

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.format(self.format).options(**{**self.options, "path": path}).save()
