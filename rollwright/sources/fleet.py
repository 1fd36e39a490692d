"""Batch and streaming readers for a fleet's input tables."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollwright.functions.urls import DEFAULT_BASE_URL
from rollwright.sources.folders import Folder
from rollwright.sources.schemas import SCHEMAS, get_column_types, validate_schema

BASE_URL_SETTING = "spark.rollwright.baseUrl"
CHECK_SCHEMAS_SETTING = "spark.rollwright.checkSchemas"
BATCH_BYTES_SETTING = "spark.rollwright.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
# By default, the file source skips new files dated over a week before the latest file, such as restored files.
_MAX_FILE_AGE = "36500d"

_validation_cache: WeakKeyDictionary[SparkContext, set[str]] = WeakKeyDictionary()


class Fleet:
    """A directory of ``<name>.parquet`` tables, each a single file or an optionally partitioned directory.

    Attributes such as ``fleet.hosts`` and ``fleet.responses`` return the tables in ``SCHEMAS`` with their declared
    columns. Each table is validated on its first read in an application, unless ``CHECK_SCHEMAS_SETTING`` is disabled.
    ``base_url`` is the URL that releases are served from.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.base_url = spark.conf.get(BASE_URL_SETTING, DEFAULT_BASE_URL).rstrip("/")
        self._checks_schemas = (
            spark.conf.get(CHECK_SCHEMAS_SETTING, "true").lower() == "true"
        )

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(f"no such table: {table}")
        return self._as_declared(
            table, self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))
        )

    def validate(self, *tables: str) -> None:
        """Raise on a missing column or type mismatch. Otherwise, a missing Parquet column is read as all nulls."""
        for table in tables:
            try:
                validate_schema(
                    table, dict(self.spark.read.parquet(self._path(table)).dtypes)
                )
            except AnalysisException as error:
                if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                    raise

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream, starting with existing files and then picking up new ones."""
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
        )
        # The file source rejects a plain path to a single file, but accepts a glob that matches it.
        is_single_file = Folder(self.spark, self.data_dir).has_file(f"{table}.parquet")
        return self._as_declared(
            table,
            reader.parquet(self._path("{" + table + "}" if is_single_file else table)),
        )

    def _as_declared(self, table: str, df: DataFrame) -> DataFrame:
        """Validate if needed and select only the declared columns, in order, since Spark appends partition columns."""
        if self._checks_schemas and self._path(
            table
        ) not in _validation_cache.setdefault(self.spark.sparkContext, set()):
            self.validate(table)
            _validation_cache[self.spark.sparkContext].add(self._path(table))
        declared_cols = list(get_column_types(table))
        return df if df.columns == declared_cols else df.selectExpr(*declared_cols)

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"
