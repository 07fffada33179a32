"""Input tables, always read with explicit schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from closecast.sources.folders import Folder

MEASURE_FIELDS = "open_price double, high_price double, low_price double, close_price double, volume double"

SCHEMAS = {
    "daily_bars": (
        "bar_id bigint, fetch_id bigint, symbol string, bar_ts timestamp, time_zone string, "
        f"{MEASURE_FIELDS}, fetched_at timestamp"
    ),
    "portfolios": (
        "portfolio_id bigint, portfolio_name string, target_symbol string, "
        "index_1 string, index_2 string, index_3 string, index_4 string"
    ),
    "training_requests": "request_id bigint, portfolio_id bigint, as_of date",
    "saved_scalers": (
        "portfolio_id bigint, feature string, n_rows bigint, mean_value double, scale_value double"
    ),
    "saved_manifests": "portfolio_id bigint, ordinal int, feature string",
    "saved_models": (
        "portfolio_id bigint, trained_on date, features array<string>, "
        "coefficients array<double>, intercept double, train_rows bigint, total_rows bigint"
    ),
    "staged_files": (
        "file_id bigint, portfolio_id bigint, file_kind string, staged_at timestamp, "
        "csv_text string"
    ),
}

# Reader options for CSV inputs, which have a header row and timestamps with UTC offsets.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "nanValue": "nan",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


class Inputs:
    """The tables in an input folder, each a Parquet file or folder named ``<table>.parquet``.

    A table without array columns may instead be ``<table>.csv``, with its columns in schema order.
    Tables are loaded lazily, so only those a job reads need to exist. Passing a DataFrame as a
    keyword argument overrides the table of that name.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"Not input tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        vars(self).update(tables)

    @cached_property
    def daily_bars(self) -> DataFrame:
        """Raw downloaded bars, including all duplicates and versions."""
        return self._read("daily_bars")

    @cached_property
    def portfolios(self) -> DataFrame:
        """Portfolio definitions, each with one target stock and four related indices."""
        return self._read("portfolios")

    @cached_property
    def training_requests(self) -> DataFrame:
        """User-submitted training requests, each with its own as-of date."""
        return self._read("training_requests")

    @cached_property
    def saved_scalers(self) -> DataFrame:
        """The production scaler's mean and scale for each portfolio and lag."""
        return self._read("saved_scalers")

    @cached_property
    def saved_manifests(self) -> DataFrame:
        """The ordered column names of each portfolio's model table."""
        return self._read("saved_manifests")

    @cached_property
    def saved_models(self) -> DataFrame:
        """The production logistic regression model for each portfolio."""
        return self._read("saved_models")

    @cached_property
    def staged_files(self) -> DataFrame:
        """CSV files staged for loading, with one complete file per row."""
        return self._read("staged_files")

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        file_format, options = self._format(table)
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **options
        )
        # The file source accepts a single file only as a glob pattern, hence the braces.
        return reader.load(
            f"{self.folder}/{{{table}.{file_format}}}", file_format, SCHEMAS[table]
        )

    def _read(self, table: str) -> DataFrame:
        file_format, options = self._format(table)
        path = f"{self.folder}/{table}.{file_format}"
        return self.spark.read.load(path, file_format, SCHEMAS[table], **options)

    def _format(self, table: str) -> tuple[str, dict]:
        if self.folder is None:
            raise ValueError(f"Neither a folder nor a DataFrame was given for {table}.")
        folder = Folder(self.spark, self.folder)
        for file_format, options in (("parquet", {}), ("csv", CSV_OPTIONS)):
            if folder.contains(f"{table}.{file_format}"):
                return file_format, options
        raise FileNotFoundError(
            f"{self.folder} has neither {table}.parquet nor {table}.csv."
        )
