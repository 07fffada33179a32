"""Load staged CSV files. The latest valid file overwrites all rows for its portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.operators import staged
from closecast.operators.staged import MODEL, PRICE
from closecast.sources import tables
from closecast.sources.folders import materialize, staging_folder
from closecast.sources.inputs import Inputs
from closecast.sources.outputs import Outputs

LOADED_TABLES = {PRICE: tables.LOADED_PRICE_TABLE, MODEL: tables.LOADED_MODEL_TABLE}


def validate_staged_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the loads: report each file's validity, rejection reason and selection for loading."""
    inputs = Inputs(spark, input_dir)
    validation_results = staged.check_files(
        staged.distinct_files(inputs.staged_files), inputs.saved_manifests
    )
    return staged.mark_winners(materialize(validation_results)).drop("staged_at")


def load_files(
    outputs: Outputs,
    staged_files: DataFrame,
    kind: str,
    manifests: DataFrame | None = None,
) -> None:
    """Load files of the given kind and quarantine rejected files in a single commit.

    Each portfolio's last loaded file is tracked, so duplicate and older files are no-ops, even
    after a header-only file has deleted all of the portfolio's rows.
    """
    files = staged.distinct_files(staged_files.filter(F.col("file_kind") == kind))
    with staging_folder(outputs.spark) as staging, outputs.commit():
        validation_results = materialize(staged.check_files(files, manifests), staging)
        outputs.upsert(
            tables.QUARANTINED_FILES, staged.rejected_files(files, validation_results)
        )
        loaded_files = outputs.read(tables.LOADED_FILES)
        files_to_load = staged.newer_than_loaded(
            staged.winning_files(validation_results), loaded_files
        )
        records = staged.typed_records(
            files.join(files_to_load, "file_id", "left_semi"), kind
        )
        outputs.upsert(LOADED_TABLES[kind], records, remove=F.col("record_no") == 0)
        outputs.upsert(tables.LOADED_FILES, files_to_load)


def load_staged_price_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load price files (a date and five measures per record) and return the stored table."""
    outputs = Outputs(spark, output_dir)
    load_files(outputs, Inputs(spark, input_dir).staged_files, PRICE)
    return outputs.read(tables.LOADED_PRICE_TABLE)


def load_staged_model_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load model files whose column count matches their manifest and return the stored table."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    load_files(outputs, inputs.staged_files, MODEL, inputs.saved_manifests)
    return outputs.read(tables.LOADED_MODEL_TABLE)
