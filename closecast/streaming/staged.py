"""Streaming ingestion of staged price files."""

from pyspark.sql import DataFrame, SparkSession

from closecast.operators.staged import PRICE
from closecast.plans.staged.loads import load_files
from closecast.sources import tables
from closecast.sources.inputs import Inputs
from closecast.sources.outputs import Outputs
from closecast.streaming.runner import Pace, follow


def stream_staged_price_loads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load price files as they are staged. A newer valid file replaces its portfolio's rows."""
    outputs = Outputs(spark, output_dir)

    def process_batch(files_df: DataFrame) -> None:
        load_files(outputs, files_df, PRICE)

    follow(
        Inputs(spark, input_dir),
        "staged_files",
        outputs,
        "stream_price_loads",
        process_batch,
        pace,
    )
    return outputs.read(tables.LOADED_PRICE_TABLE)
