"""The pipeline of derived tables shared by most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from closecast.operators import features, manifests, scaling
from closecast.operators.bars import current_bars
from closecast.operators.lags import add_lags_and_label
from closecast.operators.panel import (
    align_bars,
    select_target_prices,
    prune_unused_symbols,
)
from closecast.operators.partitioning import sort_merge_join
from closecast.operators.scoring import score
from closecast.settings import HISTORY_START, PORTFOLIO
from closecast.sources.inputs import Inputs
from closecast.sources.outputs import Outputs
from closecast.sources.tables import ARTIFACTS


class Market(Inputs):
    """Lazy views over the input tables, from raw downloads to scored rows. No data is cached.

    Assigning a DataFrame to a view overrides it for all downstream views not yet accessed.
    """

    @classmethod
    def in_service(cls, input_dir: str | None, outputs: Outputs) -> "Market":
        """Create a Market using the published artifacts, falling back to the input folder's."""
        published = {
            table.name: outputs.read(table) for table in ARTIFACTS if outputs.has(table)
        }
        return cls(outputs.spark, input_dir, **published)

    @cached_property
    def bars(self) -> DataFrame:
        """Current bars from ``HISTORY_START`` onward. Unused symbols may be pruned."""
        return current_bars(
            prune_unused_symbols(self.daily_bars, self.portfolios), HISTORY_START
        )

    @cached_property
    def panel(self) -> DataFrame:
        """Each portfolio's 25 measures on the dates common to all of its symbols."""
        return align_bars(self.bars, self.portfolios)

    @cached_property
    def prices(self) -> DataFrame:
        """The price table: each target symbol's measures on its portfolio's aligned dates."""
        return select_target_prices(
            align_bars(self.bars, self.portfolios, target_only=True)
        )

    @cached_property
    def lagged(self) -> DataFrame:
        """Panel rows with their lag features and label."""
        return add_lags_and_label(self.panel)

    @cached_property
    def scalers(self) -> DataFrame:
        """The saved scalers, with lag indices."""
        return scaling.with_lag_number(self.saved_scalers, self.portfolios)

    @cached_property
    def scaled(self) -> DataFrame:
        """Lagged rows with their lags scaled by the saved scalers."""
        return scaling.scale_lags(self.lagged, self.scalers)

    @cached_property
    def manifested(self) -> DataFrame:
        """Scaled rows, filtered to portfolios that have a manifest."""
        return sort_merge_join(
            self.scaled, self.saved_manifests.select(PORTFOLIO).distinct()
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Saved manifest entries with their feature names resolved."""
        return manifests.resolve_manifests(self.saved_manifests, self.portfolios)

    @cached_property
    def lists(self) -> DataFrame:
        """Manifest entries collected into one row of arrays per portfolio."""
        return manifests.collect_feature_lists(self.entries)

    @cached_property
    def replayed(self) -> DataFrame:
        """Scaled rows with all manifest features computed, including incomplete rows."""
        return features.compute_features(self.scaled, self.lists)

    @cached_property
    def model_rows(self) -> DataFrame:
        """The model table."""
        return features.build_model_table(self.replayed)

    @cached_property
    def complete(self) -> DataFrame:
        """Scaled rows that qualify for the model table, without building its feature arrays."""
        return features.filter_complete_rows(self.scaled, self.lists)

    @cached_property
    def model_dates(self) -> DataFrame:
        """The model table's dates, row numbers and labels."""
        return features.add_row_numbers(self.complete.drop("scaled_lags"))

    @cached_property
    def scores(self) -> DataFrame:
        """Model table rows scored by the saved models, with row numbers."""
        return features.add_row_numbers(
            score(self.scaled, self.lists, self.saved_models)
        )
