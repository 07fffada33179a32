"""Shared constants and default parameters for the forecasting service."""

from datetime import date, datetime, timezone

PORTFOLIO = "portfolio_id"
REQUEST = "request_id"

# The five OHLCV measures of a daily bar, as they appear in feature names and in table columns.
MEASURES = ("Open", "High", "Low", "Close", "Volume")
MEASURE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")

# A portfolio's symbols in slot order. Do not reorder: saved seeds reference lags by index.
SLOT_COLUMNS = ("index_1", "target_symbol", "index_2", "index_3", "index_4")
TARGET_SLOT = SLOT_COLUMNS.index("target_symbol")

# A lag of k rows has index 15 * slot + 3 * measure + k - 1.
LAG_DEPTH = 3
LAG_COUNT = len(SLOT_COLUMNS) * len(MEASURES) * LAG_DEPTH

# Date and label column names in manifests and exported files.
DATE_NAME = "FECHA"
LABEL_NAME = "Target"

# Earliest trade date included in a panel.
HISTORY_START = date(2022, 1, 1)

# Feature search: the number of triples to sample and the score a candidate must exceed.
SEED_COUNT = 50_000
SCORE_PLACES = 4
SCORE_THRESHOLD = 0.11

# Validation: the earliest fraction of rows is the training set, split into contiguous folds.
TRAIN_FRACTION = 0.9
FOLD_COUNT = 4

# The production model uses the top MODEL_INPUTS features. Grid search tries every feature count
# up to GRID_INPUTS at each inverse regularisation strength C.
MODEL_INPUTS = 168
PRODUCTION_C = 0.001
GRID_INPUTS = 267
GRID_C = (0.0001, 0.001, 0.01, 0.1, 1.0)

# Correlations this close are tied: linear transforms of a feature differ by rounding error.
TIE_TOLERANCE = 1e-12

# Features with a pairwise correlation above this threshold are considered redundant.
REDUNDANCY_THRESHOLD = 0.95

# Lookback window for reports, in calendar days.
TRAILING_DAYS = 30

# Defaults for the run date and the timestamp of the previous load.
DEFAULT_AS_OF = date(2024, 2, 29)
DEFAULT_CUTOFF = datetime(2024, 2, 1, tzinfo=timezone.utc)
