"""Definitions of the tables and file sets that jobs write to their output folders."""

from dataclasses import replace

from closecast.settings import PORTFOLIO, REQUEST
from closecast.sources.inputs import MEASURE_FIELDS, SCHEMAS
from closecast.sources.outputs import Table

_BAR_FIELDS = f"symbol string, trade_date date, fetched_at timestamp, bar_id bigint, {MEASURE_FIELDS}"
_BAR_KEY = ("symbol", "trade_date")
_BAR_SORT_ORDER = ("year(trade_date)", *_BAR_KEY)
_ROW_KEY_FIELDS = "portfolio_id bigint, trade_date date"
_ROW_KEY = (PORTFOLIO, "trade_date")
_MODEL_VALUE_FIELDS = "target bigint, features array<double>"
_LOADED_ROW_FIELDS = (
    "portfolio_id bigint, record_no bigint, file_id bigint, trade_date date"
)
_SCALER_FIELDS = (
    "lag_no int, feature string, n_rows bigint, mean_value double, scale_value double"
)
_WEIGHT_FIELDS = "features array<string>, coefficients array<double>, intercept double"
_MODEL_FIELDS = (
    f"train_rows bigint, total_rows bigint, {_WEIGHT_FIELDS}, objective double, mean_accuracy double, "
    "std_accuracy double, train_accuracy double, test_accuracy double"
)

# Bars. The first two are the same table: a full ingest adds a versions column that merges ignore.
CURRENT_BARS = Table("current_bars", _BAR_FIELDS, _BAR_KEY, _BAR_SORT_ORDER)
BARS_WITH_VERSION_COUNTS = Table(
    CURRENT_BARS.name, f"{_BAR_FIELDS}, versions bigint", _BAR_KEY, _BAR_SORT_ORDER
)
BAR_CHANGES = Table("last_bar_changes", f"{_BAR_FIELDS}, action string", _BAR_KEY)
QUARANTINED_BARS = Table(
    "quarantined_bars", f"{SCHEMAS['daily_bars']}, reason string", ("bar_id",)
)

# Refresh outputs. Late-arriving bars shift row numbers, so only a full rebuild stores them.
REJECTED_PORTFOLIOS = Table(
    "rejected_portfolios",
    "portfolio_id bigint, symbols array<string>, reason string",
    (PORTFOLIO,),
)
PRICE_TABLE = Table("price_table", f"{_ROW_KEY_FIELDS}, {MEASURE_FIELDS}", _ROW_KEY)
MODEL_TABLE = Table(
    "model_table", f"{_ROW_KEY_FIELDS}, {_MODEL_VALUE_FIELDS}", _ROW_KEY, bucketed=True
)
NUMBERED_MODEL_TABLE = replace(
    MODEL_TABLE, schema=f"{_ROW_KEY_FIELDS}, row_no bigint, {_MODEL_VALUE_FIELDS}"
)
MODEL_COLUMNS = Table(
    "model_table_columns",
    "portfolio_id bigint, feature_names array<string>",
    (PORTFOLIO,),
)
MODEL_TABLE_CHANGES = Table(
    "last_model_table_changes",
    f"{_ROW_KEY_FIELDS}, action string, {_MODEL_VALUE_FIELDS}",
    _ROW_KEY,
)

# Staged file load outputs. Dates may be duplicated, so an upsert replaces the entire portfolio.
LOADED_PRICE_TABLE = Table(
    "loaded_price_table", f"{_LOADED_ROW_FIELDS}, {MEASURE_FIELDS}", (PORTFOLIO,)
)
LOADED_MODEL_TABLE = Table(
    "loaded_model_table", f"{_LOADED_ROW_FIELDS}, {_MODEL_VALUE_FIELDS}", (PORTFOLIO,)
)
LOADED_FILES = Table(
    "loaded_files",
    "portfolio_id bigint, file_kind string, staged_at timestamp, file_id bigint",
    (PORTFOLIO, "file_kind"),
)
QUARANTINED_FILES = Table(
    "quarantined_files", f"{SCHEMAS['staged_files']}, reason string", ("file_id",)
)

# Serving artifacts, with the same schemas as the inputs they supersede.
SERVING_SCALERS = Table("saved_scalers", SCHEMAS["saved_scalers"], (PORTFOLIO,))
SERVING_MANIFESTS = Table("saved_manifests", SCHEMAS["saved_manifests"], (PORTFOLIO,))
SERVING_MODELS = Table("saved_models", SCHEMAS["saved_models"], (PORTFOLIO,))
ARTIFACTS = (SERVING_SCALERS, SERVING_MANIFESTS, SERVING_MODELS)
PUBLICATIONS = Table(
    "publications",
    "portfolio_id bigint, request_id bigint, configuration string",
    (PORTFOLIO,),
)

# Artifacts fitted per portfolio, or pooled across all portfolios.
FITTED_SCALERS = Table(
    "fitted_scalers", f"portfolio_id bigint, {_SCALER_FIELDS}", (PORTFOLIO,)
)
FITTED_MODELS = Table(
    "fitted_models", f"portfolio_id bigint, {_MODEL_FIELDS}", (PORTFOLIO,)
)
POOLED_MODEL = Table(
    "pooled_model",
    f"train_rows bigint, test_rows bigint, {_WEIGHT_FIELDS}, objective double, "
    "train_accuracy double, test_accuracy double",
    (),
)

# Artifacts per training request.
REQUEST_ROWS = Table(
    "request_rows",
    "request_id bigint, trade_date date, measured boolean, target bigint, "
    "scaled_lags array<double>",
    (REQUEST,),
    order=(REQUEST,),
)
REQUEST_SCALERS = Table(
    "request_scalers", f"request_id bigint, {_SCALER_FIELDS}", (REQUEST,)
)
REQUEST_FEATURES = Table(
    "request_features",
    "request_id bigint, ordinal int, feature string, seed int, formula int, inputs string, "
    "score double",
    (REQUEST,),
)
REQUEST_MANIFESTS = Table(
    "request_manifests",
    "request_id bigint, ordinal int, feature string",
    (REQUEST,),
    (REQUEST,),
)
REQUEST_MODELS = Table(
    "request_models",
    f"request_id bigint, status string, kept_features int, {_MODEL_FIELDS}",
    (REQUEST,),
)
GRID_METRICS = Table(
    "grid_metrics",
    "request_id bigint, config_id int, hyperparameters string, num_features int, status string, "
    "mean_accuracy double, std_accuracy double, train_accuracy double, test_accuracy double",
    (REQUEST,),
)

# Tables maintained by streaming jobs, in addition to the bars, price table and model table.
SCORES = Table(
    "scores",
    f"{_ROW_KEY_FIELDS}, trained_on date, target bigint, probability double, predicted bigint",
    _ROW_KEY,
)
LIVE_MODEL_ROWS = Table("live_model_rows", MODEL_TABLE.schema, _ROW_KEY, bucketed=True)
TRAILING_STATISTICS = Table(
    "trailing_statistics",
    "portfolio_id bigint, as_of date, n_rows bigint, "
    "avg_open double, avg_high double, avg_low double, avg_close double, avg_volume double, "
    "std_open double, std_high double, std_low double, std_close double, std_volume double",
    (PORTFOLIO,),
)
LATEST_FORECASTS = Table(
    "latest_forecasts",
    "portfolio_id bigint, forecast_date date, probability double, predicted bigint",
    (PORTFOLIO,),
)
LIVE_ACCURACY = Table(
    "live_accuracy",
    "portfolio_id bigint, n_rows bigint, right_rows bigint, accuracy double, last_date date",
    (PORTFOLIO,),
)
ONLINE_MODELS = Table(
    "online_models",
    f"portfolio_id bigint, updates bigint, last_date date, {_WEIGHT_FIELDS}, "
    "online_accuracy double, frozen_accuracy double",
    (PORTFOLIO,),
)

# Sets of CSV files, one file per portfolio or request.
MODEL_TABLE_FILES = "model_table_csv"
MATRIX_FILES = "correlation_matrix_csv"
REQUEST_MATRIX_FILES = "request_correlation_matrix_csv"
GRID_METRICS_FILES = "grid_metrics_csv"
