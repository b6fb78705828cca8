"""Column groups, constants and schemas for all input and output tables."""

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
FEATURE_COLUMNS = ("price_avg", "price_change", "moving_avg", "volatility")
LABEL_COLUMN = "future_close"
FEATURE_VALUE_COLUMNS = (*OHLCV_COLUMNS, *FEATURE_COLUMNS, LABEL_COLUMN)

UNKEYED = "UNKEYED"  # placeholder symbol for messages without a key
REAL, PRED = "real", "pred"  # the two served series
LOOKBACK = 32  # number of closes in the live model's input window
HORIZON_SECONDS = 60  # forecast horizon
BATCH_ROWS = 1440  # bars per envelope: one day of minute bars
MAX_RECENT_POINTS = 100  # points per series on the dashboard


def _double_fields(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


BAR_SCHEMA = f"symbol string, ts timestamp_ntz, {_double_fields(*OHLCV_COLUMNS)}"
DELIVERED_BAR_SCHEMA = f"{BAR_SCHEMA}, landed_at timestamp_ntz"

DAY_BAR_SCHEMA = (
    f"symbol string, day date, ts timestamp_ntz, {_double_fields(*OHLCV_COLUMNS)}"
)
LANDED_BAR_SCHEMA = f"{DAY_BAR_SCHEMA}, landed_at timestamp_ntz"
RAW_ROW_SCHEMA = (
    f"{DAY_BAR_SCHEMA}, seq bigint"  # seq identifies the bar's source envelope, if any
)
COMPACTED_BAR_SCHEMA = f"{DAY_BAR_SCHEMA}, file_day date"
FEATURE_ROW_SCHEMA = (
    f"{DAY_BAR_SCHEMA}, {_double_fields(*FEATURE_COLUMNS, LABEL_COLUMN)}"
)

MESSAGE_SCHEMA = "seq bigint, symbol string, payload string, arrived_at timestamp_ntz"
TICK_SCHEMA = "seq bigint, symbol string, ts timestamp_ntz, close double, arrived_at timestamp_ntz"
LAKE_LINE_SCHEMA = "file_path string, line_no bigint, line_text string"

PUT_SCHEMA = "seq bigint, series string, symbol string, ts timestamp_ntz, close double, written_at timestamp_ntz"
POINT_SCHEMA = (
    "series string, symbol string, ts timestamp_ntz, close double, seq bigint"
)
CELL_SCHEMA = (
    "row_key string, series string, qualifier string, put_seq bigint, cell_value binary"
)

TREE_NODES_TYPE = "array<struct<tree_no int, node_no int, feature int, threshold double, below int, above int, leaf double>>"
ENSEMBLE_SCHEMA = f"centers array<double>, scales array<double>, base_score double, nodes {TREE_NODES_TYPE}"
SAVED_MODEL_SCHEMA = f"model_id bigint, saved_at timestamp_ntz, {ENSEMBLE_SCHEMA}"
