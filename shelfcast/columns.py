"""Column name groups shared across jobs."""

SERIES_KEY = ["store_id", "item_id"]
DAY_KEY = [*SERIES_KEY, "d"]
WEEK_KEY = [*SERIES_KEY, "wm_yr_wk"]
NODE_KEY = ["place_level", "product_level", "place", "product"]

ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
PRODUCT_COLUMNS = ["item_id", "dept_id", "cat_id"]
EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]

# The calendar column that flags each state's SNAP (food benefit) days.
SNAP_COLUMNS_BY_STATE = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}

# Feature columns by group, each listed in model input order.
PRODUCT_CODES = [f"{name}_code" for name in PRODUCT_COLUMNS]
PRICE_STATISTICS = [
    "price_max",
    "price_min",
    "price_std",
    "price_mean",
    "price_norm",
    "price_nunique",
]
PRICE_MOMENTUM = ["price_momentum", "price_momentum_m", "price_momentum_y"]
PRICE_FEATURES = ["sell_price", *PRICE_STATISTICS, "item_nunique", *PRICE_MOMENTUM]
DATE_PARTS = ["tm_d", "tm_w", "tm_m", "tm_y", "tm_wm", "tm_dw", "tm_w_end"]
CALENDAR_FEATURES = [
    "wday",
    "month",
    "year",
    *(f"{name}_code" for name in EVENT_COLUMNS),
    *SNAP_COLUMNS_BY_STATE.values(),
    *DATE_PARTS,
]
SALES_ENCODINGS = [
    f"enc_{name}_{statistic}"
    for name in ("cat_id", "dept_id", "item_id")
    for statistic in ("mean", "std")
]
WEATHER_FEATURES = ["awnd", "prcp", "tavg"]
