"""Store model training, tuning and inference, using full-scale settings by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY
from shelfcast.config import DEFAULT_CONFIG
from shelfcast.models import scoring
from shelfcast.models.settings import (
    DEFAULT_BOOSTING_SETTINGS,
    DEFAULT_SEARCH_SPACE,
    BoostingSettings,
    SearchSpace,
)
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.prices import build_weekly_price_features
from shelfcast.queries.common import (
    load_feature_grid,
    create_work_folder,
    compute_weights_and_scales,
)
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RetailTables

TUNING_STORE = "CA_1"

_FIT_SIZE_COLUMNS = ["store_id", "n_train", "n_valid"]
_FIT_ERROR_COLUMNS = ["valid_rmse", "mean_rmse"]
_VALIDATION_SCHEMA = (
    "store_id string, item_id string, d int, trial_id int, learning_rate double, rounds int, "
    "sales int, baseline double, forecast double"
)
