"""Train/test splitting for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
TEST = "test"

_HOLDOUT_MODULUS = 5


def holdout_split(id_column: str) -> Column:
    """Deterministically label IDs divisible by five as ``test`` and the rest as ``train``."""
    return when(col(id_column) % _HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
