"""Train/test splits, class balance and standardization.

Splits depend only on the row key and a seed (an md5 of both), so they are the
same under any partitioning, row order or executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Resolution of the hashed split: a key lands in one of this many buckets.
HASH_BUCKETS = 10_000


def hash_bucket(key: Column, seed: int, buckets: int = HASH_BUCKETS) -> Column:
    """Stable bucket in [0, buckets) from md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def random_split(rows: DataFrame, key: str = "rideId", seed: int = 0, test_share: float = 0.25) -> DataFrame:
    """Add ``split``: 'test' for a ``test_share`` of keys, else 'train'."""
    cut = int(round(test_share * HASH_BUCKETS))
    return rows.withColumn("split", F.when(hash_bucket(F.col(key), seed) < cut, "test").otherwise("train"))


def fold_of(key: Column, seed: int, folds: int) -> Column:
    """Fold number in [0, folds) from the same stable hash."""
    return (hash_bucket(key, seed) % folds).cast("int")


def time_split(rows: DataFrame, cutoff: str, column: str = "pickup_hour") -> DataFrame:
    """Add ``split``: 'train' up to and including ``cutoff``, else 'test'."""
    bound = F.to_timestamp(F.lit(cutoff))
    return rows.withColumn("split", F.when(F.col(column) <= bound, "train").otherwise("test"))


def class_balance(rows: DataFrame, label: str = "y") -> DataFrame:
    """Rows and share of all rows per label value."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rides"))
    total = F.sum("rides").over(Window.partitionBy())
    return counts.select(label, "rides", (F.col("rides") / total).alias("share"))


def fit_standardizer(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (NULLs ignored); a
    zero or undefined deviation becomes 1. Only these parameters reach the
    driver."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    params = {}
    for c in columns:
        mean = row[f"m_{c}"]
        dev = row[f"s_{c}"]
        params[c] = (0.0 if mean is None else float(mean), 1.0 if not dev else float(dev))
    return params


def apply_standardizer(rows: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each fitted column by (value - mean) / deviation; NULL stays NULL."""
    return rows.withColumns(
        {c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()}
    )


def ordered_split(rows: DataFrame, order: str, train_share: float = 0.9) -> DataFrame:
    """First round(train_share * n) rows by ``order`` (half to even) are train.

    The rows are a calendar-bounded series (one per hour), so a global row
    number is cheap."""
    n = rows.agg(F.count(F.lit(1))).scalar()
    cut = F.bround(n * F.lit(train_share), 0)
    pos = F.row_number().over(Window.orderBy(order))
    return rows.withColumn("split", F.when(pos <= cut, "train").otherwise("test"))
