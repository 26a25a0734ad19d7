"""Sequence windows over the hourly series and forecasts from them.

The hourly series has one row per non-empty calendar hour, so its windows
are ordered over a calendar-bounded table (a few thousand rows per year); the
array work inside each window stays in JVM higher-order functions.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ_LEN = 24


def sequence_windows(series: DataFrame, seq_len: int = SEQ_LEN, order: str = "pickup_hour", value: str = "Completed") -> DataFrame:
    """Windows of seq_len + 1 consecutive values of ``value + 1``, the last
    one the target; a window is kept only if the row after it exists (so the
    last full window is left out)."""
    w = Window.orderBy(order)
    frame = w.rowsBetween(0, seq_len)
    v = (F.col(value) + 1).cast("double")
    rows = series.select(
        F.col(order).alias("start_hour"),
        F.collect_list(v).over(frame).alias("window"),
        F.lead(v, seq_len + 1).over(w).alias("_next"),
    )
    return rows.filter(F.col("_next").isNotNull() & (F.size("window") == seq_len + 1)).drop("_next")


def normalize_windows(windows: DataFrame) -> DataFrame:
    """Each value divided by the window's first value, minus 1."""
    return windows.withColumn("window", F.transform("window", lambda x: x / F.col("window")[0] - 1))


def fit_one_step(train: DataFrame, seq_len: int = SEQ_LEN):
    """Least-squares model of the next value from the previous seq_len."""
    rows = train.select(
        array_to_vector(F.slice("window", 1, seq_len)).alias("features"), F.col("window")[seq_len].alias("label")
    )
    return LinearRegression(regParam=0.0, solver="normal", standardization=False).fit(rows)


def one_step_forecast(model, windows: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Prediction of each window's next value from its own inputs."""
    rows = windows.select(
        "start_hour",
        array_to_vector(F.slice("window", 1, seq_len)).alias("features"),
        F.col("window")[seq_len].alias("actual"),
    )
    return model.transform(rows).select("start_hour", "actual", "prediction")


def _recursion(model, window: str, steps: Column, seq_len: int) -> Column:
    """Predictions that feed on each other, from a window's inputs.

    The linear model's weights are literals, so the whole recursion is one
    ``aggregate`` over the input array."""
    weights = F.array(*[F.lit(float(x)) for x in model.coefficients.toArray()])
    bias = F.lit(float(model.intercept))

    def step(state, _):
        inputs = state["inputs"]
        products = F.zip_with(weights, inputs, lambda a, b: a * b)
        p = bias + F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            F.concat(F.slice(inputs, 2, seq_len - 1), F.array(p)).alias("inputs"),
            F.concat(state["preds"], F.array(p)).alias("preds"),
        )

    init = F.struct(F.slice(window, 1, seq_len).alias("inputs"), F.array().cast("array<double>").alias("preds"))
    return F.aggregate(F.sequence(F.lit(1), steps), init, step)["preds"]


def recursive_forecast(model, test: DataFrame, block: int = SEQ_LEN, seq_len: int = SEQ_LEN) -> DataFrame:
    """Feed each prediction back as the newest input, without renormalizing,
    for ``block`` steps from every ``block``-th test window (full blocks only)."""
    pos = F.row_number().over(Window.orderBy("start_hour")) - 1
    numbered = test.select("start_hour", "window", pos.alias("pos"))
    n = numbered.agg(F.count(F.lit(1))).scalar()
    actuals = numbered.select(
        (F.floor(F.col("pos") / block)).cast("int").alias("block"),
        ((F.col("pos") % block) + 1).cast("int").alias("step"),
        F.col("window")[seq_len].alias("actual"),
    )
    starts = numbered.filter((F.col("pos") % block == 0) & (F.col("pos") + block <= n))
    preds = starts.select(
        (F.floor(F.col("pos") / block)).cast("int").alias("block"),
        F.posexplode(_recursion(model, "window", F.lit(block), seq_len)).alias("i", "prediction"),
    ).select("block", (F.col("i") + 1).cast("int").alias("step"), "prediction")
    return preds.join(actuals, ["block", "step"], "inner").select("block", "step", "prediction", "actual")


def full_recursive_forecast(model, test: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """One recursion from the first test window alone, a step for each window.

    The series has one row for each hour of the calendar, so one row holds it."""
    step = F.row_number().over(Window.orderBy("start_hour"))
    numbered = test.select(step.alias("step"), "start_hour", "window").checkpoint()
    steps = numbered.count()
    run = F.posexplode(_recursion(model, "window", F.lit(steps), seq_len)).alias("i", "prediction")
    preds = numbered.filter("step = 1").select(run).select((F.col("i") + 1).cast("int").alias("step"), "prediction")
    actual = F.col("window")[seq_len].alias("actual")
    return preds.join(numbered, "step").select("step", "start_hour", "prediction", actual)
