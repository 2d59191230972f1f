"""Column expressions for p-values and critical values, evaluated on Arrow batches of aggregated rows."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from tablestats.functions import ColumnOrName, as_column, tails


def apply_vectorized(func: Callable[..., np.ndarray], *columns: ColumnOrName) -> Column:
    """Apply a NumPy function to numeric columns. Null inputs are passed as NaN, and NaN results become null."""

    @arrow_udf("double")
    def evaluate(struct_array: pa.Array) -> pa.Array:
        arrays = [
            field.to_numpy(zero_copy_only=False) for field in struct_array.flatten()
        ]
        return pa.array(func(*arrays), pa.float64(), from_pandas=True)

    return evaluate(
        struct(
            *(
                as_column(column).cast("double").alias(f"_{i}")
                for i, column in enumerate(columns)
            )
        )
    )


def t_p_value(statistic: ColumnOrName, df: ColumnOrName) -> Column:
    """Return the two-sided p-value from Student's t distribution."""
    return apply_vectorized(tails.t_two_sided, statistic, df)


def t_critical(level: float, df: ColumnOrName) -> Column:
    """Return the two-sided critical t value at confidence `level`: the interval half-width in standard errors."""
    return apply_vectorized(partial(tails.t_critical, level), df)


def f_p_value(
    statistic: ColumnOrName, numerator_df: ColumnOrName, denominator_df: ColumnOrName
) -> Column:
    return apply_vectorized(tails.f_upper, statistic, numerator_df, denominator_df)


def chi_square_p_value(statistic: ColumnOrName, df: ColumnOrName) -> Column:
    return apply_vectorized(tails.chi_square_upper, statistic, df)
