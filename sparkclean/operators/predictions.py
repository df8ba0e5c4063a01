"""Missing values predicted from each record's other columns.

For every column there are several simple predictions: the column's median or most
frequent value, the same within the record's group of each category column, and a fixed
multiple of each other number column. They are tried on a tenth of the records that was
left out of their making. Those that beat the plain median or most frequent value there
are used, best first; a record that lacks the columns of one gets the next.

A prediction is a lookup in a table with one row per category value, so nothing but
these tables is joined to the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sparkclean.functions.missing import is_missing

#: A prediction must have an error this much smaller than the plain one's to be used.
GAIN = 0.98
_ACCURACY = 10_000


class Predictor:
    """Predictions for ``columns`` made from the records ``df``, in which missing values are null."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        kinds = {c: df.schema[c].dataType for c in columns}
        self.numbers = [c for c in columns if isinstance(kinds[c], NumericType)]
        self.categories = [c for c in columns if c not in self.numbers]
        self.columns, self.kinds = list(columns), kinds
        usual = {c: self._usual(c) for c in columns}
        ratios = {
            (x, y): F.percentile_approx(F.when(F.col(x) != 0, F.col(y) / F.col(x)), 0.5, _ACCURACY)
            for x in self.numbers for y in self.numbers if x != y
        }
        ends = {(f.__name__, c): f(c) for c in self.numbers for f in (F.min, F.max)}
        found = df.agg(*usual.values(), *ratios.values(), *ends.values()).first()
        found = dict(zip([*usual, *ratios, *ends], found, strict=True))
        self.usual = {c: found[c] for c in columns if found[c] is not None}
        self.ratios = {pair: found[pair] for pair in ratios if found[pair] is not None}
        self.ends = {c: (found["min", c], found["max", c]) for c in self.numbers}
        self.groups = {
            g: df.filter(F.col(g).isNotNull()).groupBy(F.col(g).alias(f"_key_{g}")).agg(
                F.struct(*[self._usual(c).alias(c) for c in columns if c != g]).alias(f"_by_{g}")
            )
            for g in self.categories
        }

    def _usual(self, column: str) -> Column:
        if column in self.numbers:
            return F.percentile_approx(column, 0.5, _ACCURACY)
        return F.mode(column, True)

    def looked_up(self, df: DataFrame) -> DataFrame:
        """``df`` with the predictions of its records' groups beside it."""
        for g, table in self.groups.items():
            df = df.join(table, F.col(g) == F.col(f"_key_{g}"), "left").drop(f"_key_{g}")
        return df

    def choices(self, column: str) -> dict[str, Column]:
        """Each prediction for ``column`` by the column it is made from; null where a record lacks that."""
        made = {g: F.col(f"_by_{g}.{column}") for g in self.categories if g != column}
        for (x, y), ratio in self.ratios.items():
            if y == column:
                low, high = (F.lit(float(end)) for end in self.ends[y])
                made[x] = F.when(F.col(x).isNotNull(), F.greatest(low, F.least(high, F.col(x) * ratio)))
        return made

    def best(self, column: str, order: Sequence[str]) -> Column:
        """The first prediction that a record has, those of ``order`` before the plain one."""
        made = self.choices(column)
        return F.coalesce(*[made[x] for x in order], F.lit(self.usual[column]))


def _known(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.when(~is_missing(df, c), F.col(c)) for c in columns})


def _orders(df: DataFrame, columns: Sequence[str], key: str) -> dict[str, list[str]]:
    """For each column, the columns to predict it from, best first, by their errors on a tenth of the records."""
    tenth = F.pmod(F.xxhash64(key), F.lit(10)) == 0
    trial = Predictor(df.filter(~tenth), columns)
    errors = {}
    for c in trial.usual:
        for x in [None, *trial.choices(c)]:
            guess = trial.best(c, [x] if x else [])
            wrong = F.abs(guess - F.col(c)) if c in trial.numbers else (guess != F.col(c)).cast("double")
            errors[c, x] = F.avg(wrong)
    if not errors:
        return {}
    found = dict(zip(errors, trial.looked_up(df.filter(tenth)).agg(*errors.values()).first(), strict=True))
    better = {c: [] for c in trial.usual}
    for (c, x), error in sorted(((k, e) for k, e in found.items() if e is not None), key=lambda item: item[1]):
        if x and error < GAIN * found[c, None]:
            better[c].append(x)
    return better


def predict_missing(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """``df`` with ``_filled``: for each of ``columns``, the predicted value where it is missing, else null.

    A column without any value stays missing. Predicted categories occur in their column,
    and predicted numbers lie within its range.
    """
    known = _known(df.select(key, *columns), columns)
    orders = _orders(known, columns, key)
    model = Predictor(known, columns)
    guesses = [
        F.when(F.col(c).isNull(), model.best(c, orders.get(c, [])).cast(model.kinds[c]) if c in model.usual else F.lit(None).cast(model.kinds[c]))
        for c in columns
    ]
    rest = [F.col(f"_row.{c}").alias(c) for c in df.columns]
    rows = _known(df.select(F.struct("*").alias("_row"), *columns), columns)
    return model.looked_up(rows).select(*rest, F.struct(*[g.alias(c) for g, c in zip(guesses, columns, strict=True)]).alias("_filled"))


def filled(predicted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table with its gaps filled and all known values as they were."""
    return predicted.withColumns({c: F.coalesce(F.col(f"_filled.{c}"), F.col(c)) for c in columns}).drop("_filled")


def filled_cells(predicted: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """(key, column_name, text_value, number_value) for every predicted cell."""
    cells = []
    for c in columns:
        value, number = F.col(f"_filled.{c}"), isinstance(predicted.schema[c].dataType, NumericType)
        cells.append(F.struct(
            F.lit(c).alias("column_name"), (F.lit(None) if number else value).cast("string").alias("text_value"),
            (value if number else F.lit(None)).cast("double").alias("number_value"),
        ))
    cells = predicted.select(key, F.inline(F.array(*cells)))
    return cells.filter(F.col("text_value").isNotNull() | F.col("number_value").isNotNull())
