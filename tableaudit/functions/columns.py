"""Column expressions shared by every audit step: missing values, rounding,
column roles and the text form of a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
BOOLEAN = "boolean"

_NUMBER_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DecimalType,
)


def is_number_type(dt: T.DataType) -> bool:
    return isinstance(dt, _NUMBER_TYPES)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def missing(c: Column | str, dt: T.DataType) -> Column:
    """True where a cell is missing: null, or NaN in a floating-point column."""
    c = F.col(c) if isinstance(c, str) else c
    if is_float_type(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column | str, dt: T.DataType) -> Column:
    """The value with NaN turned into null, so NaN and null are one missing value."""
    c = F.col(c) if isinstance(c, str) else c
    if is_float_type(dt):
        return F.when(~F.isnan(c), c)
    return c


def round_half_up(c: Column, digits: int) -> Column:
    """Round half up in doubles: floor(x * 10^d + 0.5) / 10^d.

    Doubles at or beyond 2^52 have no fractional part, so they skip ``floor``
    (whose integer result would overflow for very large values).
    """
    scale = float(10 ** digits)
    y = c * F.lit(scale) + F.lit(0.5)
    floored = F.when(F.abs(y) < F.lit(float(2 ** 52)), F.floor(y).cast("double")).otherwise(y)
    return floored / F.lit(scale)


def text_of(c: Column, dt: T.DataType) -> Column:
    """Text of a value as the audit compares and encodes it.

    Timestamps print as yyyy-MM-dd HH:mm:ss with the fraction of a second
    trimmed of trailing zeros, booleans as true/false, nested values as JSON.
    """
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def number_text(num: Column) -> Column:
    """Canonical text of a number, so 1 and 1.0 compare equal and -0.0 equals 0.0."""
    return (num + F.lit(0.0)).cast("string")


def exact_number_text(exact: Column, num: Column) -> Column:
    """Canonical text of a number given exactly and as a double.

    A double holds integers only up to 2^53, so larger ones keep their own digits and
    different ids never compare equal.
    """
    return F.when(F.abs(num) < F.lit(float(2 ** 53)), number_text(num)).otherwise(
        F.coalesce(exact.cast("string"), number_text(num)))


def quote(name: str) -> str:
    """Backtick-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def static_role(dt: T.DataType) -> str:
    """Role decided by type alone; booleans are settled by their nulls."""
    if isinstance(dt, T.BooleanType):
        return BOOLEAN
    if is_number_type(dt):
        return NUMERICAL
    return CATEGORICAL


def column_roles(df: DataFrame, exclude: tuple[str, ...] = ()) -> dict[str, str]:
    """Role of every column: numerical, categorical, or boolean.

    A boolean column without nulls has role boolean (numeric 0/1, never
    binned or capped); with a null it is categorical. One small aggregate
    answers the null question for all boolean columns at once.
    """
    roles = {f.name: static_role(f.dataType) for f in df.schema.fields if f.name not in exclude}
    bools = [n for n, r in roles.items() if r == BOOLEAN]
    if bools:
        row = df.agg(*[F.max(col(n).isNull().cast("int")).alias(f"b{i}") for i, n in enumerate(bools)]).first()
        for i, n in enumerate(bools):
            if row is not None and row[f"b{i}"] == 1:
                roles[n] = CATEGORICAL
    return roles


def check_names(df: DataFrame) -> None:
    """Refuse column names that differ only by case: Spark resolves names without case by
    default, so such columns cannot be told apart in expressions."""
    seen: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in seen and df.sparkSession.conf.get("spark.sql.caseSensitive", "false") != "true":
            raise ValueError(f"columns {seen[key]!r} and {name!r} differ only by case; rename one "
                             "or set spark.sql.caseSensitive=true")
        seen[key] = name


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in floating-point columns, keeping names and order."""
    out = []
    for f in df.schema.fields:
        if is_float_type(f.dataType):
            out.append(present(col(f.name), f.dataType).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)
