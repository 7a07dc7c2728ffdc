"""Column expressions. All use Spark built-in functions, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column
