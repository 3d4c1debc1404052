"""Column functions. All use built-in Spark expressions, so no rows are serialized to Python."""

from pyspark.sql import Column

ColumnOrName = Column | str
