"""Column functions. Like Spark's built-ins, they accept a Column or a column name."""

from pyspark.sql import Column

ColumnOrName = Column | str
