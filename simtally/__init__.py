"""SIM activation reporting on Spark.

Every job is a function ``job(spark, source) -> DataFrame``. ``source`` is a directory of Parquet
tables, a mapping from table name to DataFrame, or a :class:`Tables` object.
"""

from simtally.settings import Settings
from simtally.sources.tables import Tables

__all__ = ["Settings", "Tables"]
