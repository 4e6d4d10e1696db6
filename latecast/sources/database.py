"""Read and write relational database tables through Spark's JDBC source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# SQLSTATE codes for "table not found", as reported by common databases or mapped by Spark.
_TABLE_NOT_FOUND_SQL_STATES = {"42P01", "42S02", "42S04", "42704", "42X05", "S0002"}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed over JDBC.

    ``options`` are passed to Spark unchanged: credentials, ``batchsize``, ``numPartitions`` to
    limit connections, and ``partitionColumn`` with its bounds for parallel reads. The options
    and URL are excluded from ``repr`` to keep them out of logs.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connection_options(self) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table; filters and column selections are pushed down to the database."""
        return spark.read.format("jdbc").options(**self.connection_options()).load()

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists. Errors other than "table not found" are re-raised."""
        try:
            self.read(spark)
        except (AnalysisException, Py4JJavaError) as error:
            if _get_sql_state(error) not in _TABLE_NOT_FOUND_SQL_STATES:
                raise
            return False
        return True

    def append(self, df: DataFrame) -> None:
        """Insert ``df`` from the executors, creating the table if it does not exist."""
        df.write.format("jdbc").options(**self.connection_options()).mode(
            "append"
        ).save()


def _get_sql_state(error: AnalysisException | Py4JJavaError) -> str | None:
    if isinstance(error, AnalysisException):
        return error.getSqlState()
    cause = error.java_exception
    return cause.getSQLState() if "getSQLState" in dir(cause) else None
