"""Keep a stored copy of a catalog table or query that changes only when asked to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddyflow.session import work_dir


class Snapshot:
    """The result of a query as it was at the last refresh.

    The rows lie in the shared work folder, so every executor can read them again
    after a loss, and other jobs may go on writing to the tables meanwhile.  A frame
    taken from an earlier refresh stays readable.
    """

    def __init__(self, spark: SparkSession, query: str):
        """``query`` is a statement, or the name of a table that is copied whole."""
        self.spark, self.query = spark, query
        self.refresh()

    def refresh(self) -> DataFrame:
        """Run the query again and keep its result."""
        path = work_dir(self.spark, "snapshot")
        is_table = len(self.query.split()) == 1
        if is_table:
            self.spark.catalog.refreshTable(self.query)
        (self.spark.table(self.query) if is_table else self.spark.sql(self.query)).write.parquet(path)
        self.rows = self.spark.read.parquet(path)
        return self.rows
