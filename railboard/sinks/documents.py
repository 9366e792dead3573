"""Collections of documents in any format that Spark reads and writes.

A file format keeps a collection in a folder under ``root``. A document
database's connector takes its name as the option ``collection``, next to those
that name the server. No format needs to replace part of a collection: it is
appended to or written anew.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.sinks.board import nothing_stored

DOCUMENT_SCHEMA = ("_id string, topic string, partition int, offset bigint, ID int, Station_name string, entries double, exits double, "
                   "price1 double, price2 double")


def price_documents(rows: DataFrame) -> DataFrame:
    """A document per priced record, with an ``_id`` that names its message and place."""
    name = F.concat_ws("/", "topic", "partition", "offset", "id")
    return rows.select(name.alias("_id"), "topic", "partition", "offset", F.col("id").alias("ID"), F.col("station").alias("Station_name"),
                       "entries", "exits", "price1", "price2")


@dataclass(frozen=True)
class DocumentStore:
    """Where documents are kept: Spark's name of the format, its options, and a folder for file formats."""

    fmt: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)
    root: str | None = None

    def _options(self, collection: str) -> dict[str, str]:
        return {**self.options, **({"path": f"{self.root}/{collection}"} if self.root else {"collection": collection})}

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """All documents of a collection; none if nothing is stored yet."""
        try:
            return spark.read.schema(DOCUMENT_SCHEMA).format(self.fmt).options(**self._options(collection)).load()
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return spark.createDataFrame([], DOCUMENT_SCHEMA)

    def append(self, documents: DataFrame, collection: str) -> None:
        documents.write.format(self.fmt).options(**self._options(collection)).mode("append").save()

    def replace(self, documents: DataFrame, collection: str) -> None:
        """Write a collection anew; ``documents`` must not be read from it."""
        documents.write.format(self.fmt).options(**self._options(collection)).mode("overwrite").save()
