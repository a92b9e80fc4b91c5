"""Document collections: reading them in any Spark format, and viewing the
raw layer's JSON text through a schema.

The raw layer stores one JSON document per game as text (``_id``, ``doc``).
Other stores hold the same collection with an inferred schema, such as a
Parquet or JSON Lines export of a document database; any Spark data source
(including a document-database connector on the classpath) works through
``read_documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The fields the flat layer needs, as text; used to view raw JSON documents
# as a typed collection.
DOCUMENT_TEXT_SCHEMA = (
    "name string, genres array<string>, price string, positive string, negative string, "
    "estimated_owners string, release_date string"
)


def read_documents(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read a document collection with any data source.

    With no ``schema`` the source infers one (Parquet keeps its own; JSON
    samples the files). Passing a schema avoids a sampling pass.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def documents_as_text_fields(raw: DataFrame, schema: str = DOCUMENT_TEXT_SCHEMA) -> DataFrame:
    """View raw (_id, doc) rows as a collection with the given fields.

    Scalar values of any JSON kind become their text, which is how a store
    with an inferred schema presents mixed-kind fields.
    """
    parsed = raw.select("_id", F.from_json("doc", schema).alias("d"))
    return parsed.select("_id", "d.*")


def write_documents(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a stored document collection whole."""
    df.write.mode("overwrite").format(fmt).save(path)
