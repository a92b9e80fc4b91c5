"""ludex: a Spark-native analytics engine for game-store catalogues.

The package turns landed catalogue dumps (one JSON record per app key) into a
typed flat layer, a star-schema warehouse with declarative quality checks, and
the market reports built on top of it (genre growth, launch prices, audience
size, supply against demand). Every job is a DataFrame plan that Spark's
optimizer can prune, push down and parallelise; Python only assembles plans.

Sub-packages:

* ``functions``  Column expressions: owner ranges, price bands, lenient typing.
* ``sources``    Reading and writing layers: landed records, documents, tables.
* ``operators``  Reusable relational building blocks: dense keys, newest row
                 per key, data-quality checks.
* ``plans``      The jobs: ingest, flatten, staging, star schema, reports.
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
