"""layercake: a Bronze / Silver / Gold batch pipeline for a marketplace order feed, on Spark.

Raw landing extracts (orders, order lines, customers, products) are landed in Bronze,
cleaned and deduplicated into keyed Silver tables, and modelled into a Gold star schema
(a sales fact at order-line grain plus Type 1 customer and product dimensions).

Everything is a DataFrame transform or a Spark write; the package never sets a master
and always works on the caller's ``SparkSession``.

Sub-packages:

* ``functions`` - column expressions (purchase-time parsing, text folding, latest-row order).
* ``sources``   - table descriptions, scans, CSV reads and the guarded writes.
* ``operators`` - dedup, keyed upsert (merge), version history, data-quality checks, ranking.
* ``plans``     - the layer jobs (bronze, silver, gold) and the reports built on the star.
* ``streaming`` - Structured Streaming versions of the landing ingest and silver upsert.
"""

__version__ = "0.1.0"
