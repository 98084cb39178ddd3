"""quarterlake: quarterly digital-payment statistics on Apache Spark.

The package loads a delivery log of nested JSON files into seven fact
tables and computes the dashboard, report and notebook metrics over them as
lazy Spark DataFrames. Modules:

* ``sources``    - reading fact tables, the JSON delivery log, CSV and JDBC I/O,
                   and the versioned warehouse store.
* ``functions``  - reusable column expressions (periods, guarded ratios,
                   lenient JSON numbers, ordering helpers).
* ``operators``  - filters, the seven JSON flatteners and the schema-free
                   JSON node walk.
* ``plans``      - the metrics, rankings, joins, windows and pivots, plus
                   load, audit, verification and incremental merge jobs.
* ``streaming``  - continuous ingest of arriving JSON deliveries.
"""

from quarterlake.operators.filters import Slice

__all__ = ["Slice"]
