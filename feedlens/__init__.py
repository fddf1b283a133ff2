"""feedlens: Spark jobs over raw point-of-sale text lines and web-server access logs.

The package is organised in layers:

* ``sources``   - readers for the delivered line tables and raw text folders, and output-folder helpers;
* ``functions`` - column expressions that parse one line (sales fields, access-log fields, UTC time parts);
* ``operators`` - DataFrame -> DataFrame transforms (parsing, aggregates, sessions, sketches, models);
* ``plans``     - whole jobs taking ``(spark, folder)`` that load tables and compose operators;
* ``streaming`` - Structured Streaming versions of the jobs, with checkpoints and idempotent sinks.

Everything runs as built-in Spark SQL expressions unless a step genuinely needs Python, and the
library sets no session configuration: the caller owns the ``SparkSession``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
