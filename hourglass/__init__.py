"""hourglass: attendance and time-tracking reporting on Spark.

The library turns two sheet-shaped inputs -- a daily attendance grid and a
submitted time log -- into the monthly member reports a delivery team signs
off on, plus the audits, analytics and streaming upkeep around them.  Every
job is a DataFrame plan: cleaning rules are column expressions, roll-ups are
Spark aggregations, and the wide outputs are produced only at the very end.

Layout:

* ``functions``  -- column expressions (text trimming, number and date parsing)
* ``sources``    -- table readers, the sheet-style grid scan and the sinks
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- the jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  -- Structured Streaming jobs that keep results current
"""

from hourglass.errors import DataValidationError

__all__ = ["DataValidationError"]
__version__ = "0.1.0"
