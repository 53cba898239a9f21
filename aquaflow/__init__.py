"""aquaflow: building water-telemetry analytics on Apache Spark.

Five-minute cold and hot water readings per meter are turned into building
series, hourly rollups, cold/hot deviation flags, incident events, a
red/yellow/green health per building, forecast residual verdicts, status
updates with an alert feed, and report texts.  Every job is a plain
DataFrame-to-DataFrame function; the ``plans`` package wires them to tables.
"""

__version__ = "0.1.0"
