"""qualitymeter: data-quality verification and Spark job metrics as DataFrame jobs.

The package profiles tables, verifies declarative constraints, keeps the history
of results and metrics, turns Spark listener event logs into task, stage and job
metric tables, and plans object-store housekeeping. Every operator takes and
returns DataFrames and runs on the caller's SparkSession.
"""

__version__ = "0.1.0"
