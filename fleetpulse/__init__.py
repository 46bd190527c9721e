"""fleetpulse: Spark jobs for monitoring fleets of power-generating units.

The library turns provider deliveries and CSV exports into a clean,
deduplicated store of hourly readings, finds coverage gaps and the fetch
windows that close them, and reports on fleet health (load factor, units
under 20 % of capacity and for how long, silent units, cohort ages).

Every operator is a function from DataFrames to DataFrames built on
``pyspark.sql.functions``; ``fleetpulse.jobs`` wires them to Parquet tables.
"""

__version__ = "0.1.0"
