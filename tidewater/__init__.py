"""tidewater: Spark jobs for operational data.

Wind-farm series repair, profiling and forecast scoring; curing-sensor
telemetry turned into maturity and strength curves; deal-flow sheet cleaning
and entity resolution; online-shop catalog, cart and order jobs; vector
search and question routing.  Every job is a DataFrame plan that Spark
partitions, shuffles and optimises; nothing passes whole through the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
