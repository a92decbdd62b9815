"""fleetlens: operations reports for a fleet of mobile EV-charging vans, on Spark.

Raw feeds (bookings, driver-shift activities, the van list, plate fixes,
kilometre sheets, fetched API pages) are conformed into facts, and every
report is a function from facts to a DataFrame built from native Spark
expressions.
"""

from fleetlens.config import DEFAULT, FleetConfig

__all__ = ["DEFAULT", "FleetConfig"]
