"""wikipulse: activity statistics over wiki change events, built on Spark.

The library turns landed change feeds and a change-event log into typed
events, then keeps page-creation and modification counts, user and page
tallies, leaderboards and percentage shares per time range (hour, day, week,
month) and per group (all, per-language, per-userType).  Every function takes
and returns DataFrames, so the same code serves batch jobs and Structured
Streaming.
"""

__version__ = "0.1.0"
