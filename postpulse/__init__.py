"""postpulse: Spark DataFrame operators for post engagement metrics kept as repeated snapshots.

Readings of a post's cumulative counters (engagement, impressions, reach, saves, video views)
arrive several times a day.  The operators pick each post's latest reading per report day,
audit the result, join posts to their accounts and content types, total the metrics by day,
account or type, reshape the totals into chart-ready series and pair each day with the one
before.  Everything is expressed with built-in DataFrame operations so Catalyst plans it.
"""

__version__ = "0.1.0"
