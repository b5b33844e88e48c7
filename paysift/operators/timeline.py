"""Units of time for moments in whole microseconds since 1970."""

HOUR = 3_600_000_000
DAY = 24 * HOUR
