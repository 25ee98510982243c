"""Transaction features shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, floor, hour, lit, log1p, lower

CHANNELS = ("chip", "contactless", "swipe", "online")
CHANNEL_CLASSES = len(CHANNELS) + 1
HOURS_PER_DAYPART = 3
DAYPARTS = 24 // HOURS_PER_DAYPART


def log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, or null if the amount is null."""
    return log1p(F.abs("amount").cast("double"))


def channel_class() -> Column:
    """Encode the channel, ignoring case, as an index below ``CHANNEL_CLASSES``; unknown channels map to 0."""
    return array_position(lit(list(CHANNELS)), lower("channel")).cast("int")


def daypart() -> Column:
    """Return the time-of-day bucket as an index below ``DAYPARTS``, or null if the timestamp is null."""
    return floor(hour("occurred_at") / HOURS_PER_DAYPART).cast("int")
