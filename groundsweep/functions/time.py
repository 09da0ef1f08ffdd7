"""Time helpers: device event times and 10-second arrival batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional '.' and 1 to 6 fraction digits, then 'Z'.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z$"
)
_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

# Length of one arrival batch, in microseconds.
ARRIVAL_BATCH_MICROS = 10_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """The device time as a UTC instant, or NULL when it is not a real ISO-8601 'Z' time."""
    t = _col(text)
    return F.when(
        t.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(t, F.lit(_EVENT_TIME_FORMAT))
    )


def arrival_batch(received_at: Column | str, micros: int = ARRIVAL_BATCH_MICROS) -> Column:
    """Arrival batch number: floor of the arrival time in microseconds divided by ``micros``."""
    us = F.unix_micros(_col(received_at))
    return ((us - F.pmod(us, F.lit(micros))) / F.lit(micros)).cast("bigint")
