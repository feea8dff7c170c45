"""Enforcement reports: overstays, booking no-shows and unpaid stays.

These feed the desk's manual work: fines are never issued automatically, so
staff need the open sessions that have run too long, the bookings whose
vehicle never came, and the closed stays that were never paid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import money as M
from kerbside.functions import time as TM
from kerbside.operators.common import paid
from kerbside.operators.intervals import DAY_SECONDS, active_reservations


def overstay_candidates(sessions: DataFrame, vehicles: DataFrame, slots: DataFrame, as_of: dt.datetime,
                        max_hours: int = 24) -> DataFrame:
    """Open sessions that entered more than ``max_hours`` before ``as_of``.

    ``sessions`` must be distinct. ``hours_open`` is the whole hours elapsed
    at ``as_of``.
    """
    cutoff = F.timestamp_add("HOUR", F.lit(-max_hours), F.lit(as_of).cast("timestamp_ntz"))
    long_open = sessions.where(F.col("exit_time").isNull() & (F.col("entry_time") < cutoff))
    elapsed = TM.micros_between(F.col("entry_time"), F.lit(as_of).cast("timestamp_ntz"))
    return (long_open.select("record_id", "vehicle_id", "slot_id", "entry_time")
            .join(vehicles.select("vehicle_id", "plate_number"), "vehicle_id", "left")
            .join(slots.select("slot_id", "slot_number"), "slot_id", "left")
            .select("record_id", "vehicle_id", "plate_number", "slot_id", "slot_number", "entry_time",
                    F.floor(elapsed / F.lit(TM.MICROS_PER_HOUR)).cast("long").alias("hours_open")))


def _day(c: str):
    return F.floor(TM.epoch_seconds(c) / F.lit(DAY_SECONDS)).cast("long")


def reservation_no_shows(reservations: DataFrame, sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active bookings that ended by ``as_of`` with no entry of the booked vehicle on the booked slot.

    An entry counts when it falls in ``[start_time, end_time)``. Bookings are
    expanded to the days they cover and matched to entries on
    ``(vehicle, slot, day)``, so a busy vehicle-and-slot pair is spread over
    its days.
    """
    ended = active_reservations(reservations).where(
        (F.col("end_time") > F.col("start_time")) & (F.col("end_time") <= F.lit(as_of).cast("timestamp_ntz")))
    booked = ended.select("reservation_id", "vehicle_id", "slot_id", "start_time", "end_time",
                          F.explode(F.sequence(_day("start_time"), _day("end_time"))).alias("d"))
    entries = sessions.select("vehicle_id", "slot_id", "entry_time", _day("entry_time").alias("d"))
    shown = (booked.join(entries, ["vehicle_id", "slot_id", "d"])
             .where((F.col("entry_time") >= F.col("start_time")) & (F.col("entry_time") < F.col("end_time")))
             .select("reservation_id").distinct())
    return (ended.join(shown, "reservation_id", "left_anti")
            .select("reservation_id", "vehicle_id", "slot_id", "user_id", "start_time", "end_time"))


def unpaid_closed_sessions(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Closed sessions with a stored fee above zero and no Paid payment carrying them.

    ``sessions`` must be distinct.
    """
    settled = paid(payments).where(F.col("record_id").isNotNull()).select("record_id").distinct()
    return (sessions.where(F.col("exit_time").isNotNull() & (F.col("fee") > 0))
            .join(settled, "record_id", "left_anti")
            .select("record_id", "vehicle_id", "slot_id", "entry_time", "exit_time", "fee"))



def stored_fee_audit(sessions: DataFrame, vehicles: DataFrame, rates: DataFrame) -> DataFrame:
    """Closed sessions whose stored fee differs from the flat charge under the current rate card.

    Stored fees were set at check-out under the prices of that day, and some
    were rounded by hand, so a difference points at a rate change or a manual
    adjustment. ``difference`` is stored minus recomputed. ``sessions`` must be
    distinct.
    """
    from kerbside.operators.pricing import attach_tariffs, vehicle_types
    closed = sessions.where(F.col("exit_time").isNotNull() & F.col("fee").isNotNull()).select(
        "record_id", "vehicle_id", "entry_time", "exit_time", F.col("fee").alias("stored_fee"))
    priced = (attach_tariffs(closed.join(vehicle_types(vehicles), "vehicle_id"), rates)
              .withColumn("hours", TM.billable_hours("entry_time", "exit_time"))
              .withColumn("rate", F.coalesce("base_rate", M.default_rate()).cast(M.RATE))
              .withColumn("flat_fee", (F.col("hours") * F.col("rate")).cast(M.MONEY)))
    return (priced.where(F.col("stored_fee") != F.col("flat_fee"))
            .select("record_id", "vehicle_type", "hours", "rate", "stored_fee", "flat_fee",
                    (F.col("stored_fee") - F.col("flat_fee")).cast(M.MONEY).alias("difference")))
