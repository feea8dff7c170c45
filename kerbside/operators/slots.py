"""Slot state and slot allocation.

Slot state follows the slot event log: per slot the latest event (greatest
event time, then greatest ``seq``) sets the status. The winner is found with
``max_by`` over a struct, an aggregate with map-side partial combination, so
a busy slot is reduced inside every task before one row per slot is
shuffled.

Allocation pairs the k-th arrival with the k-th free slot. Both sides are
numbered with ``rank_by_key`` (bucketed ranks, no single-partition window)
and joined on the number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.ranking import rank_by_key
from kerbside.functions.text import norm
from kerbside.operators.common import is_status
from kerbside.sources.schemas import SLOT_EVENT_STATUS


def event_kind(c: str = "kind"):
    """Known event kind (trimmed, case-blind) or null."""
    k = norm(c)
    return F.when(k.isin(list(SLOT_EVENT_STATUS)), k)


def status_after(kind_col):
    out = F.lit(None).cast("string")
    for kind, status in SLOT_EVENT_STATUS.items():
        out = F.when(kind_col == F.lit(kind), F.lit(status)).otherwise(out)
    return out


def latest_event_per_slot(events: DataFrame) -> DataFrame:
    """slot_id -> kind of its latest known event (by event time, then seq)."""
    known = events.select("slot_id", "event_time", "seq", event_kind().alias("k")).where(
        F.col("k").isNotNull())
    return known.groupBy("slot_id").agg(
        F.max_by("k", F.struct("event_time", "seq")).alias("last_kind"))


def apply_slot_state(slots: DataFrame, latest: DataFrame) -> DataFrame:
    """Slots with status and reserved flag set by their latest event, if any."""
    j = slots.select("slot_id", "status", "is_reserved").join(latest, "slot_id", "left")
    k = F.col("last_kind")
    return j.select(
        "slot_id",
        F.when(k.isNotNull(), status_after(k)).otherwise(F.col("status")).alias("status"),
        F.when(k.isNotNull(), k == F.lit("reserve")).otherwise(F.col("is_reserved")).alias("is_reserved"))


def slot_state(slots: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """Every slot's status as of a time (all events when ``as_of`` is None)."""
    e = events
    if as_of is not None:
        e = e.where(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))
    return apply_slot_state(slots, latest_event_per_slot(e))


def free_slots_ranked(slots: DataFrame, rank_col: str = "k") -> DataFrame:
    """Available slots numbered 1, 2, ... by ascending slot id."""
    return rank_by_key(slots.where(is_status("status", "Available")).select("slot_id"),
                       "slot_id", rank_col)


def allocate_slots(requests: DataFrame, slots: DataFrame) -> DataFrame:
    """The k-th entry request without a slot gets the k-th lowest Available slot id."""
    arrivals = (requests.where((F.lower(F.trim("kind")) == "entry") & F.col("slot_id").isNull())
                .select("seq").distinct())
    ranked = rank_by_key(arrivals, "seq", "k")
    return (ranked.join(free_slots_ranked(slots), "k", "left")
            .select("seq", "slot_id"))
