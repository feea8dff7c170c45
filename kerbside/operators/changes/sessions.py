"""Vehicle entry and check-out in bulk.

Entry follows the procedure rule: a request needs a known vehicle; a request
naming a slot needs that slot to exist, be Available and not be taken by an
earlier accepted request; requests naming a slot are served before those
without, and the k-th request without one gets the k-th lowest free slot.

Check-out closes an open session with the flat hourly fee (whole hours
rounded up, at least one, times the base rate of the vehicle's type, else
100.00) and records a Paid payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import money as M
from kerbside.functions import time as TM
from kerbside.functions.ranking import rank_by_key
from kerbside.functions.ranking import materialize
from kerbside.operators.changes.common import (
    BatchResult, exists_flag, first_failure, first_per_key, method_or_default, of_kind,
    only_if, only_keys, outcome_columns, rejects_of, slot_event_rows, slot_updates, table_rows, unfit_rows, with_new_ids)
from kerbside.operators.common import is_status
from kerbside.operators.pricing import pick_band, vehicle_tariffs


def record_entries(requests: DataFrame, vehicles: DataFrame, slots: DataFrame,
                   records: DataFrame, rule: str = "db") -> BatchResult:
    """Admit entry requests: open sessions and occupy slots.

    ``db`` (the procedure rule) checks the vehicle, the slot's availability
    and allocates a slot when none is named; ``api`` checks only that the
    named vehicle and slot exist.
    """
    r = materialize(of_kind(requests, "entry").select("seq", "event_time", "vehicle_id", "slot_id"))
    r = exists_flag(r, vehicles, "vehicle_id", "vehicle_id", "vehicle_ok")
    free = slots.where(is_status("status", "Available")).select("slot_id")
    r = exists_flag(r, slots, "slot_id", "slot_id", "slot_known")
    r = exists_flag(r, free, "slot_id", "slot_id", "slot_free")
    if rule == "api":
        decided = materialize(r.select("seq", "event_time", "vehicle_id", "slot_id", first_failure([
            (~F.col("vehicle_ok"), "unknown vehicle"),
            (F.col("slot_id").isNull(), "missing slot"),
            (~F.col("slot_known"), "unknown slot")]).alias("reason")))
        return _entries_result(decided, slots, records)

    named = r.where(F.col("slot_id").isNotNull())
    named_ok = first_per_key(named.where(F.col("vehicle_ok") & F.col("slot_free")), "slot_id")
    named = named.join(named_ok.select("seq", "is_first"), "seq", "left")
    named_reason = first_failure([
        (~F.col("vehicle_ok"), "unknown vehicle"),
        (~F.col("slot_known"), "unknown slot"),
        (~F.col("slot_free"), "slot not available"),
        (~F.coalesce(F.col("is_first"), F.lit(False)), "slot taken by an earlier request"),
    ])
    named = named.select("seq", "event_time", "vehicle_id", "slot_id",
                         named_reason.alias("reason"))

    taken = named.where(F.col("reason").isNull()).select("slot_id")
    left_free = rank_by_key(free.join(taken, "slot_id", "left_anti"), "slot_id", "k")
    auto = r.where(F.col("slot_id").isNull())
    auto_valid = rank_by_key(auto.where(F.col("vehicle_ok")).select("seq"), "seq", "k")
    auto_valid = auto_valid.join(left_free.withColumnRenamed("slot_id", "given_slot"), "k", "left")
    auto = (auto.drop("slot_id").join(auto_valid.select("seq", "given_slot"), "seq", "left")
            .select("seq", "event_time", "vehicle_id", F.col("given_slot").alias("slot_id"),
                    first_failure([(~F.col("vehicle_ok"), "unknown vehicle"),
                                   (F.col("given_slot").isNull(), "no free slot")]).alias("reason")))

    decided = materialize(named.unionByName(auto))
    return _entries_result(decided, slots, records)


def _entries_result(decided: DataFrame, slots: DataFrame, records: DataFrame) -> BatchResult:
    accepted = materialize(with_new_ids(decided.where(F.col("reason").isNull()), records,
                                        "record_id", "record_id"))
    out = decided.join(accepted.select("seq", "record_id"), "seq", "left")
    ok = F.col("reason").isNull()
    outcomes = out.select("seq", *outcome_columns(F.col("reason"), ok),
                          only_if(ok, F.col("record_id"), "record_id"),
                          only_if(ok, F.col("vehicle_id"), "vehicle_id"),
                          only_if(ok, F.col("slot_id"), "slot_id"),
                          only_if(ok, F.col("event_time"), "entry_time"))
    new_sessions = accepted.select("record_id", "vehicle_id", "slot_id",
                                   F.col("event_time").alias("entry_time"),
                                   F.lit(None).alias("exit_time"), F.lit(None).alias("fee"))
    return BatchResult(
        outcomes=outcomes, rejects=rejects_of(outcomes),
        appended={"parking_records": table_rows(new_sessions, "parking_records")},
        updated={"parking_slots": slot_updates(slots, accepted, "Occupied", False)},
        events={"slot_events": slot_event_rows(accepted, "entry", record_col="record_id")})


def check_out(requests: DataFrame, sessions: DataFrame, vehicles: DataFrame, rates: DataFrame,
              payments: DataFrame, slots: DataFrame | None = None, rule: str = "api",
              pricing: DataFrame | None = None) -> BatchResult:
    """Close open sessions and record a Paid payment each.

    ``api`` charges the flat fee and accepts Cash, Card, Online or Pending;
    ``db`` (the procedure rule) charges the time-of-day fee, which needs
    ``pricing``, and accepts only Cash, Card, Online or no method at all. Its
    outcomes give the minutes charged and where the rate came from, where
    those of ``api`` give the hours.

    Only the sessions the requests name are read from ``sessions`` (copies
    of a session are dropped after that filter).
    """
    r = materialize(of_kind(requests, "exit").select("seq", "event_time", "record_id", "payment_method"))
    named = only_keys(sessions, "record_id", r, "record_id").dropDuplicates(["record_id"])
    s = named.select("record_id", F.col("vehicle_id").alias("s_vehicle"), "slot_id", "entry_time",
                     F.col("exit_time").alias("s_exit"), F.lit(True).alias("s_known"))
    v = vehicle_tariffs(only_keys(vehicles, "vehicle_id", s, "s_vehicle"), rates, pricing if rule == "db" else None)
    v = v.select(F.col("vehicle_id").alias("s_vehicle"), "base_rate",
                 *(["bands"] if rule == "db" else []), F.lit(True).alias("v_known"))
    method, method_ok = method_or_default("payment_method", "Cash")
    if rule == "db":
        method_ok = method_ok & (method != F.lit("Pending")) & (F.coalesce("payment_method", F.lit("Cash")) != "")
    j = (r.join(s, "record_id", "left").join(v, "s_vehicle", "left")
         .withColumn("method", method).withColumn("method_ok", method_ok))
    static = first_failure([
        (F.col("s_known").isNull(), "unknown session"),
        (F.col("s_exit").isNotNull(), "session already closed"),
        (F.col("v_known").isNull(), "unknown vehicle"),
        (~F.col("method_ok"), "invalid payment method"),
    ])
    j = j.withColumn("static_reason", static)
    firsts = first_per_key(j.where(F.col("static_reason").isNull()).select("seq", "record_id"), "record_id")
    j = j.join(firsts.select("seq", "is_first"), "seq", "left")
    reason = F.coalesce(F.col("static_reason"),
                        F.when(~F.coalesce(F.col("is_first"), F.lit(False)), F.lit("closed by an earlier request")))
    j = materialize(j.withColumn("reason", reason))
    ok = F.col("reason").isNull()
    if rule == "db":
        band = pick_band(F.coalesce("bands", F.array()), F.col("entry_time"))
        charged = ("minutes", "rate_source")
        acc = (j.where(ok)
               .withColumn("minutes", F.greatest(F.lit(1).cast("long"), TM.minute_boundaries_crossed("entry_time", "event_time")))
               .withColumn("rate_source", F.when(band.isNotNull(), "band").when(F.col("base_rate").isNotNull(), "base")
                           .otherwise("default"))
               .withColumn("rate", F.coalesce(band["price"], "base_rate", M.default_rate()).cast(M.RATE))
               .withColumn("fee", M.prorated_fee("minutes", "rate")))
    else:
        charged = ("hours",)
        acc = (j.where(ok)
               .withColumn("hours", TM.billable_hours("entry_time", "event_time"))
               .withColumn("rate", F.coalesce("base_rate", M.default_rate()).cast(M.RATE))
               .withColumn("fee", (F.col("hours") * F.col("rate")).cast(M.MONEY)))
    acc = materialize(with_new_ids(acc, payments, "payment_id", "payment_id"))
    out = j.select("seq", "reason").join(
        acc.select("seq", "record_id", "event_time", *charged, "rate", "fee", "payment_id", "method"),
        "seq", "left")
    okc = F.col("reason").isNull()
    outcomes = out.select("seq", *outcome_columns(F.col("reason"), okc),
                          only_if(okc, F.col("record_id"), "record_id"),
                          only_if(okc, F.col("event_time"), "exit_time"),
                          *[only_if(okc, F.col(c), c) for c in charged],
                          only_if(okc, F.col("rate"), "rate"),
                          only_if(okc, F.col("fee"), "fee"),
                          only_if(okc, F.col("payment_id"), "payment_id"),
                          only_if(okc, F.col("method"), "payment_method"))
    closed = acc.select("record_id", F.col("s_vehicle").alias("vehicle_id"), "slot_id", "entry_time",
                        F.col("event_time").alias("exit_time"), "fee")
    new_payments = acc.select("payment_id", "record_id", F.lit(None).alias("reservation_id"),
                              F.lit(None).alias("fine_id"), F.col("fee").alias("amount"),
                              F.col("method").alias("payment_method"),
                              F.col("event_time").alias("payment_time"), F.lit("Paid").alias("status"))
    result = BatchResult(
        outcomes=outcomes, rejects=rejects_of(outcomes),
        appended={"payments": table_rows(new_payments, "payments")},
        updated={"parking_records": table_rows(closed, "parking_records")},
        events={"slot_events": slot_event_rows(acc, "exit", record_col="record_id")},
        set_aside={"payments": unfit_rows(new_payments, "payments"), "parking_records": unfit_rows(closed, "parking_records")})
    if slots is not None:
        result.updated["parking_slots"] = slot_updates(slots, acc, "Available", False)
    return result
