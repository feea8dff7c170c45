"""Registering accounts, vehicles and slots in bulk.

Each kind needs a new natural key (email, plate or slot number, compared
lower-cased and right-trimmed) that is neither stored nor taken by an
earlier accepted request of the batch. As acceptance otherwise depends only
on the request itself, the accepted request per key is the first valid one,
found with a grouped minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import empty_to_null, is_empty, key_norm, norm, password_hash
from kerbside.functions.ranking import materialize
from kerbside.operators.changes.common import (
    BatchResult, exists_flag, first_failure, first_per_key, of_kind, only_if, only_keys, outcome_columns,
    rejects_of, table_rows, with_new_ids)
from kerbside.sources.schemas import ROLES


def _claim_keys(r: DataFrame, key_col: str, stored: DataFrame, stored_col: str) -> DataFrame:
    """Flag requests whose key is stored, and the first valid request per new key."""
    known = stored.select(key_norm(stored_col).alias(key_col)).distinct().withColumn("__taken", F.lit(True))
    r = r.join(known, key_col, "left").withColumn("taken", F.coalesce("__taken", F.lit(False))).drop("__taken")
    valid = r.where(F.col("static").isNull() & ~F.col("taken")).select("seq", key_col)
    firsts = first_per_key(valid, key_col)
    return r.join(firsts.select("seq", "is_first"), "seq", "left").withColumn(
        "is_first", F.coalesce("is_first", F.lit(False)))


def register_users(requests: DataFrame, users: DataFrame) -> BatchResult:
    """Create accounts; the password is stored as an unsalted upper-case SHA-256 hex."""
    r = materialize(of_kind(requests, "register_user").select("seq", "event_time", "name", "email", "role",
                                                           password_hash("password").alias("password_hash")))
    role = F.when(is_empty("role"), F.lit("user")).otherwise(norm("role"))
    r = r.withColumn("new_role", role).withColumn("email_key", key_norm("email"))
    static = first_failure([
        (is_empty("name") | is_empty("email") | F.col("password_hash").isNull(), "missing field"),
        (F.char_length("name") > 50, "name too long"),
        (F.char_length("email") > 100, "email too long"),
        (~F.col("new_role").isin(list(ROLES)), "invalid role"),
    ])
    r = _claim_keys(r.withColumn("static", static), "email_key", users, "email")
    why = F.coalesce(F.col("static"), F.when(F.col("taken"), F.lit("email already registered")),
                     F.when(~F.col("is_first"), F.lit("email already registered")))
    r = materialize(r.withColumn("why", why))
    acc = materialize(with_new_ids(r.where(F.col("why").isNull()), users, "user_id", "user_id"))
    out = r.select("seq", "why").join(acc.select("seq", "user_id", "name", "email", "new_role", "event_time"), "seq", "left")
    ok = F.col("why").isNull()
    outcomes = out.select("seq", *outcome_columns(F.col("why"), ok),
                          only_if(ok, F.col("user_id"), "user_id"),
                          only_if(ok, F.col("name"), "name"),
                          only_if(ok, F.col("email"), "email"),
                          only_if(ok, F.col("new_role"), "role"),
                          only_if(ok, F.col("event_time"), "created_at"))
    new_users = acc.select("user_id", "name", "email",
                           "password_hash",
                           F.col("new_role").alias("role"), F.col("event_time").alias("created_at"))
    return BatchResult(outcomes=outcomes, rejects=rejects_of(outcomes),
                       appended={"users": table_rows(new_users, "users")})


def register_vehicles(requests: DataFrame, vehicles: DataFrame, users: DataFrame) -> BatchResult:
    """Create vehicles: a new plate, type default Car, empty texts as nulls."""
    r = materialize(of_kind(requests, "add_vehicle").select("seq", "plate_number", "vehicle_type", "owner_name",
                                                "phone", "user_id"))
    r = exists_flag(r, users, "user_id", "user_id", "user_ok")
    vtype = F.when(is_empty("vehicle_type"), F.lit("Car")).otherwise(F.col("vehicle_type"))
    r = r.withColumn("new_type", vtype).withColumn("plate_key", key_norm("plate_number"))
    static = first_failure([
        (is_empty("plate_number"), "missing plate"),
        (F.char_length("plate_number") > 15, "plate too long"),
        (F.char_length("new_type") > 20, "type too long"),
        (F.col("user_id").isNotNull() & ~F.col("user_ok"), "unknown user"),
    ])
    r = _claim_keys(r.withColumn("static", static), "plate_key", vehicles, "plate_number")
    why = F.coalesce(F.col("static"), F.when(F.col("taken") | ~F.col("is_first"),
                                             F.lit("plate already registered")))
    r = materialize(r.withColumn("why", why))
    acc = materialize(with_new_ids(r.where(F.col("why").isNull()), vehicles, "vehicle_id", "vehicle_id"))
    out = r.select("seq", "why").join(acc.select("seq", "vehicle_id", "plate_number", "new_type", "owner_name",
                                                 "phone", "user_id"), "seq", "left")
    ok = F.col("why").isNull()
    outcomes = out.select("seq", *outcome_columns(F.col("why"), ok),
                          only_if(ok, F.col("vehicle_id"), "vehicle_id"),
                          only_if(ok, F.col("plate_number"), "plate_number"),
                          only_if(ok, F.col("new_type"), "vehicle_type"),
                          only_if(ok, empty_to_null(F.col("owner_name")), "owner_name"),
                          only_if(ok, empty_to_null(F.col("phone")), "phone"),
                          only_if(ok, F.col("user_id"), "user_id"))
    new_rows = acc.select("vehicle_id", "plate_number", F.col("new_type").alias("vehicle_type"),
                          empty_to_null(F.col("owner_name")).alias("owner_name"),
                          empty_to_null(F.col("phone")).alias("phone"), "user_id")
    return BatchResult(outcomes=outcomes, rejects=rejects_of(outcomes),
                       appended={"vehicles": table_rows(new_rows, "vehicles")})


def register_slots(requests: DataFrame, slots: DataFrame) -> BatchResult:
    """Create Available slots: a new slot number; a missing or zero floor is 1."""
    r = materialize(of_kind(requests, "add_slot").select("seq", "slot_number", "floor_number"))
    floor = F.when(F.col("floor_number").isNull() | (F.col("floor_number") == 0), F.lit(1)).otherwise(
        F.col("floor_number"))
    r = r.withColumn("new_floor", floor).withColumn("slot_key", key_norm("slot_number"))
    static = first_failure([
        (is_empty("slot_number"), "missing slot number"),
        (F.char_length("slot_number") > 10, "slot number too long"),
    ])
    r = _claim_keys(r.withColumn("static", static), "slot_key", slots, "slot_number")
    why = F.coalesce(F.col("static"), F.when(F.col("taken") | ~F.col("is_first"),
                                             F.lit("slot number already registered")))
    r = materialize(r.withColumn("why", why))
    acc = materialize(with_new_ids(r.where(F.col("why").isNull()), slots, "slot_id", "slot_id"))
    out = r.select("seq", "why").join(acc.select("seq", "slot_id", "slot_number", "new_floor"), "seq", "left")
    ok = F.col("why").isNull()
    outcomes = out.select("seq", *outcome_columns(F.col("why"), ok),
                          only_if(ok, F.col("slot_id"), "slot_id"),
                          only_if(ok, F.col("slot_number"), "slot_number"),
                          only_if(ok, F.col("new_floor"), "floor_number"),
                          only_if(ok, F.lit("Available"), "status"),
                          only_if(ok, F.lit(False), "is_reserved"))
    new_rows = acc.select("slot_id", "slot_number", F.lit("Available").alias("status"),
                          F.lit(False).alias("is_reserved"), F.col("new_floor").alias("floor_number"))
    return BatchResult(outcomes=outcomes, rejects=rejects_of(outcomes),
                       appended={"parking_slots": table_rows(new_rows, "parking_slots")})


def resolve_vehicles(requests: DataFrame, vehicles: DataFrame, users: DataFrame) -> BatchResult:
    """Find the vehicle each booking request means, creating those with new plates.

    A given plate decides, whatever id is given besides: it means the stored
    vehicle with the lowest id, or the one that an earlier request created,
    unless that belongs to another user. The booking itself is not judged.
    """
    r = of_kind(requests, "book").select("seq", "slot_id", "user_id", "start_time", "end_time", "vehicle_id", "new_vehicle")
    r = exists_flag(exists_flag(r, users, "user_id", "user_id", "user_ok"), vehicles, "vehicle_id", "vehicle_id", "vehicle_ok")
    new = lambda c: empty_to_null(F.col(f"new_vehicle.{c}"))
    r = r.withColumn("plate_key", key_norm(new("plate_number"))).withColumn("new_type", F.coalesce(new("vehicle_type"), F.lit("Car")))
    known = only_keys(vehicles.withColumn("plate_key", key_norm("plate_number")), "plate_key", r, "plate_key")
    known = known.groupBy("plate_key").agg(F.min(F.struct("vehicle_id", "user_id")).alias("stored"))
    given = F.greatest(*[F.col(c).isNull() for c in ("slot_id", "user_id", "start_time", "end_time")])
    unfit = F.greatest(*[F.coalesce(F.char_length(c) > size, F.lit(False)) for c, size in (
        (new("plate_number"), 15), (F.col("new_type"), 20), (new("owner_name"), 50), (new("phone"), 15))])
    r = materialize(r.join(known, "plate_key", "left").withColumn("static", first_failure([
        (given, "missing field"), (~F.col("user_ok"), "unknown user"), (F.col("plate_key").isNull() & ~F.col("vehicle_ok"), "unknown vehicle"),
        (F.col("stored.user_id") != F.col("user_id"), "plate registered to another user")])).withColumn("unfit", unfit))

    # The first request that can create the vehicle of a new plate does.
    creating = r.where("static is null and plate_key is not null and stored is null and not unfit")
    creating = creating.groupBy("plate_key").agg(F.min_by(F.struct("seq", "user_id"), "seq").alias("creator")).select("plate_key", "creator.*")
    creating = materialize(with_new_ids(creating, vehicles, "vehicle_id", "created_id")).select(
        "plate_key", F.col("seq").alias("creator_seq"), F.col("user_id").alias("creator_user"), "created_id")
    r = r.join(creating, "plate_key", "left")
    new_plate = F.col("plate_key").isNotNull() & F.col("stored").isNull()
    why = F.coalesce("static", F.when(new_plate, first_failure([
        (F.col("creator_seq").isNull() | (F.col("creator_seq") > F.col("seq")), "text too long"),
        (F.col("creator_user") != F.col("user_id"), "plate registered to another user")])))
    r = materialize(r.withColumn("why", why).withColumn("created", F.coalesce(F.col("creator_seq") == F.col("seq"), F.lit(False))))
    ok = F.col("why").isNull()
    outcomes = r.select("seq", F.when(~ok, "rejected").when(F.col("created"), "created").otherwise("found").alias("outcome"),
                        F.when(ok, F.coalesce("stored.vehicle_id", "created_id", "vehicle_id")).alias("vehicle_id"))
    rows = r.where(ok & F.col("created")).select(
        F.col("created_id").alias("vehicle_id"), new("plate_number").alias("plate_number"), F.col("new_type").alias("vehicle_type"),
        new("owner_name").alias("owner_name"), new("phone").alias("phone"), "user_id")
    return BatchResult(outcomes=outcomes, rejects=r.where(~ok).select("seq", F.col("why").alias("reason")),
                       appended={"vehicles": table_rows(rows, "vehicles")})
