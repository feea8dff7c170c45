"""Deleting accounts, vehicles and slots in bulk.

Deleting a user never fails: the user's id is nulled in vehicles, bookings
and fines. Vehicles and slots are deleted only when nothing refers to them;
the referenced ids are found by aggregating the distinct child keys of each
fact table (a hot key collapses map-side), not by joining fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.ranking import materialize
from kerbside.operators.changes.common import (BatchResult, exists_flag, first_per_key, of_kind,
                                               only_keys)


def delete_users(requests: DataFrame, users: DataFrame, vehicles: DataFrame,
                 reservations: DataFrame, fines: DataFrame) -> BatchResult:
    """Delete users and null their id in vehicles, bookings and fines."""
    ids = (of_kind(requests, "delete_user").where(F.col("user_id").isNotNull())
           .select("user_id").distinct()
           .join(users.select("user_id"), "user_id", "left_semi"))

    def cleared(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("user_id").isNotNull()).join(ids, "user_id", "left_semi")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias(name)))

    outcomes = (ids.join(cleared(vehicles, "vehicles_cleared"), "user_id", "left")
                .join(cleared(reservations, "reservations_cleared"), "user_id", "left")
                .join(cleared(fines, "fines_cleared"), "user_id", "left")
                .select("user_id",
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("vehicles_cleared", "reservations_cleared", "fines_cleared")]))

    def nulled(df: DataFrame) -> DataFrame:
        return (df.join(ids, "user_id", "left_semi")
                .withColumn("user_id", F.lit(None).cast("long")).select(*df.columns))

    return BatchResult(
        outcomes=outcomes,
        rejects=outcomes.limit(0).select(F.lit(None).cast("long").alias("seq"),
                                         F.lit(None).cast("string").alias("reason")),
        removed={"users": ids},
        updated={"vehicles": nulled(vehicles), "reservations": nulled(reservations), "fines": nulled(fines)})


def _delete_unreferenced(requests: DataFrame, kind: str, key: str, parent: DataFrame,
                         children: list[DataFrame]) -> BatchResult:
    r = of_kind(requests, kind).select("seq", key)
    r = exists_flag(r, parent, key, key, "known")
    refs = None
    for child in children:
        k = only_keys(child.select(key), key, r, key).distinct()
        refs = k if refs is None else refs.unionByName(k)
    r = exists_flag(r, refs.distinct(), key, key, "referenced")
    deletable = r.where(F.col("known") & ~F.col("referenced"))
    firsts = first_per_key(deletable.select("seq", key), key)
    r = r.join(firsts.select("seq", "is_first"), "seq", "left")
    outcome = (F.when(~F.col("known"), F.lit("ignored"))
               .when(F.col("referenced"), F.lit("rejected"))
               .when(F.col("is_first"), F.lit("accepted"))
               .otherwise(F.lit("ignored")))
    outcomes = materialize(r.select("seq", key, outcome.alias("outcome")))
    deleted = outcomes.where(F.col("outcome") == "accepted").select(key)
    rejects = outcomes.where(F.col("outcome") == "rejected").select(
        "seq", F.lit("still referenced").alias("reason"))
    return BatchResult(outcomes=outcomes, rejects=rejects, removed={_TABLE[kind]: deleted})


_TABLE = {"delete_vehicle": "vehicles", "delete_slot": "parking_slots"}


def delete_vehicles(requests: DataFrame, vehicles: DataFrame, sessions: DataFrame,
                    reservations: DataFrame, fines: DataFrame) -> BatchResult:
    """Delete vehicles that no session, booking or fine refers to."""
    return _delete_unreferenced(requests, "delete_vehicle", "vehicle_id", vehicles,
                                [sessions, reservations, fines])


def delete_slots(requests: DataFrame, slots: DataFrame, sessions: DataFrame,
                 reservations: DataFrame) -> BatchResult:
    """Delete slots that no session or booking refers to."""
    return _delete_unreferenced(requests, "delete_slot", "slot_id", slots, [sessions, reservations])
