"""Ledgers and listings that attribute facts to plates and accounts.

A payment or fine reaches a plate and an account through up to three paths
(its session, its booking, its fine or direct links). Each path is built as a
narrow lookup keyed by the fact's link column (for example ``record_id ->
plate, user``) and joined once; the first non-null value across paths wins,
per column. A user id counts only when that user row exists.

Joins are left outer with equality keys, so Spark plans sort-merge or
(adaptively) broadcast joins; adaptive skew handling splits a hot key such
as the gate's stand-in vehicle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import money as M
from kerbside.operators.common import attach_one_row, is_status, only_keys, payment_type


def _users(users: DataFrame, prefix: str) -> DataFrame:
    return users.select(F.col("user_id").alias(f"{prefix}_uid"),
                        F.col("name").alias(f"{prefix}_uname"))


def session_owner_lookup(sessions: DataFrame, vehicles: DataFrame,
                         users: DataFrame) -> DataFrame:
    """record_id -> plate, user name and (existing) user id via the vehicle."""
    v = vehicles.select("vehicle_id", F.col("plate_number").alias("s_plate"),
                        F.col("user_id").alias("s_vuid"))
    return (sessions.select("record_id", "vehicle_id")
            .join(v, "vehicle_id", "left")
            .join(_users(users, "s"), F.col("s_vuid") == F.col("s_uid"), "left")
            .select("record_id", "s_plate", "s_uname", "s_uid"))


def reservation_owner_lookup(reservations: DataFrame, vehicles: DataFrame,
                             users: DataFrame) -> DataFrame:
    """reservation_id -> plate of its vehicle, booker's name and id."""
    v = vehicles.select(F.col("vehicle_id").alias("r_vid"),
                        F.col("plate_number").alias("r_plate"))
    return (reservations.select("reservation_id", F.col("vehicle_id").alias("r_vid"),
                                F.col("user_id").alias("r_ruid"))
            .join(v, "r_vid", "left")
            .join(_users(users, "r"), F.col("r_ruid") == F.col("r_uid"), "left")
            .select("reservation_id", "r_plate", "r_uname", "r_uid"))


def fine_owner_lookup(fines: DataFrame, vehicles: DataFrame, users: DataFrame) -> DataFrame:
    """fine_id -> plate of the fined vehicle and the fined user, direct links only."""
    v = vehicles.select(F.col("vehicle_id").alias("f_vid"),
                        F.col("plate_number").alias("f_plate"))
    return (fines.select("fine_id", F.col("vehicle_id").alias("f_vid"),
                         F.col("user_id").alias("f_fuid"))
            .join(v, "f_vid", "left")
            .join(_users(users, "f"), F.col("f_fuid") == F.col("f_uid"), "left")
            .select("fine_id", "f_plate", "f_uname", "f_uid"))


PAYMENT_COLUMNS = ("payment_id", "amount", "payment_method", "status",
                   "payment_time", "record_id", "reservation_id", "fine_id")


def _join_link(facts: DataFrame, lookup: DataFrame, link: str, own_id: str) -> DataFrame:
    """Left join on a link that most facts lack, without sending those facts to one partition.

    A missing link becomes the fact's own id and a half, which spreads such
    rows evenly and equals no whole id.
    """
    exact = F.col(link).cast("decimal(20,1)")
    spread = F.coalesce(exact, F.col(own_id).cast("decimal(20,1)") + F.lit(Decimal("0.5")))
    return (facts.withColumn("__link", spread.cast("decimal(20,1)"))
            .join(lookup.withColumn("__link", exact).drop(link), "__link", "left").drop("__link"))


def _payments_with_paths(payments: DataFrame, sessions: DataFrame,
                         reservations: DataFrame, vehicles: DataFrame,
                         users: DataFrame, fines: DataFrame | None) -> DataFrame:
    p = (payments.select(*PAYMENT_COLUMNS)
         .transform(_join_link, session_owner_lookup(sessions, vehicles, users), "record_id", "payment_id")
         .transform(_join_link, reservation_owner_lookup(reservations, vehicles, users), "reservation_id", "payment_id"))
    if fines is not None:
        p = _join_link(p, fine_owner_lookup(fines, vehicles, users), "fine_id", "payment_id")
    return p


def payment_history(payments: DataFrame, sessions: DataFrame, reservations: DataFrame,
                    fines: DataFrame, vehicles: DataFrame, users: DataFrame) -> DataFrame:
    """Payments with plate and user via session, then booking, then fine.

    ``payments`` and ``sessions`` must be distinct.
    """
    p = _payments_with_paths(payments, sessions, reservations, vehicles, users, fines)
    return p.select(*PAYMENT_COLUMNS,
                    F.coalesce("s_plate", "r_plate", "f_plate").alias("plate_number"),
                    F.coalesce("s_uname", "r_uname", "f_uname").alias("user_name"),
                    F.coalesce("s_uid", "r_uid", "f_uid").alias("user_id"),
                    payment_type().alias("payment_type"))


def _ledger_rows(payments, sessions, reservations, vehicles, users) -> DataFrame:
    return _payments_with_paths(payments, sessions, reservations, vehicles, users, None)


def payment_ledger(payments: DataFrame, sessions: DataFrame, reservations: DataFrame,
                   vehicles: DataFrame, users: DataFrame) -> DataFrame:
    """Payments with plate and user via session then booking, newest first."""
    p = _ledger_rows(payments, sessions, reservations, vehicles, users)
    return (p.select(*PAYMENT_COLUMNS,
                     F.coalesce("s_plate", "r_plate").alias("plate_number"),
                     F.coalesce("s_uname", "r_uname").alias("user_name"),
                     F.coalesce("s_uid", "r_uid").alias("user_id"))
            .orderBy(F.desc("payment_time"), F.desc("payment_id")))


def payments_for_user(payments: DataFrame, sessions: DataFrame, reservations: DataFrame,
                      vehicles: DataFrame, users: DataFrame, user_id: int) -> DataFrame:
    """One user's payments: via a session of their vehicle or their booking.

    The search starts from the user's vehicles and bookings, so that plates
    and names are looked up for the payments found only. ``sessions`` must be distinct.
    """
    own = users.where(F.col("user_id") == F.lit(user_id).cast("long")).select("user_id")
    stays = _sessions_of(own, sessions, vehicles)
    bookings = reservations.join(own, "user_id", "left_semi").select("reservation_id", F.lit(True).alias("own_booking"))
    found = (payments.join(stays, "record_id", "left").join(bookings, "reservation_id", "left")
             .where("own_stay or own_booking").select(*PAYMENT_COLUMNS))
    p = _ledger_rows(found, only_keys(sessions, "record_id", found, "record_id"),
                     only_keys(reservations, "reservation_id", found, "reservation_id"), vehicles, users)
    return (p.select(*PAYMENT_COLUMNS,
                     F.coalesce("s_plate", "r_plate").alias("plate_number"),
                     F.coalesce("s_uname", "r_uname").alias("user_name"))
            .orderBy(F.desc("payment_time"), F.desc("payment_id")))


def _sessions_of(own: DataFrame, sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``(record_id, own_stay)`` of the sessions of vehicles that belong to the users in ``own``."""
    theirs = vehicles.join(own, "user_id", "left_semi").select("vehicle_id")
    return sessions.join(theirs, "vehicle_id", "left_semi").select("record_id", F.lit(True).alias("own_stay"))


def _fine_columns() -> list:
    return [F.col("fine_id"), F.col("record_id"),
            F.col("user_id").alias("direct_user_id"),
            F.col("vehicle_id").alias("direct_vehicle_id"),
            F.col("reason"), F.col("amount"), F.col("status"), F.col("issued_at")]


def _fines_with_paths(fines: DataFrame, sessions: DataFrame, vehicles: DataFrame,
                      users: DataFrame) -> DataFrame:
    return (fines.select(*_fine_columns())
            .join(session_owner_lookup(sessions, vehicles, users), "record_id", "left")
            .join(vehicles.select(F.col("vehicle_id").alias("direct_vehicle_id"),
                                  F.col("plate_number").alias("d_plate")),
                  "direct_vehicle_id", "left")
            .join(users.select(F.col("user_id").alias("d_uid"), F.col("name").alias("d_uname")),
                  F.col("direct_user_id") == F.col("d_uid"), "left"))


_FINE_OUT = ("fine_id", "record_id", "direct_user_id", "direct_vehicle_id", "reason",
             "amount", "status", "issued_at")


def fine_ledger(fines: DataFrame, sessions: DataFrame, vehicles: DataFrame,
                users: DataFrame) -> DataFrame:
    """Fines with plate and user via the fined session, then direct links."""
    f = _fines_with_paths(fines, sessions, vehicles, users)
    return (f.select(*_FINE_OUT,
                     F.coalesce("s_plate", "d_plate").alias("plate_number"),
                     F.coalesce("s_uname", "d_uname").alias("user_name"),
                     F.coalesce("s_uid", "d_uid").alias("user_id"))
            .orderBy(F.desc("issued_at"), F.desc("fine_id")))


def fines_for_user(fines: DataFrame, sessions: DataFrame, vehicles: DataFrame,
                   users: DataFrame, user_id: int) -> DataFrame:
    """One user's fines: on a session of their vehicle, or naming them."""
    uid = F.lit(user_id).cast("long")
    stays = _sessions_of(users.where(F.col("user_id") == uid).select("user_id"), sessions, vehicles)
    found = fines.join(stays, "record_id", "left").where(F.col("own_stay") | (F.col("user_id") == uid)).select(*fines.columns)
    f = _fines_with_paths(found, only_keys(sessions, "record_id", found, "record_id"), vehicles, users)
    return (f.select(*_FINE_OUT,
                     F.coalesce("s_plate", "d_plate").alias("plate_number"),
                     F.coalesce("s_uname", "d_uname").alias("user_name"))
            .orderBy(F.desc("issued_at"), F.desc("fine_id")))


def vehicles_with_user(vehicles: DataFrame, users: DataFrame,
                       user_id: int | None = None) -> DataFrame:
    """Every vehicle with its account's name; optionally one user's vehicles."""
    v = vehicles
    if user_id is not None:
        v = v.where(F.col("user_id") == F.lit(user_id).cast("long"))
    return v.join(users.select("user_id", F.col("name").alias("user_name")),
                  "user_id", "left").select(
        "vehicle_id", "plate_number", "vehicle_type", "owner_name", "phone",
        "user_id", "user_name")


def active_sessions(sessions: DataFrame, vehicles: DataFrame, slots: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Open sessions of known vehicles and slots, with optional account details."""
    return (sessions.where(F.col("exit_time").isNull())
            .select("record_id", "entry_time", "vehicle_id", "slot_id")
            .join(vehicles.select("vehicle_id", "plate_number", "vehicle_type", "owner_name",
                                  F.col("user_id").alias("v_uid")), "vehicle_id")
            .join(slots.select("slot_id", "slot_number", "floor_number"), "slot_id")
            .join(users.select(F.col("user_id").alias("v_uid"), F.col("name").alias("user_name"),
                               F.col("email").alias("user_email")), "v_uid", "left")
            .select("record_id", "entry_time", "vehicle_id", "plate_number", "vehicle_type",
                    "owner_name", "slot_number", "floor_number", "user_name", "user_email"))


def session_history(sessions: DataFrame, vehicles: DataFrame, slots: DataFrame,
                    user_id: int | None = None) -> DataFrame:
    """Sessions with plate, type and slot number, newest entry first.

    With ``user_id``, only sessions whose vehicle belongs to that user.
    """
    v = vehicles.select("vehicle_id", "plate_number", "vehicle_type",
                        F.col("user_id").alias("v_uid"))
    how = "left"
    if user_id is not None:
        v = v.where(F.col("v_uid") == F.lit(user_id).cast("long"))
        how = "inner"
    return (sessions.select("record_id", "vehicle_id", "slot_id", "entry_time",
                            "exit_time", "fee")
            .join(v, "vehicle_id", how)
            .join(slots.select("slot_id", "slot_number"), "slot_id", "left")
            .select("record_id", "vehicle_id", "slot_id", "entry_time", "exit_time", "fee",
                    "plate_number", "vehicle_type", "slot_number")
            .orderBy(F.desc("entry_time"), F.desc("record_id")))


def reservation_history(reservations: DataFrame, vehicles: DataFrame, slots: DataFrame,
                        users: DataFrame, user_id: int | None = None) -> DataFrame:
    """Bookings with plate, type, slot number and booker, latest start first.

    With ``user_id``, only that user's own bookings, and no booker name.
    """
    r = reservations
    if user_id is not None:
        r = r.where(F.col("user_id") == F.lit(user_id).cast("long"))
    out = (r.join(vehicles.select("vehicle_id", "plate_number", "vehicle_type"), "vehicle_id", "left")
           .join(slots.select("slot_id", "slot_number"), "slot_id", "left"))
    if user_id is None:
        out = out.join(users.select("user_id", F.col("name").alias("user_name")), "user_id", "left")
    else:
        out = out.withColumn("user_name", F.lit(None).cast("string"))
    return (out.select("reservation_id", "vehicle_id", "slot_id", "user_id", "start_time",
                       "end_time", "status", "plate_number", "vehicle_type", "slot_number",
                       "user_name")
            .orderBy(F.desc("start_time"), F.desc("reservation_id")))


def user_vehicle_pairs(users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Name and plate pairs, keeping users without vehicles and vehicles without users.

    Vehicles with no user id bypass the outer join, so a large set of
    ownerless vehicles never lands in the single partition of the null key.
    """
    u = users.select("user_id", F.col("name").alias("user_name"))
    owned = vehicles.where(F.col("user_id").isNotNull()).select(
        "vehicle_id", "plate_number", F.col("user_id").alias("v_uid"))
    matched = (u.join(owned, F.col("user_id") == F.col("v_uid"), "full_outer")
               .select("user_id", "user_name", "vehicle_id", "plate_number"))
    ownerless = vehicles.where(F.col("user_id").isNull()).select(
        F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("string").alias("user_name"),
        "vehicle_id", "plate_number")
    return matched.unionByName(ownerless)


def above_average_fees(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Sessions whose stored fee is strictly above the mean stored fee.

    The test is ``fee * n > total`` on exact decimals, so the mean is never
    rounded. ``sessions`` must be distinct.
    """
    fees = sessions.where(F.col("fee").isNotNull())
    stats = fees.agg(F.sum("fee").alias("__total"), F.count(F.lit(1)).alias("__n"))
    above = (attach_one_row(fees.select("record_id", "vehicle_id", "fee"), stats)
             .where(F.col("fee").cast("decimal(28,2)") * F.col("__n").cast("decimal(20,0)")
                    > F.col("__total")))
    return (above.join(vehicles.select("vehicle_id", "plate_number"), "vehicle_id")
            .select("record_id", "plate_number", "fee"))


def outstanding_balances(payments: DataFrame, fines: DataFrame, sessions: DataFrame, reservations: DataFrame,
                         vehicles: DataFrame, users: DataFrame) -> DataFrame:
    """What each user owes: Pending payments that settle no fine, and Unpaid fines.

    Items are attributed as in the two ledgers; those without a user come
    under a null ``user_id``. All frames must be distinct.
    """
    due = payments.where(is_status("status", "Pending") & F.col("fine_id").isNull())
    unpaid = fines.where(is_status("status", "Unpaid"))
    items = (payment_ledger(due, sessions, reservations, vehicles, users)
             .select("user_id", F.lit(False).alias("fine"), "amount", F.col("payment_time").alias("since"))
             .unionByName(fine_ledger(unpaid, sessions, vehicles, users)
                          .select("user_id", F.lit(True).alias("fine"), "amount", F.col("issued_at").alias("since"))))
    total = lambda wanted: F.coalesce(M.money(F.sum(F.when(wanted, F.col("amount")))), M.zero_money())
    owed = items.groupBy("user_id").agg(
        F.count_if(~F.col("fine")).alias("pending_payments"), total(~F.col("fine")).alias("pending_amount"),
        F.count_if("fine").alias("unpaid_fines"), total(F.col("fine")).alias("fine_amount"),
        total(F.lit(True)).alias("total_due"), F.min("since").alias("oldest_item"))
    return (owed.join(users.select("user_id", "name", "email"), "user_id", "left")
            .select("user_id", "name", "email", "pending_payments", "pending_amount", "unpaid_fines", "fine_amount",
                    "total_due", "oldest_item"))
