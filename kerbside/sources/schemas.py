"""Declared schemas of the twelve landed tables.

Keys and counts are 64-bit; money is an exact decimal; times are wall-clock
``timestamp_ntz``. The first column of every table is its key. Parquet
enforces none of the declared constraints, so ``kerbside.operators.quality``
checks them.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()
DBL = T.DoubleType()


def _money(p: int = 8, s: int = 2) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NEW_VEHICLE = _schema(("plate_number", S), ("vehicle_type", S),
                      ("owner_name", S), ("phone", S))

SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", L), ("name", S), ("email", S),
                     ("password_hash", S), ("role", S), ("created_at", TS)),
    "vehicles": _schema(("vehicle_id", L), ("plate_number", S),
                        ("vehicle_type", S), ("owner_name", S), ("phone", S),
                        ("user_id", L)),
    "parking_slots": _schema(("slot_id", L), ("slot_number", S), ("status", S),
                             ("is_reserved", B), ("floor_number", I)),
    "rates": _schema(("rate_id", L), ("vehicle_type", S),
                     ("price_per_hour", _money(6, 2))),
    "dynamic_pricing": _schema(("pricing_id", L), ("vehicle_type", S),
                               ("slot_type", S), ("start_sec", I),
                               ("end_sec", I), ("day_type", S),
                               ("demand_level", S),
                               ("price_per_hour", _money())),
    "parking_records": _schema(("record_id", L), ("vehicle_id", L),
                               ("slot_id", L), ("entry_time", TS),
                               ("exit_time", TS), ("fee", _money())),
    "reservations": _schema(("reservation_id", L), ("vehicle_id", L),
                            ("slot_id", L), ("user_id", L),
                            ("start_time", TS), ("end_time", TS),
                            ("status", S)),
    "fines": _schema(("fine_id", L), ("record_id", L), ("user_id", L),
                     ("vehicle_id", L), ("reason", S), ("amount", _money()),
                     ("issued_at", TS), ("status", S)),
    "payments": _schema(("payment_id", L), ("record_id", L),
                        ("reservation_id", L), ("fine_id", L),
                        ("amount", _money()), ("payment_method", S),
                        ("payment_time", TS), ("status", S)),
    "analytics": _schema(("analytics_id", L), ("report_date", D),
                         ("total_vehicles", L),
                         ("total_revenue", _money(18, 2)), ("peak_hour", S),
                         ("occupancy_rate", DBL), ("ev_usage_count", L),
                         ("vip_usage_count", L), ("generated_at", TS)),
    "slot_events": _schema(("seq", L), ("event_time", TS), ("slot_id", L),
                           ("kind", S), ("record_id", L),
                           ("reservation_id", L)),
    "api_requests": _schema(
        ("seq", L), ("event_time", TS), ("kind", S), ("channel", S),
        ("user_id", L), ("vehicle_id", L), ("slot_id", L), ("record_id", L),
        ("reservation_id", L), ("payment_id", L), ("fine_id", L),
        ("rate_id", L), ("start_time", TS), ("end_time", TS),
        ("payment_method", S), ("amount", _money()), ("reason", S),
        ("new_vehicle", NEW_VEHICLE), ("name", S), ("email", S),
        ("password", S), ("role", S), ("plate_number", S),
        ("vehicle_type", S), ("owner_name", S), ("phone", S),
        ("slot_number", S), ("floor_number", I),
        ("price_per_hour", _money())),
}

TABLES = tuple(SCHEMAS)

# Columns that must never be null (those not marked optional in the table
# definitions), per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "users": ("user_id", "name", "email", "password_hash", "role", "created_at"),
    "vehicles": ("vehicle_id", "plate_number", "vehicle_type"),
    "parking_slots": ("slot_id", "slot_number", "status", "is_reserved",
                      "floor_number"),
    "rates": ("rate_id", "vehicle_type", "price_per_hour"),
    "dynamic_pricing": ("pricing_id", "vehicle_type", "slot_type", "start_sec",
                        "end_sec", "day_type", "demand_level",
                        "price_per_hour"),
    "parking_records": ("record_id", "vehicle_id", "slot_id", "entry_time"),
    "reservations": ("reservation_id", "vehicle_id", "slot_id", "start_time",
                     "end_time", "status"),
    "fines": ("fine_id", "reason", "amount", "issued_at", "status"),
    "payments": ("payment_id", "amount", "payment_method", "payment_time",
                 "status"),
    "analytics": ("analytics_id", "report_date", "total_vehicles",
                  "total_revenue", "ev_usage_count", "vip_usage_count",
                  "generated_at"),
}

# Maximum text lengths in characters.
MAX_LENGTH: dict[str, tuple[tuple[str, int], ...]] = {
    "users": (("name", 50), ("email", 100), ("password_hash", 64)),
    "vehicles": (("plate_number", 15), ("vehicle_type", 20),
                 ("owner_name", 50), ("phone", 15)),
    "parking_slots": (("slot_number", 10),),
    "fines": (("reason", 100),),
}

# Enumerated domains, in canonical spelling; values compare trimmed and
# case-blind.
ROLES = ("admin", "user")
SLOT_STATUSES = ("Available", "Occupied", "Reserved")
DAY_TYPES = ("Weekday", "Weekend", "Any")
DEMAND_LEVELS = ("Low", "Medium", "High")
RESERVATION_STATUSES = ("Active", "Cancelled", "Completed")
FINE_STATUSES = ("Unpaid", "Paid")
PAYMENT_METHODS = ("Cash", "Card", "Online", "Pending")
PAYMENT_STATUSES = ("Pending", "Paid", "Failed")

DOMAINS: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    "users": (("role", ROLES),),
    "parking_slots": (("status", SLOT_STATUSES),),
    "dynamic_pricing": (("day_type", DAY_TYPES), ("demand_level", DEMAND_LEVELS)),
    "reservations": (("status", RESERVATION_STATUSES),),
    "fines": (("status", FINE_STATUSES),),
    "payments": (("payment_method", PAYMENT_METHODS), ("status", PAYMENT_STATUSES)),
}

# Columns that must be strictly positive.
POSITIVE: dict[str, tuple[str, ...]] = {
    "rates": ("price_per_hour",),
    "dynamic_pricing": ("price_per_hour",),
    "fines": ("amount",),
}

# Declared unique keys besides the first column; a tuple is a composite key.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "users": (("email",),),
    "vehicles": (("plate_number",),),
    "parking_slots": (("slot_number",),),
    "rates": (("vehicle_type",),),
    "analytics": (("report_date",),),
    "dynamic_pricing": (("vehicle_type", "slot_type", "day_type", "start_sec",
                         "end_sec"),),
}

# Declared foreign keys: (child table, child column, parent table). The parent
# key is the parent's first column.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("vehicles", "user_id", "users"),
    ("parking_records", "vehicle_id", "vehicles"),
    ("parking_records", "slot_id", "parking_slots"),
    ("payments", "record_id", "parking_records"),
    ("payments", "reservation_id", "reservations"),
    ("payments", "fine_id", "fines"),
    ("reservations", "vehicle_id", "vehicles"),
    ("reservations", "slot_id", "parking_slots"),
    ("reservations", "user_id", "users"),
    ("fines", "record_id", "parking_records"),
    ("fines", "user_id", "users"),
    ("fines", "vehicle_id", "vehicles"),
)

# Kinds of request in the API request log.
REQUEST_KINDS = (
    "entry", "exit", "book", "cancel", "settle", "pay_fine", "issue_fine",
    "register_user", "add_vehicle", "add_slot", "rate_insert", "rate_update",
    "rate_delete", "delete_user", "delete_vehicle", "delete_slot",
)

# Kinds of slot event and the slot status each one leaves behind.
SLOT_EVENT_STATUS = {
    "entry": "Occupied",
    "reserve": "Reserved",
    "exit": "Available",
    "cancel": "Available",
    "complete": "Available",
}

# Time column used to partition each fact table by event date in snapshots.
EVENT_DATE_COLUMN = {
    "parking_records": "entry_time",
    "payments": "payment_time",
    "reservations": "start_time",
    "fines": "issued_at",
    "slot_events": "event_time",
    "api_requests": "event_time",
}


def key_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name
