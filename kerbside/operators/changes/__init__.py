"""Bulk application of API requests to the tables.

Each operator takes the request log (one row per distinct ``seq``) and the
current tables and returns a ``BatchResult``; nothing is written here.
"""
from kerbside.operators.changes.common import BatchResult
from kerbside.operators.changes.deletions import delete_slots, delete_users, delete_vehicles
from kerbside.operators.changes.registry import register_slots, register_users, register_vehicles, resolve_vehicles
from kerbside.operators.changes.sessions import check_out, record_entries

__all__ = [
    "BatchResult", "check_out", "delete_slots", "delete_users",
    "delete_vehicles", "record_entries", "register_slots", "register_users",
    "register_vehicles", "resolve_vehicles",
]
