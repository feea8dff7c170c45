"""A plain model of the request log: one request after the other, of all kinds, on in-memory tables."""

from __future__ import annotations

import copy
from decimal import Decimal

from sequential_model import METHODS, empty, hours_between, key_norm, method_of, norm, overlaps, trim

KEYS = {"users": "user_id", "vehicles": "vehicle_id", "parking_slots": "slot_id", "rates": "rate_id",
        "parking_records": "record_id", "reservations": "reservation_id", "payments": "payment_id", "fines": "fine_id"}


class Lot:
    """Tables as dictionaries by id, and the last id given out per table."""

    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.t = {name: {r[key]: copy.copy(r) for r in tables[name]} for name, key in KEYS.items()}
        self.last = {name: max(rows, default=0) for name, rows in self.t.items()}

    def add(self, table: str, **row) -> int:
        self.last[table] += 1
        self.t[table][self.last[table]] = {KEYS[table]: self.last[table], **row}
        return self.last[table]

    def holder(self, table: str, column: str, value: str) -> dict | None:
        held = [r for r in self.t[table].values() if key_norm(r[column]) == key_norm(value)]
        return min(held, key=lambda r: r[KEYS[table]], default=None)

    def rate(self, vehicle_id: int) -> Decimal:
        kind = norm(self.t["vehicles"][vehicle_id]["vehicle_type"])
        held = [r for r in self.t["rates"].values() if norm(r["vehicle_type"]) == kind]
        return min(held, key=lambda r: r["rate_id"])["price_per_hour"] if held else Decimal("100.00")

    def slot(self, slot_id: int, status: str) -> int:
        if slot_id in self.t["parking_slots"]:
            self.t["parking_slots"][slot_id].update(status=status, is_reserved=status == "Reserved")
        return slot_id

    def pay(self, r: dict, amount: Decimal, method: str, status: str = "Paid", **links) -> dict:
        links = {"record_id": None, "reservation_id": None, "fine_id": None, **links}
        made = self.add("payments", amount=amount, payment_method=method, payment_time=r["event_time"], status=status, **links)
        return {"payment_id": made, "amount": amount}

    def apply(self, r: dict):
        """The values of an accepted request, or 'rejected' or 'ignored'."""
        return getattr(self, norm(r["kind"]))(r)

    def entry(self, r):
        slots = self.t["parking_slots"]
        free = sorted(s for s, v in slots.items() if norm(v["status"]) == "available")
        slot = r["slot_id"] if r["slot_id"] is not None else next(iter(free), None)
        if r["vehicle_id"] not in self.t["vehicles"] or slot not in free:
            return "rejected"
        made = self.add("parking_records", vehicle_id=r["vehicle_id"], slot_id=slot, entry_time=r["event_time"], exit_time=None, fee=None)
        return {"created_id": made, "slot_id": self.slot(slot, "Occupied")}

    def exit(self, r):
        s, method = self.t["parking_records"].get(r["record_id"]), method_of(r["payment_method"], "Cash")
        if s is None or s["exit_time"] is not None or s["vehicle_id"] not in self.t["vehicles"] or method is None:
            return "rejected"
        s.update(exit_time=r["event_time"], fee=hours_between(s["entry_time"], r["event_time"]) * self.rate(s["vehicle_id"]))
        return {"slot_id": self.slot(s["slot_id"], "Available"), **self.pay(r, s["fee"], method, record_id=r["record_id"])}

    def book(self, r):
        new, wish = r["new_vehicle"] or {}, (r["start_time"], r["end_time"])
        if None in (r["slot_id"], r["user_id"], *wish) or r["slot_id"] not in self.t["parking_slots"] or r["user_id"] not in self.t["users"]:
            return "rejected"
        by_plate = not empty(new.get("plate_number"))
        car = self.holder("vehicles", "plate_number", new["plate_number"]) if by_plate else self.t["vehicles"].get(r["vehicle_id"])
        if (by_plate and car and car["user_id"] not in (None, r["user_id"])) or (not by_plate and car is None):
            return "rejected"
        held = [(b["start_time"], b["end_time"]) for b in self.t["reservations"].values() if b["slot_id"] == r["slot_id"] and norm(b["status"]) == "active"]
        if wish[1] <= wish[0] or any(overlaps(wish, h) for h in held) or not (empty(r["payment_method"]) or norm(r["payment_method"]) in METHODS):
            return "rejected"
        car = car["vehicle_id"] if car else self.add(
            "vehicles", plate_number=new["plate_number"], vehicle_type=new.get("vehicle_type") or "Car",
            owner_name=new.get("owner_name") or None, phone=new.get("phone") or None, user_id=r["user_id"])
        made = self.add("reservations", vehicle_id=car, slot_id=r["slot_id"], user_id=r["user_id"], start_time=wish[0], end_time=wish[1], status="Active")
        method = "Pending" if empty(r["payment_method"]) else METHODS[norm(r["payment_method"])]
        paid = self.pay(r, hours_between(*wish) * self.rate(car), method, "Pending" if empty(r["payment_method"]) else "Paid", reservation_id=made)
        return {"created_id": made, "slot_id": self.slot(r["slot_id"], "Reserved"), **paid}

    def cancel(self, r):
        booking = self.t["reservations"].get(r["reservation_id"])
        if booking is None:
            return "ignored"
        booking["status"] = "Cancelled"
        return {"slot_id": self.slot(booking["slot_id"], "Available")}

    def settle(self, r):
        desk, payment = norm(r["channel"]) == "desk", self.t["payments"].get(r["payment_id"])
        method = method_of(r["payment_method"], "Cash" if desk else "Card")
        if payment is None:
            return "ignored" if desk else "rejected"
        if method is None or (not desk and norm(payment["status"]) == "paid"):
            return "rejected"
        payment.update(status="Paid", payment_method=method)
        return {}

    def issue_fine(self, r):
        links = {"parking_records": r["record_id"], "users": r["user_id"], "vehicles": r["vehicle_id"]}
        if empty(r["reason"]) or len(r["reason"]) > 100 or r["amount"] is None or r["amount"] <= 0 \
                or any(k is not None and k not in self.t[table] for table, k in links.items()):
            return "rejected"
        row = {c: r[c] for c in ("record_id", "user_id", "vehicle_id", "reason", "amount")}
        return {"created_id": self.add("fines", **row, issued_at=r["event_time"], status="Unpaid")}

    def pay_fine(self, r):
        fine, method = self.t["fines"].get(r["fine_id"]), method_of(r["payment_method"], "Cash")
        if fine is None or norm(fine["status"]) == "paid" or method is None:
            return "rejected"
        fine["status"] = "Paid"
        return self.pay(r, fine["amount"], method, record_id=fine["record_id"], fine_id=r["fine_id"])

    def register_user(self, r):
        role = "user" if empty(r["role"]) else norm(r["role"])
        if any(empty(r[c]) for c in ("name", "email", "password")) or len(r["name"]) > 50 or len(r["email"]) > 100 \
                or role not in ("admin", "user") or self.holder("users", "email", r["email"]):
            return "rejected"
        return {"created_id": self.add("users", name=r["name"], email=r["email"], role=role, created_at=r["event_time"])}

    def add_vehicle(self, r):
        kind = r["vehicle_type"] or "Car"
        if empty(r["plate_number"]) or len(r["plate_number"]) > 15 or len(kind) > 20 or self.holder("vehicles", "plate_number", r["plate_number"]) \
                or (r["user_id"] is not None and r["user_id"] not in self.t["users"]):
            return "rejected"
        return {"created_id": self.add("vehicles", plate_number=r["plate_number"], vehicle_type=kind, owner_name=r["owner_name"] or None,
                                       phone=r["phone"] or None, user_id=r["user_id"])}

    def add_slot(self, r):
        if empty(r["slot_number"]) or len(r["slot_number"]) > 10 or self.holder("parking_slots", "slot_number", r["slot_number"]):
            return "rejected"
        return {"created_id": self.add("parking_slots", slot_number=r["slot_number"], status="Available", is_reserved=False, floor_number=r["floor_number"] or 1)}

    def rate_insert(self, r):
        kind, price = trim(r["vehicle_type"]), r["price_per_hour"]
        if empty(kind) or len(kind) > 20 or price is None or price <= 0 or any(norm(v["vehicle_type"]) == norm(kind) for v in self.t["rates"].values()):
            return "rejected"
        return {"created_id": self.add("rates", vehicle_type=kind, price_per_hour=price)}

    def rate_update(self, r):
        if r["rate_id"] not in self.t["rates"] or r["price_per_hour"] is None or r["price_per_hour"] <= 0:
            return "rejected"
        self.t["rates"][r["rate_id"]]["price_per_hour"] = r["price_per_hour"]
        return {}

    def rate_delete(self, r):
        return "rejected" if self.t["rates"].pop(r["rate_id"], None) is None else {}

    def delete_user(self, r):
        if self.t["users"].pop(r["user_id"], None) is None:
            return "ignored"
        for table in ("vehicles", "reservations", "fines"):
            for row in self.t[table].values():
                row["user_id"] = None if row["user_id"] == r["user_id"] else row["user_id"]
        return {}

    def _delete(self, table: str, key: int, children: tuple[str, ...]):
        if key not in self.t[table]:
            return "ignored"
        if any(row[KEYS[table]] == key for child in children for row in self.t[child].values()):
            return "rejected"
        del self.t[table][key]
        return {}

    def delete_vehicle(self, r):
        return self._delete("vehicles", r["vehicle_id"], ("parking_records", "reservations", "fines"))

    def delete_slot(self, r):
        return self._delete("parking_slots", r["slot_id"], ("parking_records", "reservations"))
