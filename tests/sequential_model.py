"""A plain, one-request-at-a-time model of the bulk-change rules.

It applies each request in ``seq`` order to in-memory dictionaries, which is
the behaviour the Spark operators reproduce with joins and aggregates. It is
deliberately naive and only suitable for small test tables.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

METHODS = {"cash": "Cash", "card": "Card", "online": "Online", "pending": "Pending"}


def trim(s):
    return None if s is None else s.strip(" ")


def norm(s):
    return None if s is None else trim(s).lower()


def key_norm(s):
    return None if s is None else s.rstrip(" ").lower()


def empty(s):
    return s is None or s == ""


def rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for t in ("users", "vehicles", "parking_slots", "rates", "dynamic_pricing", "parking_records",
              "reservations", "fines", "payments", "analytics", "slot_events", "api_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def requests(root: str, kind: str) -> list[dict]:
    return sorted(rows(root, f"SELECT DISTINCT * FROM api_requests WHERE lower(trim(kind)) = '{kind}'"),
                  key=lambda r: r["seq"])


def method_of(raw, default):
    if empty(raw):
        return default
    return METHODS.get(norm(raw))


def hours_between(a: dt.datetime, b: dt.datetime) -> int:
    us = (b - a) // dt.timedelta(microseconds=1)
    return max(1, math.ceil(Decimal(us) / Decimal(3_600_000_000)))


def base_rates(root: str) -> dict[str, Decimal]:
    out = {}
    for r in sorted(rows(root, "SELECT * FROM rates"), key=lambda r: r["rate_id"]):
        out.setdefault(norm(r["vehicle_type"]), r["price_per_hour"])
    return out


def entries(root: str) -> dict[int, tuple]:
    vehicles = {r["vehicle_id"] for r in rows(root, "SELECT vehicle_id FROM vehicles")}
    slots = {r["slot_id"]: norm(r["status"]) for r in rows(root, "SELECT slot_id, status FROM parking_slots")}
    top = rows(root, "SELECT coalesce(max(record_id), 0) AS m FROM parking_records")[0]["m"]
    reqs = requests(root, "entry")
    taken, out = set(), {}
    for r in reqs:
        if r["slot_id"] is None:
            continue
        ok = (r["vehicle_id"] in vehicles and r["slot_id"] in slots and slots[r["slot_id"]] == "available"
              and r["slot_id"] not in taken)
        if ok:
            taken.add(r["slot_id"])
        out[r["seq"]] = (ok, r["slot_id"] if ok else None)
    free = sorted(s for s, st in slots.items() if st == "available" and s not in taken)
    for r in reqs:
        if r["slot_id"] is not None:
            continue
        if r["vehicle_id"] in vehicles and free:
            out[r["seq"]] = (True, free.pop(0))
        else:
            out[r["seq"]] = (False, None)
    result, n = {}, 0
    for seq in sorted(out):
        ok, slot = out[seq]
        if ok:
            n += 1
        result[seq] = ("accepted" if ok else "rejected", top + n if ok else None, slot)
    return result


def checkouts(root: str) -> dict[int, tuple]:
    sessions = {r["record_id"]: r for r in rows(root, "SELECT DISTINCT * FROM parking_records")}
    vtype = {r["vehicle_id"]: norm(r["vehicle_type"]) for r in rows(root, "SELECT * FROM vehicles")}
    rates = base_rates(root)
    top = rows(root, "SELECT coalesce(max(payment_id), 0) AS m FROM payments")[0]["m"]
    closed, out, n = set(), {}, 0
    for r in requests(root, "exit"):
        s = sessions.get(r["record_id"])
        m = method_of(r["payment_method"], "Cash")
        ok = (s is not None and s["exit_time"] is None and s["vehicle_id"] in vtype and m is not None
              and r["record_id"] not in closed)
        if not ok:
            out[r["seq"]] = ("rejected",)
            continue
        closed.add(r["record_id"])
        n += 1
        h = hours_between(s["entry_time"], r["event_time"])
        rate = rates.get(vtype[s["vehicle_id"]], Decimal("100.00"))
        out[r["seq"]] = ("accepted", r["record_id"], h, rate, h * rate, top + n, m)
    return out


def overlaps(a, b) -> bool:
    return a[0] < b[1] and a[1] > b[0]


def bookings(root: str) -> dict[int, tuple]:
    slots = {r["slot_id"] for r in rows(root, "SELECT slot_id FROM parking_slots")}
    users = {r["user_id"] for r in rows(root, "SELECT user_id FROM users")}
    vehicles = {r["vehicle_id"]: r for r in rows(root, "SELECT * FROM vehicles")}
    plates: dict[str, tuple] = {}
    for v in sorted(vehicles.values(), key=lambda v: v["vehicle_id"]):
        plates.setdefault(key_norm(v["plate_number"]), (v["vehicle_id"], v["user_id"], v["vehicle_type"]))
    held: dict[int, list] = {}
    for r in rows(root, "SELECT * FROM reservations WHERE lower(trim(status)) = 'active'"):
        held.setdefault(r["slot_id"], []).append((r["start_time"], r["end_time"]))
    rates = base_rates(root)
    top_v = max(vehicles) if vehicles else 0
    top_r = rows(root, "SELECT coalesce(max(reservation_id), 0) AS m FROM reservations")[0]["m"]
    top_p = rows(root, "SELECT coalesce(max(payment_id), 0) AS m FROM payments")[0]["m"]
    out, nv, nr = {}, 0, 0
    for r in requests(root, "book"):
        rej = ("rejected",)
        if None in (r["slot_id"], r["user_id"], r["start_time"], r["end_time"]):
            out[r["seq"]] = rej
            continue
        if r["slot_id"] not in slots or r["user_id"] not in users:
            out[r["seq"]] = rej
            continue
        nvh = r["new_vehicle"] or {}
        plate = nvh.get("plate_number")
        create = False
        if not empty(plate):
            found = plates.get(key_norm(plate))
            if found is not None:
                if found[1] is not None and found[1] != r["user_id"]:
                    out[r["seq"]] = rej
                    continue
                vid, vtype = found[0], found[2]
            else:
                create = True
                vtype = nvh.get("vehicle_type") if not empty(nvh.get("vehicle_type")) else "Car"
        else:
            if r["vehicle_id"] not in vehicles:
                out[r["seq"]] = rej
                continue
            vid, vtype = r["vehicle_id"], vehicles[r["vehicle_id"]]["vehicle_type"]
        iv = (r["start_time"], r["end_time"])
        if iv[1] <= iv[0] or any(overlaps(iv, h) for h in held.get(r["slot_id"], [])):
            out[r["seq"]] = rej
            continue
        if not (empty(r["payment_method"]) or norm(r["payment_method"]) in METHODS):
            out[r["seq"]] = rej
            continue
        if create:
            nv += 1
            vid = top_v + nv
            plates[key_norm(plate)] = (vid, r["user_id"], vtype)
        held.setdefault(r["slot_id"], []).append(iv)
        nr += 1
        h = hours_between(iv[0], iv[1])
        fee = h * rates.get(norm(vtype), Decimal("100.00"))
        status = "Paid" if not empty(r["payment_method"]) else "Pending"
        out[r["seq"]] = ("accepted", top_r + nr, vid, create, r["slot_id"], h, fee, top_p + nr, status)
    return out


def cancellations(root: str) -> dict[int, tuple]:
    status = {r["reservation_id"]: (r["status"], r["slot_id"]) for r in rows(root, "SELECT * FROM reservations")}
    out = {}
    for r in requests(root, "cancel"):
        rid = r["reservation_id"]
        if rid is None or rid not in status:
            out[r["seq"]] = ("ignored", rid, None, None)
            continue
        prev, slot = status[rid]
        status[rid] = ("Cancelled", slot)
        out[r["seq"]] = ("accepted", rid, prev, slot)
    return out


def settlements(root: str) -> dict[int, tuple]:
    status = {r["payment_id"]: r["status"] for r in rows(root, "SELECT DISTINCT * FROM payments")}
    out = {}
    for r in requests(root, "settle"):
        pid = r["payment_id"]
        desk = norm(r["channel"]) == "desk"
        m = method_of(r["payment_method"], "Cash" if desk else "Card")
        if pid is None or pid not in status:
            out[r["seq"]] = ("ignored" if desk else "rejected", pid, None, False)
            continue
        if m is None or (not desk and norm(status[pid]) == "paid"):
            out[r["seq"]] = ("rejected", pid, None, False)
            continue
        became = norm(status[pid]) != "paid"
        status[pid] = "Paid"
        out[r["seq"]] = ("accepted", pid, m, became)
    return out


def fine_issues(root: str) -> dict[int, tuple]:
    recs = {r["record_id"] for r in rows(root, "SELECT record_id FROM parking_records")}
    users = {r["user_id"] for r in rows(root, "SELECT user_id FROM users")}
    vehicles = {r["vehicle_id"] for r in rows(root, "SELECT vehicle_id FROM vehicles")}
    top = rows(root, "SELECT coalesce(max(fine_id), 0) AS m FROM fines")[0]["m"]
    out, n = {}, 0
    for r in requests(root, "issue_fine"):
        ok = (not empty(r["reason"]) and len(r["reason"]) <= 100 and r["amount"] is not None and r["amount"] > 0
              and (r["record_id"] is None or r["record_id"] in recs)
              and (r["user_id"] is None or r["user_id"] in users)
              and (r["vehicle_id"] is None or r["vehicle_id"] in vehicles))
        if ok:
            n += 1
            out[r["seq"]] = ("accepted", top + n, r["amount"])
        else:
            out[r["seq"]] = ("rejected",)
    return out


def fine_payments(root: str) -> dict[int, tuple]:
    fines = {r["fine_id"]: r for r in rows(root, "SELECT * FROM fines")}
    status = {k: v["status"] for k, v in fines.items()}
    top = rows(root, "SELECT coalesce(max(payment_id), 0) AS m FROM payments")[0]["m"]
    out, n = {}, 0
    for r in requests(root, "pay_fine"):
        fid = r["fine_id"]
        m = method_of(r["payment_method"], "Cash")
        if fid is None or fid not in fines or norm(status[fid]) == "paid" or m is None:
            out[r["seq"]] = ("rejected",)
            continue
        status[fid] = "Paid"
        n += 1
        out[r["seq"]] = ("accepted", fid, top + n, fines[fid]["record_id"], fines[fid]["amount"], m)
    return out


def user_registrations(root: str) -> dict[int, tuple]:
    emails = {key_norm(r["email"]) for r in rows(root, "SELECT email FROM users")}
    top = rows(root, "SELECT coalesce(max(user_id), 0) AS m FROM users")[0]["m"]
    out, n = {}, 0
    for r in requests(root, "register_user"):
        role = "user" if empty(r["role"]) else norm(r["role"])
        ok = (not (empty(r["name"]) or empty(r["email"]) or empty(r["password"]))
              and len(r["name"]) <= 50 and len(r["email"]) <= 100 and role in ("admin", "user")
              and key_norm(r["email"]) not in emails)
        if ok:
            emails.add(key_norm(r["email"]))
            n += 1
            out[r["seq"]] = ("accepted", top + n, role)
        else:
            out[r["seq"]] = ("rejected",)
    return out


def vehicle_registrations(root: str) -> dict[int, tuple]:
    plates = {key_norm(r["plate_number"]) for r in rows(root, "SELECT plate_number FROM vehicles")}
    users = {r["user_id"] for r in rows(root, "SELECT user_id FROM users")}
    top = rows(root, "SELECT coalesce(max(vehicle_id), 0) AS m FROM vehicles")[0]["m"]
    out, n = {}, 0
    for r in requests(root, "add_vehicle"):
        vtype = "Car" if empty(r["vehicle_type"]) else r["vehicle_type"]
        ok = (not empty(r["plate_number"]) and len(r["plate_number"]) <= 15 and len(vtype) <= 20
              and (r["user_id"] is None or r["user_id"] in users)
              and key_norm(r["plate_number"]) not in plates)
        if ok:
            plates.add(key_norm(r["plate_number"]))
            n += 1
            out[r["seq"]] = ("accepted", top + n, vtype)
        else:
            out[r["seq"]] = ("rejected",)
    return out


def slot_registrations(root: str) -> dict[int, tuple]:
    numbers = {key_norm(r["slot_number"]) for r in rows(root, "SELECT slot_number FROM parking_slots")}
    top = rows(root, "SELECT coalesce(max(slot_id), 0) AS m FROM parking_slots")[0]["m"]
    out, n = {}, 0
    for r in requests(root, "add_slot"):
        ok = (not empty(r["slot_number"]) and len(r["slot_number"]) <= 10
              and key_norm(r["slot_number"]) not in numbers)
        if ok:
            numbers.add(key_norm(r["slot_number"]))
            n += 1
            floor = 1 if not r["floor_number"] else r["floor_number"]
            out[r["seq"]] = ("accepted", top + n, floor)
        else:
            out[r["seq"]] = ("rejected",)
    return out


def rate_card(root: str) -> dict[int, tuple]:
    card = {r["rate_id"]: [r["vehicle_type"], r["price_per_hour"]] for r in rows(root, "SELECT * FROM rates")}
    top = max(card) if card else 0
    n = 0
    reqs = [r for r in rows(root, "SELECT DISTINCT * FROM api_requests WHERE lower(trim(kind)) IN "
                                  "('rate_insert', 'rate_update', 'rate_delete')")]
    for r in sorted(reqs, key=lambda r: r["seq"]):
        op = norm(r["kind"])
        if op == "rate_insert":
            t = r["vehicle_type"]
            if (t is None or trim(t) == "" or len(trim(t)) > 20 or r["price_per_hour"] is None
                    or r["price_per_hour"] <= 0 or any(norm(v[0]) == norm(t) for v in card.values())):
                continue
            n += 1
            card[top + n] = [trim(t), r["price_per_hour"]]
        elif op == "rate_update":
            if r["rate_id"] in card and r["price_per_hour"] is not None and r["price_per_hour"] > 0:
                card[r["rate_id"]][1] = r["price_per_hour"]
        elif r["rate_id"] in card:
            del card[r["rate_id"]]
    return {k: (v[0], v[1]) for k, v in card.items()}


def unreferenced_deletions(root: str, kind: str, key: str, parent: str, children: list[str]) -> dict[int, tuple]:
    known = {r[key] for r in rows(root, f"SELECT {key} FROM {parent}")}
    refs = set()
    for c in children:
        refs |= {r[key] for r in rows(root, f"SELECT {key} FROM {c} WHERE {key} IS NOT NULL")}
    deleted, out = set(), {}
    for r in requests(root, kind):
        k = r[key]
        if k is None or k not in known or k in deleted:
            out[r["seq"]] = (k, "ignored")
        elif k in refs:
            out[r["seq"]] = (k, "rejected")
        else:
            deleted.add(k)
            out[r["seq"]] = (k, "accepted")
    return out
