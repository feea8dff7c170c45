-- Latest entry per plate, plates compared lower-cased and right-trimmed.
SELECT lower(rtrim(v.plate_number)) AS plate_number, max(r.entry_time) AS last_entry
FROM parking_records r JOIN vehicles v USING (vehicle_id)
GROUP BY 1
