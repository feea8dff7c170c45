-- Floors that have slots.
SELECT DISTINCT floor_number FROM parking_slots
