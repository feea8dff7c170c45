-- Sessions whose stored fee is above the exact mean of non-null stored fees.
WITH s AS (SELECT DISTINCT * FROM parking_records),
st AS (SELECT sum(fee) AS t, count(fee) AS n FROM s)
SELECT s.record_id, v.plate_number, s.fee
FROM s JOIN vehicles v ON v.vehicle_id = s.vehicle_id, st
WHERE s.fee * st.n > st.t
