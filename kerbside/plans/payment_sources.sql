-- What each payment pays for.
SELECT DISTINCT payment_id,
       CASE WHEN fine_id IS NOT NULL THEN 'Fine #' || fine_id::VARCHAR
            WHEN reservation_id IS NOT NULL THEN 'Reservation #' || reservation_id::VARCHAR
            WHEN record_id IS NOT NULL THEN 'Record #' || record_id::VARCHAR
            ELSE chr(8212) END AS source
FROM payments
