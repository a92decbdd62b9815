-- Session fact as plain SQL over the raw feed tables (DuckDB dialect).
-- Used by the tests as an independent statement of the session rules.
WITH
b AS (
    SELECT DISTINCT uid, firstName, lastName, fromTime, optChargeStartTime, optBatteryBeforeChrg,
           optBatteryAfterChrg, canceled, cancelledPenalty, subscriptionName,
           location.state AS state, location.lat AS lat, location.long AS lon
    FROM bookings
),
acts AS (
    SELECT s.*,
           coalesce(try_strptime(s.bookingFromTime, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(s.bookingFromTime, '%Y-%m-%dT%H:%M:%S'),
                    try_strptime(s.bookingFromTime, '%Y-%m-%dT%H:%M:%S.%gZ')) AS actual_ts
    FROM driver_shifts s
    WHERE s.bookingStatus = 'completed'
),
joined AS (
    SELECT a.*, b.* EXCLUDE (uid)
    FROM acts a JOIN b ON a.bookingUid = b.uid
    WHERE a.actual_ts IS NOT NULL AND year(a.actual_ts) > 2021
),
deduped AS (
    SELECT * FROM joined
    QUALIFY row_number() OVER (PARTITION BY bookingUid, actual_ts ORDER BY exportRow) = 1
),
nonzero AS (
    SELECT *, abs(TRY_CAST(totalUnitsCharged AS DOUBLE)) AS kwh_num,
           regexp_replace(upper(licensePlate), '_R$', '') AS norm_plate
    FROM deduped
    WHERE abs(TRY_CAST(totalUnitsCharged AS DOUBLE)) IS DISTINCT FROM 0
),
plated AS (
    SELECT n.*, coalesce(f.fixed_plate, n.norm_plate) AS plate
    FROM nonzero n LEFT JOIN plate_fixes f ON f.raw_plate = n.norm_plate
),
session_fact AS (
    SELECT p.exportRow AS export_row, p.bookingUid AS booking_uid, p.shiftUid AS shift_uid,
           p.driverUid AS operator_uid, p.customerUid AS customer_uid, p.actual_ts,
           CAST(p.actual_ts AS DATE) AS actual_date, p.plate, v.epod_name AS epod,
           CASE p.state WHEN 'Haryana' THEN 'Gurugram' WHEN 'Uttar Pradesh' THEN 'Noida'
                        WHEN 'Delhi' THEN 'Delhi' END AS city,
           p.firstName || ' ' || p.lastName AS customer, p.kwh_num AS kwh,
           coalesce(try_strptime(p.fromTime, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(p.fromTime, '%Y-%m-%dT%H:%M:%S'),
                    try_strptime(p.fromTime, '%Y-%m-%dT%H:%M:%S.%gZ')) AS booked_ts,
           coalesce(try_strptime(p.optChargeStartTime, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(p.optChargeStartTime, '%Y-%m-%dT%H:%M:%S'),
                    try_strptime(p.optChargeStartTime, '%Y-%m-%dT%H:%M:%S.%gZ'))
               + INTERVAL 330 MINUTE AS reach_ts,
           p.optBatteryBeforeChrg AS soc_start_raw, p.optBatteryAfterChrg AS soc_end_raw,
           p.canceled,
           CAST(coalesce(p.cancelledPenalty,
                         CASE WHEN coalesce(p.canceled, false)
                               AND reach_ts IS NOT NULL
                              THEN 1 ELSE 0 END) AS INTEGER) AS cancel_penalty,
           p.subscriptionName AS subscription, p.lat, p.lon
    FROM plated p JOIN vehicles v ON v.license_plate = p.plate
    WHERE p.state IN ('Haryana', 'Uttar Pradesh', 'Delhi')
)
