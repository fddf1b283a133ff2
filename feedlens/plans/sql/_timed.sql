-- Timed requests: the local log time minus its offset, NULL unless 'dd/Mon/yyyy:HH:MM:SS +hhmm' is a real time.
SELECT r.*,
       CASE WHEN regexp_full_match(date_time, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] \+([01][0-9]|2[0-3])[0-5][0-9]')
            THEN TRY_CAST(
                   TRY_CAST(substr(date_time, 8, 4) || '-' ||
                            lpad(CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', substr(date_time, 4, 3)) + 2) // 3 AS VARCHAR), 2, '0') || '-' ||
                            substr(date_time, 1, 2) || ' ' || substr(date_time, 13, 8) AS TIMESTAMP)
                   - to_minutes(CAST(substr(date_time, 23, 2) AS INTEGER) * 60 + CAST(substr(date_time, 25, 2) AS INTEGER))
                 AS TIMESTAMP) END AS event_ts
FROM @requests@ r
