-- Age in fractional years and in whole days / 365.25, as of 2024-04-02 00:00 UTC.
SELECT unit_id,
       (epoch(TIMESTAMP '2024-04-02 00:00:00') - epoch(CAST(installation_date AS TIMESTAMP))) / 86400.0 / 365.25 AS age_years,
       date_diff('day', installation_date, DATE '2024-04-02') / 365.25 AS age_years_whole_days
FROM units WHERE installation_date IS NOT NULL
