-- Fetch windows with both bounds and start strictly before end.
SELECT window_id, area_code, mode, start_ts, end_ts FROM fetch_windows
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts < end_ts
