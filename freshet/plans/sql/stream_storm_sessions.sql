SELECT damcode, start_ts, end_ts, wet_hours, rain_total FROM storm_events
