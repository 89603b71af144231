SELECT * EXCLUDE (window_seconds) FROM tumbling_windows WHERE window_seconds = 5
