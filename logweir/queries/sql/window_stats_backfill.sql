SELECT * FROM tumbling_windows WHERE window_seconds >= 60
