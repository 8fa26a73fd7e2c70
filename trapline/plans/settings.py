"""Default job settings."""

# Silence longer than this many seconds ends a session.
SESSION_GAP = 3600
# A sensor is "recent" or "alive" when its latest session ended within these many days.
RECENT_DAYS = 200
ALIVE_DAYS = 2
# Report date of the stored snapshot (2026-02-02 00:00 UTC); reports never read the clock.
REPORT_AS_OF = 1769990400
# Report sizes: credentials, countries, map markers.
TOP_CREDENTIALS = 20
TOP_COUNTRIES = 10
TOP_MARKERS = 250
# Time zone of the weekly heatmap: the working hours that attacks are set against.
HEATMAP_ZONE = "America/New_York"
