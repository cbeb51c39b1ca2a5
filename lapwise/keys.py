"""Key columns that identify each entity in the data model."""

RACE_KEY = ["race_id"]
ENTRANT_KEY = ["race_id", "driver"]
SESSION_KEY = ["race_id", "session_type"]
SESSION_DRIVER_KEY = [*SESSION_KEY, "driver"]
LAP_KEY = [*SESSION_DRIVER_KEY, "lap_number"]
CHAMPIONSHIP_KEY = ["series_id", "season"]
FORECAST_SLOT_KEY = ["weather_site", "slot_ts"]
RACE_START_KEY = ["weather_site", "race_ts"]
