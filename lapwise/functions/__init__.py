"""Column expressions for laps, durations, weather and text. All of them run in the JVM."""
