"""Pollutant, unit and threshold constants used in reporting."""

POLLUTANTS = ("pm25", "pm10", "co")

# The particulate matter unit as reported by stations, with the micro sign U+00B5.
MICROGRAMS_PER_M3 = "µg/m³"

# A daily PM2.5 mean above this many micrograms per cubic metre counts as high.
HIGH_PM25_THRESHOLD = 35.0
