"""Forecast day-8 and day-100 proceeds and marketing return for daily signup cohorts."""
