"""Booking models, reports, data checks and the refresh job."""
