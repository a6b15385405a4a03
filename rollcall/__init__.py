"""Rollcall turns raw account sign-ups into verified, privacy-aware demographic reports on Spark."""

__version__ = "0.1.0"
