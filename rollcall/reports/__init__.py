"""Analyst reports built on silver or on the denormalized fact table (``details``).

Each report starts with a single aggregation over the players. Window functions and gap filling then run on
the aggregated rows, whose number depends on the date range and lookup tables rather than the player count.
"""
