"""Extract accounts from the source to the landing zone and load them into bronze."""
