"""Data sources: the account database, manually maintained lookup tables and landing directories."""
