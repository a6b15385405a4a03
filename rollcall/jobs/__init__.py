"""The warehouse, its build, validation and publish steps, and the daily job that orchestrates them."""
