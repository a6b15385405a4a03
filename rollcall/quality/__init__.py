"""Data quality checks that gate publishing, and audits for diagnosing their findings."""
