"""Jobs that run outside the daily schedule: repairs, replays, erasure, restatements and development samples."""
