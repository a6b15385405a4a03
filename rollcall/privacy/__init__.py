"""Statistical disclosure control: information loss, disclosure risk, and stricter protection methods."""
