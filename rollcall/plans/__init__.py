"""DataFrame plans for the warehouse tables: silver, quarantine and the gold star schema."""
