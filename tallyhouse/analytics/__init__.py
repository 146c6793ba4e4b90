"""Read-only reports and models over the warehouse tables."""
