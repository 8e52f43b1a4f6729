"""Model jobs. Their output cannot be defined in SQL, so they are evaluated on held-out data."""
