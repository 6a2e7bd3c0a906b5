"""Storage for intermediate tables and persistent job state."""
