"""Column expressions for local time, visit fields and raw text parsing."""
