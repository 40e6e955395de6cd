"""Table-level building blocks: keyed loads, cleaning, profiles and windows."""
