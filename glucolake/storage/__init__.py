"""Output storage: scratch space, atomically updated folders, and named files."""
