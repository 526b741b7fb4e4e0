"""Updates, rollback, cloning and file layout for stored tables."""
