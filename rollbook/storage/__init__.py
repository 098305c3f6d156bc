"""Output storage: catalog tables, incrementally upserted tables and scratch space."""
