"""Schemas, readers, validation and loading for the seven warehouse tables."""
