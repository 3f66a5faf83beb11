"""Schema definitions for the source extracts and warehouse tables."""
