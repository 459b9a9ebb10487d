"""Data sources and storage: text extracts and warehouse tables."""
