"""Data profiling for raw tables and sales, using sketches where exact statistics are too expensive."""
