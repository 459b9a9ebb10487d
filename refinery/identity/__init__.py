"""Entity resolution: find duplicate customers that deduplication by ID cannot detect."""
