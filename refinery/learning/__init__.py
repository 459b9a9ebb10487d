"""Models that impute values still missing after cleaning, monitor data volumes, and segment customers."""
