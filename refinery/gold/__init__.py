"""Gold layer: the star schema built on the silver tables, history tables and business reports."""
