"""Update tables incrementally from dated change batches, without a full reload."""
