"""Load pipelines: text extracts to bronze, bronze to silver, and end-to-end runs with restart and quality gates."""
