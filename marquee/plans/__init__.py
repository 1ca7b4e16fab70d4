"""End-to-end jobs composed from the operators, runnable over a data folder."""
