"""Data quality: profiling, consistency checks and quarantine of rejected rows."""
