"""Jobs and reports that apply operators to the tables in a data directory."""
