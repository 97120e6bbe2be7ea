"""Pipeline jobs. Each takes tables or raw data directories; jobs that write results also take an output directory."""
