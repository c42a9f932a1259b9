"""Pipeline jobs. Each reads a directory, runs one stage and publishes an output directory."""
