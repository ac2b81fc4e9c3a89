"""Complete jobs: read the input tables from a folder, run operators, write results."""
