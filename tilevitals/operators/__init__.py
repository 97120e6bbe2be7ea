"""DataFrame transformations used to build the jobs. `by` always specifies optional grouping columns."""
