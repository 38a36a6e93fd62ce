"""DataFrame transformations, from general building blocks to the rankings and reports."""
