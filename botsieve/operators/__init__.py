"""DataFrame-to-DataFrame transformations. Operators do not read or write named tables or paths."""
