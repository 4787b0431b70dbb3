"""DataFrame operators: property graphs, iterative graph algorithms and
global positional ordering."""
