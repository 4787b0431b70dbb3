"""Readers and writers: text lines, key/value text, CSV, the catalog and a
seeded pair generator."""
from weft.sources.generated import generate_pairs, pseudo_random_int

__all__ = [
    "generate_pairs",
    "pseudo_random_int",
]
