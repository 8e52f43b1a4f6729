"""Bloom filter pre-filtering, which avoids shuffling documents that cannot match."""

from ledgerlake.operators.bloom import split_by_keys

__all__ = ["split_by_keys"]
