"""Byte-pair encoding (BPE) and decoding as constant-memory streaming transducers."""
