"""Operators that prepare text corpora for training: web archives, deduplication, decontamination,
token counts, sharding, toxicity, byte-level BPE, licence scans, search and vector codes. Nothing else in the library
imports this subpackage."""
