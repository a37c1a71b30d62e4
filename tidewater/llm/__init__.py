"""Operators for preparing training data for language models: filtering,
near-duplicate removal, decontamination, extraction, archiving, sharding and
packing of large text corpora."""
