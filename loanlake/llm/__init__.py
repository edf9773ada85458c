"""Operators that prepare text corpora for language-model training.

Each module holds one operator: language identification, licence scans, quality rules,
benchmark decontamination, a quality classifier, chat formatting, byte-pair encoding, secret
scans, removal of repeated passages and a set-similarity join.
"""
