"""Row-level expressions and small per-item codecs."""
