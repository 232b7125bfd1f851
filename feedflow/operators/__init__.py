"""DataFrame-to-DataFrame transforms: ingest, store, feeds, cards and reports."""
