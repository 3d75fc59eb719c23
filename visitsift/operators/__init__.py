"""DataFrame operators for splitting, scaling, metrics and reports, independent of files, topics and models."""
