"""The exam file catalogue: source listings, file attribution and grouping of related files."""
