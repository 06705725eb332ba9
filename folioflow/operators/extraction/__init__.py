"""Extract validated question documents from the text lines of booklets, answer keys and rubrics."""
