"""Classify general questions by competence, training on the only year with official labels."""
