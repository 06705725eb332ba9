"""DataFrame transformations.

Top-level modules are general-purpose utilities; each sub-package covers one domain.
"""
