"""DataFrame-to-DataFrame transformations: warehouse models and the analyses built on them."""
