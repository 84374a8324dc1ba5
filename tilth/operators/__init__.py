"""Single-step DataFrame transformations, meant to be chained with ``DataFrame.transform``."""
