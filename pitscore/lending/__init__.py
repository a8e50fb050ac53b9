"""DataFrame transformations for the lending domain: cohort, event histories and features."""
