"""DataFrame transformations for the daily pipeline, and general-purpose operators used by reports."""
