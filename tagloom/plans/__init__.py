"""The shop's business logic as DataFrame transformations, independent of paths and connections."""
