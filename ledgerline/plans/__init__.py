"""Multi-stage runs: govern, build silver, validate, load the catalog, build gold."""
