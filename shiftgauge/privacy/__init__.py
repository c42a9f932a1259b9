"""Privacy controls: small-group suppression, pseudonymisation, erasure and retention."""
