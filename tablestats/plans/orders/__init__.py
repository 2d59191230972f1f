"""Star schema jobs for a normalised order schema, following the design of the rental marts."""
