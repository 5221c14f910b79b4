"""Plans that reconcile a table with its source and insert the missing rows."""
