"""Plans that incrementally update result tables from the message log."""
