"""Where tables come from and go to: stored lake tables, landing files, generated rows, JDBC targets."""
