"""Reading and writing the event tables: bronze, silver, load position, JDBC and synthetic input."""
