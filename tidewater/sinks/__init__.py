"""Writers: partitioned files, message topics, JDBC tables and user callbacks."""
